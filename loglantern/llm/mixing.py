"""Mix sources according to target weights and distribute the result across well-shuffled shards.

Each source's documents are concatenated in a seeded random order, once per epoch, and the range up to the
source's target is split into blocks. A tree of multivariate hypergeometric draws divides these exact block quotas
among the shards, which is equivalent to a global shuffle of the blocks. Each shard then takes its own range of
every source's permuted blocks and shuffles their documents.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.llm.batches import distribute_library
from loglantern.llm.stages import hint_shuffle_hash, store, stores_result
from loglantern.llm.text import document_id, document_text, word_count
from loglantern.operators.matching import broadcast_if_small, join_groups

DOCUMENT_KEY = ["doc_id", "version"]
NODE_SCHEMA = (
    "low long, high long, source string, quota long, first_draw long, draws long"
)

# Number of tree levels a task expands before Spark redistributes the resulting nodes.
LEVELS_PER_PASS = 8

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks. The hypergeometric
# sampler requires fewer than a billion blocks, so the block size grows as needed to stay well under that limit.
BLOCK_STRIDE = 2_654_435_761
MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: sample ``budget`` times the corpus word count, with at most ``max_epochs`` epochs per source."""

    budget: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 2**13
    shard_words: int = 2**24
    min_shards: int = 16
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan. It contains no document text.

    ``documents``: doc_id, version, source, size. ``sources``: source, source_size, target.
    ``draws``: doc_id, version, epoch, shard and shuffle_key, with one row for each time a document is sampled.
    """

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and its sampled word count (``taken``)."""
        draw_counts = self.draws.groupBy(*DOCUMENT_KEY).agg(F.count("*").alias("times"))
        with_counts = join_groups(self.documents, draw_counts, DOCUMENT_KEY, "left")
        sampled_words = (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken")
        with_source = join_groups(
            with_counts, broadcast_if_small(self.sources), ["source"]
        )
        return with_source.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def shuffled(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, one per draw, shard by shard in training order.

        Adds ``epoch``, ``shard`` and ``shuffle_key``, replacing any existing columns with those names.

        Shards are equal in size and shuffle keys are uniform, so a row's global position can be computed from the
        row alone. ``orderBy`` would scan all the text again just to sample its partition boundaries.
        """
        added_columns = ["epoch", "shard", "shuffle_key"]
        packed = docs.drop(*added_columns).select(
            document_id(), _version_hash(), F.struct("*").alias("row")
        )
        sampled = join_groups(
            packed, hint_shuffle_hash(self.draws), DOCUMENT_KEY
        ).select("row.*", *added_columns)
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        position = (
            F.col("shard") + (F.col("shuffle_key") / 2.0**64 + 0.5)
        ) / self.shards
        partition_id = F.least(
            F.floor(position * num_partitions), F.lit(num_partitions - 1)
        ).cast("int")
        return sampled.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("shard", "shuffle_key")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    recipe: MixConfig = MixConfig(),
) -> MixPlan:
    """Plan how often each document is sampled, and into which shards, based on its ``source``.

    ``weights`` is a mapping from source to weight, or a DataFrame with ``source`` and ``weight`` columns. Sizes are
    in words. Documents are never split, so a source may miss its target by up to half a document. The plan is
    deterministic for the same rows and seed. Null sources and ids are treated as ordinary values. Sources without a
    weight and null or empty texts are never sampled. Duplicate rows all count and are sampled together. Other
    columns are ignored, and empty input produces an empty mix.
    """
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    source = F.col("source").cast("string")
    documents = store(
        docs.select(
            document_id(),
            _version_hash(),
            source,
            word_count(document_text()).alias("size"),
        )
    )
    sources = _compute_source_targets(documents, weights, recipe)
    (total_words,) = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()
    recipe = replace(
        recipe, block_words=max(recipe.block_words, math.ceil(total_words / MAX_BLOCKS))
    )
    shards = max(recipe.min_shards, math.ceil(total_words / recipe.shard_words))
    return MixPlan(
        documents,
        sources,
        _assign_draws_to_shards(documents, sources, recipe, shards),
        shards,
    )


def build_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted in code point order and nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in pattern]), source_index % len(pattern)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split each source's block ``quota`` across shards so that shard totals differ by at most one block.

    Each output row assigns a ``shard`` a range of one source's draws, of length ``draws``, starting at ``first_draw``.
    """
    distribute_library(quotas.sparkSession)
    nodes = quotas.filter("quota > 0").selectExpr(
        "0L AS low",
        f"{shards}L AS high",
        "source",
        "quota",
        "0L AS first_draw",
        "quota AS draws",
    )
    for _ in range(math.ceil((shards - 1).bit_length() / LEVELS_PER_PASS)):
        nodes = nodes.groupBy("low").applyInArrow(
            lambda node: _split_node(node, seed), NODE_SCHEMA
        )
    return nodes.select(
        F.col("low").alias("shard"), "source", "quota", "first_draw", "draws"
    )


def _split_node(node: pa.Table, seed: int) -> pa.Table:
    """Split the node covering shards ``[low, high)`` into its descendants. Each split has its own seed."""
    node = node.sort_by("source")

    def descend(
        low: int, high: int, first_draw: np.ndarray, draws: np.ndarray, levels: int
    ) -> Iterator[pa.Table]:
        if high - low == 1 or levels == 0:
            shard_range = {
                "low": np.full(len(draws), low),
                "high": np.full(len(draws), high),
            }
            allocation = {
                "source": node["source"],
                "quota": node["quota"],
                "first_draw": first_draw,
                "draws": draws,
            }
            yield pa.table(shard_range | allocation).filter(draws > 0)
            return
        middle = (low + high) // 2
        capacity = int(draws.sum()) * (middle - low) // (high - low)
        left_draws = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(draws, capacity)
        yield from descend(low, middle, first_draw, left_draws, levels - 1)
        yield from descend(
            middle, high, first_draw + left_draws, draws - left_draws, levels - 1
        )

    bounds = node["low"][0].as_py(), node["high"][0].as_py()
    return pa.concat_tables(
        descend(
            *bounds,
            node["first_draw"].to_numpy(),
            node["draws"].to_numpy(),
            LEVELS_PER_PASS,
        )
    )


def _version_hash() -> Column:
    """Return a content hash that distinguishes rows with the same id or a null id."""
    return F.xxhash64(document_text(), "source", F.isnull("source")).alias("version")


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until the sources below their epoch cap use up the remaining budget.
    """
    sizes = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    weighted = join_groups(
        sizes,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    sources = store(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )

    weight = F.col("weight")
    max_words = F.col("source_size") * float(recipe.max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_words
        remaining_budget = F.sum("source_size") * float(recipe.budget) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_scale,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, max_words))
        scale = next_scale


@stores_result
def _assign_draws_to_shards(
    documents: DataFrame, sources: DataFrame, recipe: MixConfig, shards: int
) -> DataFrame:
    block_words = recipe.block_words
    seeded_hash = partial(F.xxhash64, F.lit(recipe.seed))

    quotas = sources.select(
        "source", F.ceil(F.col("target") / block_words).alias("quota")
    )
    draw = F.explode(F.sequence("first_draw", F.col("first_draw") + F.col("draws") - 1))
    block = F.pmod(
        F.col("draw") * BLOCK_STRIDE + F.pmod(seeded_hash("source"), "quota"), "quota"
    )
    allocations = split_quotas(quotas, shards, recipe.seed)
    # Force a sort-merge join. The planner estimates this size from the few source rows it is exploded from,
    # and would otherwise broadcast every block in the corpus.
    blocks = (
        allocations.withColumn("draw", draw)
        .select("source", block.alias("block"), "shard")
        .hint("merge")
    )

    sampled = _select_up_to_target(_compute_word_offsets(documents, sources, recipe))
    assigned = join_groups(
        sampled.withColumn("block", F.floor(F.col("start") / block_words)),
        blocks,
        ["source", "block"],
    )
    return assigned.select(
        *DOCUMENT_KEY,
        "epoch",
        "shard",
        seeded_hash("shard", "epoch", *DOCUMENT_KEY).alias("shuffle_key"),
    )


def _compute_word_offsets(
    documents: DataFrame, sources: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Compute each document's ``start`` word offset in every epoch needed to reach its source's target.

    The cumulative sum over a source of n rows is split into sqrt(n) stripes, which limits each window partition to
    about sqrt(n) rows.
    """
    doc_sizes = (
        documents.filter("size > 0")
        .groupBy(*DOCUMENT_KEY, "source")
        .agg(F.sum("size").alias("words"))
    )
    doc_hash = F.xxhash64(F.lit(recipe.seed), *DOCUMENT_KEY)
    striped = join_groups(
        doc_sizes, broadcast_if_small(sources), ["source"]
    ).withColumn("stripe", F.pmod(doc_hash, F.ceil(F.sqrt("source_rows"))))

    def sum_preceding_words(*order_by: Column | str, within: Sequence[str]) -> Column:
        return F.sum("words").over(
            Window.partitionBy(*within).orderBy(*order_by)
        ) - F.col("words")

    stripe_key = ["source", "stripe"]
    totals = striped.groupBy(*stripe_key).agg(F.sum("words").alias("words"))
    offsets = totals.select(
        *stripe_key, sum_preceding_words("stripe", within=["source"]).alias("offset")
    )
    with_offsets = join_groups(
        striped.withColumn(
            "in_stripe", sum_preceding_words(doc_hash, *DOCUMENT_KEY, within=stripe_key)
        ),
        offsets,
        stripe_key,
    )

    last_epoch = F.ceil(F.try_divide("target", "source_size")).cast("int") - 1
    with_epochs = with_offsets.filter("target > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    start = F.col("epoch") * F.col("source_size") + F.col("offset") + F.col("in_stripe")
    return store(
        with_epochs.select(
            *DOCUMENT_KEY, "epoch", "source", "target", "words", start.alias("start")
        )
    )


def _select_up_to_target(doc_offsets: DataFrame) -> DataFrame:
    """Select the documents that end within each source's target, plus the one that best fills the gap, if any."""
    within_target = F.col("start") + F.col("words") <= F.col("target")
    gaps = doc_offsets.filter(
        ~within_target & (F.col("start") < F.col("target"))
    ).select("source", "start")
    candidates = join_groups(
        doc_offsets.filter(~within_target).drop("start"),
        broadcast_if_small(gaps),
        ["source"],
    )
    gap = F.col("target") - F.col("start")
    abs_error = F.abs(F.col("words") - gap)
    columns = [*DOCUMENT_KEY, "epoch", "start"]
    best = (
        candidates.filter(abs_error < gap)
        .groupBy("source")
        .agg(F.min(F.struct(abs_error, *columns)).alias("best"))
    )
    best_fit_docs = best.select("source", *(f"best.{column}" for column in columns))
    return (
        doc_offsets.filter(within_target)
        .select("source", *columns)
        .unionByName(best_fit_docs)
    )
