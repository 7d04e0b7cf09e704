"""Group near-duplicate documents using LSH on SetSketch registers, a likelihood filter and exact verification.

Documents that share a band hash to the same bucket. The pairs in a bucket are never fully enumerated:

1. Identical shingle sets are deduplicated to one representative.
2. Each bucket's members are compared with its most central member, the pivot, which links duplicates in linear time.
3. Buckets that still span multiple components are unresolved. Members that share too few shingles with other
   components are safely pruned. This covers pages that share boilerplate, however many revisions each one has.
4. The remaining documents are compared in tiles of bounded size. A tile skips pairs that are already connected and
   emits only edges that merge components. The largest component of a family (the documents connected by
   unresolved buckets) is not compared with itself.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
)
from loglantern.llm.batches import map_slices
from loglantern.llm.components import (
    EDGE_SCHEMA,
    with_component_id,
    find_connected_components,
)
from loglantern.llm.set_sketch import (
    NUM_REGISTERS,
    JointLikelihood,
    Shingles,
    pack,
    sketch,
    unpack_sketches,
)
from loglantern.llm.stages import hint_shuffle_hash, store, stores_result
from loglantern.llm.text import document_id, select_id_and_text

# Maximum probability that a pair at the threshold shares no band (a false negative). Bands are as wide as this allows.
MISS_CHANCE = 1e-5

# A tile compares two blocks. A block has about this many documents, and fewer if they are long.
BLOCK_DOCUMENTS = 128
SHINGLES_PER_DOCUMENT = 2000


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle at least one word"
            )

    @property
    def band_width(self) -> int:
        """Registers per band. The probability that two registers are equal is at least their sets' similarity."""
        widths = range(1, NUM_REGISTERS + 1)
        valid_widths = (
            width
            for width in widths
            if (1 - self.threshold**width) ** (NUM_REGISTERS // width) <= MISS_CHANCE
        )
        return max(valid_widths, default=1)

    def is_met(
        self, intersection: Column | np.ndarray, union: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether these set sizes meet the threshold. Integer arithmetic keeps the inclusive boundary exact."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection * ratio.denominator >= union * ratio.numerator


@stores_result
def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for every row.

    Words are split on whitespace, ignoring ASCII case. Texts are never truncated, and a text shorter than a shingle
    counts as one shingle. Null or empty texts have no shingles and match nothing. Duplicate rows are treated as one
    document and get the same result. A row whose id is null, or is shared with a different shingle set, is never
    matched and always kept. Other columns are ignored, and empty input produces no rows. ``block_documents``
    affects only performance.
    """
    texts = select_id_and_text(docs)
    schema = "doc_id long, n_shingles long, digest binary, registers binary"
    sketches = store(map_slices(texts, partial(_compute_sketches, similarity), schema))
    representatives = _group_identical_sets(sketches)
    distinct_sketches = sketches.join(
        representatives.filter("doc_id = representative"), "doc_id", "left_semi"
    ).drop("digest")

    members = _get_bucket_members(distinct_sketches, similarity)
    candidates = store(
        distinct_sketches.join(members, "doc_id", "left_semi")
        .join(texts, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    pivot_components = find_connected_components(
        _find_pivot_edges(members, candidates, similarity)
    )
    unresolved = _find_unresolved_members(
        members, pivot_components, candidates, similarity
    )
    tile_edges = _links_in_tiles(unresolved, candidates, similarity, block_documents)
    components = find_connected_components(pivot_components.unionByName(tile_edges))

    groups = with_component_id(
        representatives, components, "representative", "component_id"
    )
    with_groups = sketches.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component)
    return with_groups.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows with the smallest id in each group from ``near_duplicate_groups``, unchanged."""
    duplicate_ids = hint_shuffle_hash(
        near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return (
        docs.select(document_id(), F.struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def _compute_sketches(similarity: SimilarityConfig, part: pa.RecordBatch) -> dict:
    shingle_sets = Shingles.of(part["text"], similarity.shingle_words).hashed_sets()
    return {
        "doc_id": part["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "registers": pack(sketch(shingle_sets)),
    }


@stores_result
def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each id eligible for matching to its ``representative``, the smallest id with the same shingle set."""
    versions = sketches.filter("doc_id IS NOT NULL").groupBy("doc_id")
    versions = versions.agg(
        F.collect_set("digest").alias("digests"),
        F.max("n_shingles").alias("n_shingles"),
    )
    eligible = versions.filter("size(digests) = 1 AND n_shingles > 0").selectExpr(
        "doc_id", "digests[0] AS digest"
    )
    digest_stats = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    joined = eligible.join(store(digest_stats.filter("copies > 1")), "digest", "left")
    return joined.select(
        "doc_id", F.coalesce("first", "doc_id").alias("representative")
    )


@stores_result
def _get_bucket_members(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members and ``pivot`` of each LSH ``bucket`` with at least two documents.

    The pivot is the member whose buckets have the largest total size.
    """
    width = similarity.band_width
    bands = [
        F.xxhash64(F.lit(band), F.substring("registers", band * width + 1, width))
        for band in range(NUM_REGISTERS // width)
    ]
    banded = sketches.select("doc_id", F.explode(F.array(*bands)).alias("bucket"))
    collisions = store(
        banded.join(
            store(banded.groupBy("bucket").count().filter("count > 1")), "bucket"
        )
    )
    centrality = collisions.groupBy("doc_id").agg(
        F.sum("count").alias("reach"), F.collect_set("bucket").alias("buckets")
    )
    members = centrality.select("doc_id", "reach", F.explode("buckets").alias("bucket"))
    pivots = members.groupBy("bucket").agg(
        F.min_by("doc_id", F.struct(-F.col("reach"), "doc_id")).alias("pivot")
    )
    return collisions.drop("count").join(store(pivots), "bucket")


def _find_pivot_edges(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Match bucket members against their pivot. Text is joined only for pairs that pass the sketch filter."""

    def join_pair_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        for endpoint in ("high", "low"):
            renamed = (
                F.col(column).alias(f"{endpoint}_{column}") for column in columns
            )
            pairs = pairs.join(
                candidates.select(F.col("doc_id").alias(endpoint), *renamed), endpoint
            )
        return pairs

    def filter_by_sketch(part: pa.RecordBatch) -> dict:
        sizes = part["high_n_shingles"].to_numpy(), part["low_n_shingles"].to_numpy()
        likelihood = JointLikelihood(
            unpack_sketches(part["high_registers"]),
            unpack_sketches(part["low_registers"]),
            *sizes,
        )
        return _filter_edges(part, likelihood.may_reach(similarity.threshold))

    def verify_pairs(part: pa.RecordBatch) -> dict:
        texts = pa.concat_arrays([part["high_text"], part["low_text"]])
        shingle_sets = Shingles.of(texts, similarity.shingle_words).exact_sets()
        is_match = [
            _meets_similarity_threshold(high, [low], similarity)[0]
            for high, low in zip(shingle_sets, shingle_sets[part.num_rows :])
        ]
        return _filter_edges(part, np.array(is_match))

    endpoints = F.greatest("doc_id", "pivot").alias("high"), F.least(
        "doc_id", "pivot"
    ).alias("low")
    pairs = members.filter("doc_id != pivot").select(*endpoints).distinct()
    likely_pairs = map_slices(
        join_pair_columns(pairs, "registers", "n_shingles"),
        filter_by_sketch,
        EDGE_SCHEMA,
    )
    return map_slices(
        join_pair_columns(likely_pairs, "text"), verify_pairs, EDGE_SCHEMA
    )


def _filter_edges(pairs: pa.RecordBatch, mask: np.ndarray) -> dict:
    return {endpoint: pairs[endpoint].filter(mask) for endpoint in ("high", "low")}


def _meets_similarity_threshold(
    query_set: np.ndarray, other_sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Check whether the exact Jaccard similarity of the sorted ``query_set`` to each other set meets the threshold."""
    sizes = np.array([len(other) for other in other_sets])
    shingles = np.concatenate(other_sets)
    intersection = sum_segments(
        query_set[np.searchsorted(query_set, shingles) % len(query_set)] == shingles,
        lengths_to_offsets(sizes),
    )
    return similarity.is_met(intersection, len(query_set) + sizes - intersection)


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with each bucket's minimum id (``first``) and set size (``least``)."""
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_open"),
        F.min("doc_id").alias("first"),
        F.min("n_shingles").alias("least"),
    )
    return members.join(store(bucket_stats.filter("is_open").drop("is_open")), "bucket")


@stores_result
def _find_unresolved_members(
    members: DataFrame,
    stars: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the bucket members that could still match a document in another component.

    Pivots have already been compared with their whole bucket. For other members, a new match can only come from
    shingles that occur in multiple components, and the matching set is at least as large as the smallest in the
    bucket. Together these give an upper bound on a member's similarity.
    """
    non_pivots = members.filter("doc_id != pivot").join(
        candidates.select("doc_id", "n_shingles"), "doc_id"
    )
    non_pivots = store(
        with_component_id(non_pivots.drop("pivot"), stars, "doc_id", "component")
    )
    unresolved = store(_find_unresolved_buckets(non_pivots))

    texts = candidates.select("doc_id", "text").join(unresolved, "doc_id", "left_semi")
    with_counts = unresolved.join(
        _count_shared_shingles(
            with_component_id(texts, stars, "doc_id", "component"), similarity
        ),
        "doc_id",
    )
    max_intersection = F.col("n_shared")
    min_union = (
        F.col("n_shingles") + F.greatest("least", max_intersection) - max_intersection
    )
    return _find_unresolved_buckets(
        store(
            with_counts.filter(similarity.is_met(max_intersection, min_union)).select(
                *non_pivots.columns
            )
        )
    )


def _count_shared_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count each text's shingles that also occur in another ``component`` as ``n_shared``, omitting texts with none."""

    def explode_shingles(part: pa.RecordBatch) -> dict:
        shingle_sets = Shingles.of(part["text"], similarity.shingle_words).hashed_sets()
        row_indices = lengths_to_segment_ids(
            np.array([len(shingles) for shingles in shingle_sets])
        )
        return {
            "shingle": np.concatenate(shingle_sets).view(np.int64),
            "holder": part["holder"].take(row_indices),
        }

    def get_shingles_by(column: str) -> DataFrame:
        return map_slices(
            texts.selectExpr(f"{column} AS holder", "text"),
            explode_shingles,
            "shingle long, holder long",
        )

    shingle_stats = (
        get_shingles_by("component")
        .groupBy("shingle")
        .agg((F.min("holder") < F.max("holder")).alias("is_shared"))
    )
    shared = get_shingles_by("doc_id").join(
        store(shingle_stats.filter("is_shared").select("shingle")),
        "shingle",
        "left_semi",
    )
    return shared.groupBy(F.col("holder").alias("doc_id")).agg(
        F.count("*").alias("n_shared")
    )


def _links_in_tiles(
    undecided: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Find edges within each *family* (documents connected by unresolved buckets), assigning each pair to one tile.

    Documents outside a family's main (largest) component fill its first blocks, and the main component fills the
    rest. Main-component blocks are never the ``left`` side of a tile.
    """
    families = find_connected_components(
        undecided.filter("doc_id > first").selectExpr("doc_id AS high", "first AS low")
    )
    load = (
        F.greatest(F.lit(1), F.col("n_shingles") / SHINGLES_PER_DOCUMENT)
        / block_documents
    )
    documents = undecided.select("doc_id", "component", load.alias("load")).distinct()
    documents = store(with_component_id(documents, families, "doc_id", "family"))

    loads = (
        documents.groupBy("family", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("family")
    )
    layouts = loads.agg(
        F.max(F.struct("load", "component")).alias("main"), F.sum("load").alias("total")
    ).select(
        "family",
        F.col("main.component").alias("main_component"),
        F.ceil("main.load").alias("main_blocks"),
        F.ceil(F.col("total") - F.col("main.load")).alias("loose_blocks"),
    )
    is_main = F.col("component") == F.col("main_component")
    doc_hash = F.xxhash64("doc_id")
    non_main_blocks = F.col("loose_blocks")
    block = F.when(
        is_main, non_main_blocks + F.pmod(doc_hash, "main_blocks")
    ).otherwise(F.pmod(doc_hash, non_main_blocks))
    num_paired_blocks = F.when(is_main, non_main_blocks).otherwise(
        non_main_blocks + F.col("main_blocks")
    )
    with_blocks = documents.join(store(layouts), "family").select(
        "doc_id",
        "component",
        "family",
        block.alias("block"),
        num_paired_blocks.alias("partners"),
    )
    paired_block = F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    replicated = with_blocks.join(candidates, "doc_id").withColumn(
        "partner", paired_block
    )
    tiles = replicated.withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )
    return tiles.groupBy("family", "left", "right").applyInArrow(
        lambda tile: _find_tile_edges(tile, similarity), EDGE_SCHEMA
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's left and right blocks and return edges that merge the components of matching documents."""
    block, sizes, initial_components = (
        tile[name].to_numpy() for name in ("block", "n_shingles", "component")
    )
    registers = unpack_sketches(tile["registers"])
    width = similarity.band_width
    bands = registers[:, : NUM_REGISTERS // width * width].reshape(
        len(registers), -1, width
    )
    shingle_sets = Shingles.of(
        tile["text"].combine_chunks(), similarity.shingle_words
    ).exact_sets()

    components = initial_components.copy()
    is_pending = block == tile["right"][0].as_py()
    for row in np.flatnonzero(block == tile["left"][0].as_py()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (components != components[row]))
        candidates = candidates[
            (bands[candidates] == bands[row]).all(axis=2).any(axis=1)
        ]
        likelihood = JointLikelihood(
            registers[candidates], registers[row], sizes[candidates], sizes[row]
        )
        candidates = candidates[likelihood.may_reach(similarity.threshold)]
        if len(candidates):
            matches = candidates[
                _meets_similarity_threshold(
                    shingle_sets[row],
                    [shingle_sets[other] for other in candidates],
                    similarity,
                )
            ]
            to_merge = np.append(components[matches], components[row])
            components[np.isin(components, to_merge)] = to_merge.min()
    high, low = np.unique(
        np.stack([initial_components, components])[:, initial_components != components],
        axis=1,
    )
    return pa.table({"high": high, "low": low})
