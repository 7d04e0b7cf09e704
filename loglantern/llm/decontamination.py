"""Benchmark contamination detection with a prefix-filtered set join, using only Spark SQL functions.

Each window of a benchmark item is a set of shingles at known offsets. A document that contains the window
contains all of them, so the rarest shingle (a prefix of length one) is a sufficient join key. The first pass
over the corpus counts shingle frequencies. The second joins on the prefixes, applies length and position filters,
and extracts candidate spans for exact verification. Neither pass shuffles the corpus.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.llm.stages import store, stores_result
from loglantern.llm.text import (
    document_id,
    document_text,
    lower_ascii,
    text_version,
    exclude_documents,
)
from loglantern.operators.matching import join_groups, union_all

# A word is a run of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SHINGLE_WORDS = 3
# Documents are split into overlapping segments, which limits each row to this many words plus one window.
SEGMENT_WORDS = 512
# Rows per broadcast, each with at most three numeric columns. Larger benchmarks are joined one block at a time.
BROADCAST_BLOCK_ROWS = 2_000_000

DOCUMENT_KEY = ["doc_id", "version"]


@stores_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_rows: int = BROADCAST_BLOCK_ROWS,
) -> DataFrame:
    """Find the windows of the benchmark items (``item_id``, ``text``) that occur in each document.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    ASCII case, punctuation and whitespace. Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match),
    ``occurrences`` (zero-based word offset and length), the sorted ``item_ids``, ``contaminated``, and
    ``version`` (a hash of the text).

    Texts are never truncated. Null or empty documents have no words, and null or empty items have no windows. Items
    with a null id count towards ``n_hit`` but are omitted from ``item_ids``. Duplicate rows produce one result row;
    distinct texts that share an id, including a null id, produce one each. Other columns are ignored. An empty
    benchmark flags no documents, and an empty corpus returns no rows.
    """
    windows = store(_build_benchmark_windows(benchmark, window_words))
    shingles = store(_build_window_shingles(windows))
    widths = [width for (width,) in shingles.select("width").distinct().collect()] or [
        SHINGLE_WORDS
    ]
    corpus = _build_corpus_shingles(docs, widths, window_words)

    def count_shingles(block: DataFrame) -> DataFrame:
        return corpus.join(block, "shingle", "left_semi").groupBy("shingle").count()

    counts = _broadcast_join_in_blocks(
        shingles.select("shingle").distinct(), count_shingles, block_rows
    )
    candidates = _broadcast_join_in_blocks(
        _select_prefix_shingles(shingles, counts),
        lambda block: _find_candidates(corpus, block),
        block_rows,
    )

    word_counts = (
        candidates.filter("opens_text").select(*DOCUMENT_KEY, "n_words").distinct()
    )
    return join_groups(
        word_counts, _verify_candidates(candidates, windows), DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("occurrences", F.array()).alias("occurrences"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        "version",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving the remaining rows unchanged."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window_words).filter("contaminated")
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        lower_ascii(document_text()), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _hash_shingle(start: Column, width: int) -> Column:
    return F.xxhash64(*(F.get("words", start + offset) for offset in range(width)))


def _slice_words(step: int, length: int, last_start: Column) -> Column:
    """Return slices of ``words`` that start ``step`` apart. There is always at least one, which may be empty."""
    starts = F.sequence(F.lit(0), F.greatest(last_start, F.lit(0)), F.lit(step))
    return F.transform(starts, lambda start: F.slice("words", start + 1, length))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (``phrase``, ``item_id``) pairs for the sliding windows of each item."""
    items = benchmark.select("item_id", _tokenize())
    window = F.explode(_slice_words(1, window_words, F.size("words") - window_words))
    phrases = items.select("item_id", window.alias("words")).withColumn(
        "phrase", F.array_join("words", " ")
    )
    return phrases.filter("phrase != ''").select("phrase", "item_id").distinct()


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    """Explode windows into shingles. A window shorter than a shingle yields a narrower one, as the hash skips nulls."""
    tokenized = (
        windows.select("phrase").distinct().withColumn("words", F.split("phrase", " "))
    )
    length = F.size("words")
    width = F.least(length, F.lit(SHINGLE_WORDS))
    exploded = tokenized.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), length - width))
    )
    shingle = _hash_shingle(F.col("offset"), SHINGLE_WORDS)
    return exploded.select(
        "phrase",
        "offset",
        length.alias("length"),
        width.alias("width"),
        shingle.alias("shingle"),
    )


def _build_corpus_shingles(
    docs: DataFrame, widths: Sequence[int], window_words: int
) -> DataFrame:
    """Return a row per segment, word position (``place``) and shingle width. Texts with no words get one position."""
    tokenized = docs.select(document_id(), text_version(), _tokenize())
    segments = _slice_words(
        SEGMENT_WORDS, SEGMENT_WORDS + window_words - 1, F.size("words") - 1
    )
    segmented = tokenized.select(
        *DOCUMENT_KEY, F.size("words").alias("n_words"), segments.alias("segments")
    )
    exploded = segmented.select(
        *DOCUMENT_KEY,
        "n_words",
        F.posexplode_outer("segments").alias("segment", "words"),
    )
    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))
    shingles = [_hash_shingle(F.col("place"), width) for width in widths]
    shingle = shingles[0] if len(shingles) == 1 else F.explode(F.array(*shingles))
    return exploded.withColumn("place", F.explode(positions)).withColumn(
        "shingle", shingle
    )


def _broadcast_join_in_blocks(
    build_df: DataFrame, join: Callable[[DataFrame], DataFrame], block_rows: int
) -> DataFrame:
    """Broadcast-join ``build_df`` one block at a time to avoid skew from frequent shingles."""
    build_df = store(build_df)
    num_blocks = max(1, math.ceil(build_df.count() / block_rows))
    blocks = (
        build_df.filter(F.pmod("shingle", F.lit(num_blocks)) == block_id)
        for block_id in range(num_blocks)
    )
    return union_all([store(join(F.broadcast(block))) for block in blocks])


def _select_prefix_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each window's rarest shingle with its offset and the window length, deduplicated across windows."""
    sort_key = F.struct(F.coalesce("count", F.lit(0)), "shingle", "offset", "length")
    rarest = (
        shingles.join(counts, "shingle", "left")
        .groupBy("phrase")
        .agg(F.min(sort_key).alias("rarest"))
    )
    return rarest.select("rarest.shingle", "rarest.offset", "rarest.length").distinct()


def _find_candidates(corpus: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Extract window-sized spans around prefix matches. Also keep each text's first position for its word count."""
    start = F.col("place") - F.col("offset")
    in_bounds = start.between(0, SEGMENT_WORDS - 1) & (
        start + F.col("length") <= F.size("words")
    )
    prefix_lookup = prefixes.withColumnRenamed("shingle", "prefix")
    joined = corpus.join(
        prefix_lookup, (F.col("shingle") == F.col("prefix")) & in_bounds, "left"
    )
    is_first_position = (F.col("segment") == 0) & (F.col("place") == 0)
    return joined.filter(F.col("prefix").isNotNull() | is_first_position).select(
        *DOCUMENT_KEY,
        "n_words",
        is_first_position.alias("opens_text"),
        F.struct(
            (F.col("segment") * SEGMENT_WORDS + start).alias("start"), "length"
        ).alias("occurrence"),
        F.array_join(F.slice("words", start + 1, "length"), " ").alias("phrase"),
    )


def _verify_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate exact window matches per document. A phrase repeated within a document is joined only once."""
    by_phrase = candidates.filter("phrase IS NOT NULL").groupBy(*DOCUMENT_KEY, "phrase")
    matches = by_phrase.agg(F.collect_set("occurrence").alias("occurrences")).join(
        windows, "phrase"
    )
    doc_matches = matches.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.flatten(F.collect_set("occurrences"))).alias("occurrences"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    positions = F.transform(
        "occurrences",
        lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
    )
    return doc_matches.withColumn(
        "n_hit", F.size(F.array_distinct(F.flatten(positions)))
    )
