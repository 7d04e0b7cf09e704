"""Report queries that take ``(spark, data_dir)`` and run corpus operators on a snapshot's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.llm import (
    decontamination,
    exact_duplicates,
    language,
    licenses,
    mixing,
    near_duplicates,
    passages,
    personal_data,
    tokens,
    warc,
)
from loglantern.sources.scratch import new_staging_path

# Snapshot data mix: source weights cycle through 5, 2, 1, with a total budget of 1.5 times the corpus size.
MIX_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(budget=1.5, max_epochs=2)

# PII kinds that are detected without a context keyword.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a snapshot table."""
    return f"{data_dir}/{name}.parquet"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and BPE tokens per document, and flag documents over 512 tokens."""
    return tokens.count_tokens(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix uses from each document, along with its source's size and target."""
    docs = _read_documents(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.build_cyclic_weights(docs, MIX_WEIGHTS), MIX_CONFIG
    ).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and hash the matched item ids."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` of training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's passages of 50 or more words shared with other documents, and its deduplicated text."""
    return passages.deduplicate_passages(_read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest for the base kinds, plus serialized spans for all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return personal_data.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the most restrictive category among them."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return near_duplicates.near_duplicate_groups(
        _read_documents(spark, data_dir), near_duplicates.SimilarityConfig(0.85)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to new WARC files with deduplicated payloads, then read back each page's record."""
    archive_dir = new_staging_path(spark)
    warc.archive_pages(spark.read.parquet(table_path(data_dir, "pages")), archive_dir)
    return warc.read_archived_pages(spark, archive_dir).drop("url", "archive", "offset")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained for that group."""
    duplicate_groups = exact_duplicates.exact_duplicate_groups(
        spark, table_path(data_dir, "documents")
    )
    return duplicate_groups.drop("locator").withColumnRenamed("digest", "text_sha256")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))
