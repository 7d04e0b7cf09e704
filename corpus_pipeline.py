"""Build a shuffled training mix from raw documents: ``spark-submit corpus_pipeline.py SNAPSHOT OUTPUT``.

Each stage consumes the previous stage's output, and its result is materialized as Parquet and read back.
All stages except the last only filter rows and preserve the input schema. No stage truncates the text,
and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loglantern.llm.decontamination import drop_contaminated
from loglantern.llm.exact_duplicates import drop_exact_duplicates
from loglantern.llm.language import drop_unidentified, train_language_model
from loglantern.llm.mixing import plan_mix, build_cyclic_weights
from loglantern.llm.near_duplicates import drop_near_duplicates
from loglantern.llm.queries import MIX_CONFIG, MIX_WEIGHTS, table_path
from loglantern.llm.stages import stores_result
from loglantern.session import start_session
from loglantern.sources.scratch import temporary_stages


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows and drop documents it cannot confidently identify.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` only excludes a row from training;
    if no row is labelled, no language can be identified. Duplicate rows get the same result.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (similarity 0.8). Rows without words or an id are not clustered."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null text never matches."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight and shuffle the rows into shards.

    Rows without words are excluded. Existing ``epoch``, ``shard`` and ``shuffle_key`` columns are overwritten.
    """
    return plan_mix(docs, build_cyclic_weights(docs, MIX_WEIGHTS), MIX_CONFIG).shuffled(
        docs
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents. Stage outputs are stored in the shared scratch directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stores_result(stage)(spark, docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "snapshot", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    with temporary_stages():
        run(start_session("corpus-pipeline"), args.snapshot).write.parquet(args.output)


if __name__ == "__main__":
    main()
