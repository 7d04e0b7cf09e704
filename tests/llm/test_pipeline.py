"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from collections import Counter

import corpus_pipeline
from loglantern.llm.stages import stores_result
from tests.llm.support import documents, make_unique_words, make_text, table
from tests.support import values

BENCHMARK_QUESTION = make_text(12, "question")
ORIGINAL_WORDS = make_unique_words(200, "original")

CLEAN_DOCUMENTS = [
    *(
        (doc_id, make_text(30, doc_id), "xx", ["web", "books", None][doc_id % 3])
        for doc_id in range(10, 40)
    ),
    (1, " ".join(ORIGINAL_WORDS), None, "web"),
    (None, make_text(30, "unnamed"), "xx", "web"),
    (2, make_text(20_000, "long"), "xx", "books"),
]
DROPPED_BY_STAGE = {
    "language_id": [
        (50, None, "xx", "web"),
        (51, "", None, None),
        (52, "1 2 3", "xx", "web"),
    ],
    "exact_dedup": [(53, "\n".join(ORIGINAL_WORDS), "xx", "books"), CLEAN_DOCUMENTS[0]],
    "near_dedup": [(54, " ".join(ORIGINAL_WORDS[:-30]).upper(), "xx", "web")],
    "decontamination": [
        (55, f"{make_text(300, 'leak')} {BENCHMARK_QUESTION}.", "xx", "web"),
        (None, BENCHMARK_QUESTION, "xx", "web"),
    ],
}


def snapshot(spark, data_dir, rows):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    expected = Counter(
        CLEAN_DOCUMENTS + [row for rows in DROPPED_BY_STAGE.values() for row in rows]
    )
    data_dir = snapshot(spark, tmp_path, list(expected.elements()))
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = stores_result(stage)(spark, docs_df, data_dir)
        expected -= Counter(DROPPED_BY_STAGE[name])
        assert docs_df.dtypes == input_df.dtypes
        assert (
            Counter(values(docs_df, "doc_id", "text", "lang", "source")) == expected
        ), name

    mixed_counts = Counter(
        values(mix_stage(spark, docs_df, data_dir), "doc_id", "text", "lang", "source")
    )
    assert set(mixed_counts) <= set(CLEAN_DOCUMENTS) and max(mixed_counts.values()) == 2


def test_handles_empty_corpus(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, snapshot(spark, tmp_path, []))
    assert mixed_df.count() == 0 and mixed_df.columns[-3:] == [
        "epoch",
        "shard",
        "shuffle_key",
    ]
