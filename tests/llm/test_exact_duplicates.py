import hashlib
import re
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglantern.llm.exact_duplicates import SOURCE_SCHEMA, ExactDeduplicator
from tests.llm.support import make_text
from tests.support import values, write_parquet

LONG_TEXT = make_text(200_000, "long")
FIRST_BATCH = [
    (5, "a b"),
    (6, "a \t\r\n\x0b\x0cb"),
    (7, " a b"),
    (8, "a\xa0b"),
    (9, None),
    (10, "A b"),
    (11, f"{LONG_TEXT} x"),
]
SECOND_BATCH = [
    (1, "a\nb"),
    (1, "a\nb"),
    (None, "a b"),
    (None, "only"),
    (12, ""),
    (13, f"{LONG_TEXT} y"),
    (14, f"{LONG_TEXT}\nx"),
]


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def brute_force_decisions(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[normalize_whitespace(text)].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), not rank)
        for ids in groups.values()
        for rank, doc_id in enumerate(ids)
    )


def collect_decisions(deduplicator):
    return Counter(
        values(deduplicator.decisions(), "doc_id", "keep_id", "group_size", "kept")
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """A helper that writes a source file and returns a new deduplicator using the same state directory."""

    def add_source_file(name, rows, **options):
        records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        write_parquet(
            tmp_path / "new files" / f"{name}.parquet",
            records,
            StructType.fromDDL(SOURCE_SCHEMA),
        )
        return ExactDeduplicator(
            spark, tmp_path / "new files", tmp_path / "state", **options
        )

    return add_source_file


def test_state_survives_restart_and_later_smaller_id_becomes_canonical(
    spark, deliver, tmp_path
):
    assert collect_decisions(
        deliver("first", FIRST_BATCH).update()
    ) == brute_force_decisions(FIRST_BATCH)

    deduplicator = deliver("later", SECOND_BATCH)
    original_append = ExactDeduplicator._append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("stopped by the test")

    with mock.patch.object(
        ExactDeduplicator, "_append", append_then_fail
    ), pytest.raises(Exception, match="stopped"):
        deduplicator.update()
    assert collect_decisions(deduplicator.update()) == brute_force_decisions(
        FIRST_BATCH + SECOND_BATCH
    )
    digests = {
        hashlib.sha256(normalize_whitespace(text).encode()).hexdigest()
        for _, text in FIRST_BATCH + SECOND_BATCH
    }
    assert set(values(deduplicator.decisions(), "digest")) == digests
    assert spark.read.parquet(str(tmp_path / "state" / "checks")).count() == len(
        FIRST_BATCH + SECOND_BATCH
    ) - len(digests)


def test_hash_collisions_are_resolved_by_byte_comparison(deliver):
    deliver("first", FIRST_BATCH)
    deduplicator = deliver(
        "later", SECOND_BATCH, digest=lambda text: F.length(text).cast("string")
    )
    assert collect_decisions(
        deduplicator.update(files_per_batch=1)
    ) == brute_force_decisions(FIRST_BATCH + SECOND_BATCH)
