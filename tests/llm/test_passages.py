import random
import re
from collections import defaultdict

import pytest

from loglantern.llm.passages import deduplicate_passages
from loglantern.llm.queries import repeated_passages
from tests.llm.support import documents, make_numbered_documents, make_text
from tests.support import collect_rows, values


def tokenize(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def brute_force_passages(rows, window_size):
    """Yield the expected result for each document by looking up every sliding window of words."""
    tokenized_docs = [(doc_id, tokenize(text)) for doc_id, text in rows]
    doc_ids_by_hash = defaultdict(set)
    for doc_id, words in tokenized_docs:
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            doc_ids_by_hash[hash(words[start : start + window_size])].add(doc_id)
    for doc_id, words in tokenized_docs:
        repeated, removed = set(), set()
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            matched_ids = doc_ids_by_hash[hash(words[start : start + window_size])]
            repeated.update(
                range(start, start + window_size) if len(matched_ids) > 1 else ()
            )
            removed.update(
                range(start, start + window_size) if min(matched_ids) < doc_id else ()
            )
        yield doc_id, len(repeated), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(result, rows, window_size):
    actual = values(result, "doc_id", "n_repeated_words", "n_removed_words", "text")
    expected = sorted(brute_force_passages(rows, window_size), key=str)
    assert sorted([(*row[:3], tokenize(row[3])) for row in actual], key=str) == expected
    assert any(0 < removed < repeated for _, repeated, removed, _ in expected)


@pytest.mark.parametrize(
    ("lead_words", "run_rows"), [(3, 10**6), (2, 4)], ids=["whole runs", "split runs"]
)
def test_handles_interleaved_matches_in_small_vocabulary(spark, lead_words, run_rows):
    rng = random.Random(lead_words)
    vocabulary = ["a", "a\x01", "é"]
    rows = [
        (i - 5, " ".join(rng.choices(vocabulary, k=rng.randint(0, 90))))
        for i in range(120)
    ]
    rows += [
        rows[7],
        (3, rows[9][1]),
        (None, rows[11][1]),
        (200, None),
        (201, "a " * 50),
        (202, "a\t" * 9),
    ]
    assert_matches_brute_force(
        deduplicate_passages(documents(spark, rows), 9, lead_words, run_rows), rows, 9
    )


def test_fifty_word_passage_is_kept_only_in_first_document(spark):
    passage = make_text(50, "passage")
    too_short = make_text(49, "short")
    long_text = make_text(200_000, "long")
    texts = [
        f"Ü {passage} end",
        "näive\n" + passage.replace(" ", "\n ") + "  rest",
        f"{long_text} {passage}",
        f"one {too_short}",
        f"two {too_short}",
        f"{make_text(60, 'own')} {make_text(60, 'own')}",
    ]
    first, second, third, *unchanged = sorted(
        collect_rows(deduplicate_passages(make_numbered_documents(spark, texts))),
        key=str,
    )
    assert (first["repeated"], first["removed"]) == (
        [{"start": 2, "end": 2 + len(passage)}],
        [],
    )
    assert [row["text"] for row in (first, second, third)] == [
        texts[0],
        "näive\nrest",
        f"{long_text} ",
    ]
    assert [(row["has_repeat"], row["text"]) for row in unchanged] == [
        (False, text) for text in texts[3:]
    ]


def test_passages_match_brute_force_on_sample_data(spark, sample_dir):
    rows = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert_matches_brute_force(repeated_passages(spark, sample_dir), rows, 50)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_passages(documents(spark, [])).count() == 0
