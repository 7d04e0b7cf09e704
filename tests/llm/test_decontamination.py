import random
import re
import string

import pytest

from loglantern.llm.decontamination import (
    SEGMENT_WORDS,
    WORD_PATTERN,
    find_contamination,
)
from tests.llm.support import documents, make_unique_words, make_text, table
from tests.support import values

BENCHMARK_WORDS = make_unique_words(14, "item")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


def tokenize(text):
    return tuple(
        re.findall(WORD_PATTERN, (text or "").translate(ASCII_LOWERCASE_TABLE))
    )


def brute_force_contamination(text, items):
    words, ngram_index = tokenize(text), {}
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index.setdefault(item_words[start : start + 10], set()).add(item_id)
    matched_positions, matched_ids = set(), set()
    for start in range(len(words)):
        for end in range(start + 1, min(start + 10, len(words)) + 1):
            if words[start:end] in ngram_index:
                matched_positions.update(range(start, end))
                matched_ids |= ngram_index[words[start:end]]
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions),
    )


@pytest.mark.parametrize("block_rows", [10**6, 40], ids=["one block", "several blocks"])
def test_contamination_matches_brute_force(spark, block_rows):
    rng = random.Random(5)

    def make_random_text(word_count):
        return " ".join(rng.choices("abc", k=word_count))

    items = [(length, make_random_text(length)) for length in (4, 6, 9, 10, 11, 30)]
    items += [(1, " ".join(BENCHMARK_WORDS))] * 2 + [
        (100, " ".join(BENCHMARK_WORDS[2:13])),
        (2, "Émile"),
        (2, "two words"),
    ]
    items += [(None, "an item without id"), (7, None), (8, " ?! ")]
    texts = [
        *(make_random_text(rng.randint(1, 300)) for _ in range(25)),
        *(
            f"{make_text(SEGMENT_WORDS - offset, offset)} {' '.join(BENCHMARK_WORDS[:10])}"
            for offset in (-1, 0, 1, 5, 9, 10)
        ),
        "-".join(BENCHMARK_WORDS).upper()
        + " and again: "
        + ",\n".join(BENCHMARK_WORDS[1:12]),
        " ".join(BENCHMARK_WORDS[:9]),
        " ".join(BENCHMARK_WORDS[:7] + ["other"] + BENCHMARK_WORDS[7:]),
        f"{make_text(30_000, 'long')} {' '.join(BENCHMARK_WORDS)}",
        *(
            None,
            "",
            "...",
            "ÉMILE",
            "émile",
            "two",
            "Two words",
            "An item, without ID.",
        ),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "two words"),
        (None, "ÉMILE"),
        (None, "clean"),
    ]

    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), block_rows=block_rows
    )
    actual = values(result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in set(rows)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), benchmark(spark, [])
    )
    assert sorted(values(result, "n_words", "occurrences", "contaminated")) == [
        (0, [], False),
        (2, [], False),
    ]
