"""Compare token counts with the tokenizers library. The texts are synthetic, and some are deliberately malformed."""

import os
import random
import sys
from string import ascii_letters

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglantern.llm.queries import token_counts
from loglantern.llm.tokens import (
    DEFAULT_VOCABULARY,
    PLANE_SIZE,
    SURROGATES,
    ByteBpe,
    count_tokens,
)
from tests.llm.support import documents, make_numbered_documents
from tests.support import values

TEXT_FRAGMENTS = [
    "a",
    "aa",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'LL",
    "1",
    "½",
    *"é語🙂=\0",
]
ANY_TEXT = st.text(st.characters(exclude_categories=["Cs"]))


def vocabulary(name=DEFAULT_VOCABULARY):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(vocabulary())
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load(vocabulary())


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "<|endof"]) | ANY_TEXT
        ).map("".join),
        min_size=1,
    )
)
def test_counts_match_library_for_arbitrary_text(bpe, library_counts, texts):
    assert list(bpe.count(texts)) == library_counts(texts)


def test_pre_tokenization_matches_library_for_all_code_points(bpe):
    pre_tokenizer = Tokenizer.from_file(vocabulary()).pre_tokenizer
    for plane_start in range(0, sys.maxunicode, PLANE_SIZE):
        text = "".join(
            chr(code)
            for code in range(plane_start, plane_start + PLANE_SIZE)
            if code not in SURROGATES
        )
        expected = [
            text[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)
        ]
        assert bpe.pre_token.findall(text) == expected
        assert plane_start or bpe.first_plane_pre_token.findall(text) == expected


def test_counts_match_library_for_unicode_version_dependent_characters(
    bpe, library_counts
):
    texts = [
        f"x{character}'s 1{character}'ll"
        for character in "\u0558\u1c89\U00011de0\U0002ebf0\U000323b0"
    ]
    assert list(bpe.count(texts)) == library_counts(texts)


def test_counts_match_library_for_long_text_without_spaces(bpe, library_counts):
    ideographs = [chr(code) for code in range(0x4E00, 0x5E00)]
    texts = [
        "".join(random.Random(2).choices(letters, k=200_000))
        for letters in (ascii_letters, ideographs)
    ]
    assert list(bpe.count(texts)) == library_counts(texts)


def test_handles_edge_case_and_long_texts(spark, library_counts):
    long_word = "".join(random.Random(1).choices("abcdefgh", k=30_000))
    texts = [
        None,
        "",
        " ",
        "a<|endoftext|> b",
        "a" * 100_001,
        long_word,
        "many words " * 500_000,
    ]
    texts += [" x" * 512, " x" * 513]
    actual = values(
        count_tokens(make_numbered_documents(spark, texts)).orderBy("doc_id"),
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual == [
        (len((text or "").encode()), n, n > 512)
        for text, n in zip(texts, library_counts(texts))
    ]
    assert [over_limit for _, _, over_limit in actual[-2:]] == [False, True]


def test_counts_match_library_for_sample_documents(spark, sample_dir, library_counts):
    texts = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet").orderBy("doc_id"), "text"
    )
    actual = sorted(values(token_counts(spark, sample_dir), "doc_id", "n_tokens"))
    assert [n_tokens for _, n_tokens in actual] == library_counts(texts)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    assert (
        values(
            count_tokens(documents(spark, [(None, "a b")] * 2)), "doc_id", "n_tokens"
        )
        == [(None, 2)] * 2
    )
    assert count_tokens(documents(spark, [])).count() == 0


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_counts):
    invalid_utf8_df = make_numbered_documents(spark, [""]).withColumn(
        "text", F.unhex(F.lit("61FF62")).cast("string")
    )
    assert values(count_tokens(invalid_utf8_df), "n_tokens") == library_counts(["a�b"])


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(vocabulary("word_bpe_49k.json"))
