"""Count byte-level BPE tokens, with merges vectorized across pre-tokens."""

import json
import os
import re
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from loglantern.llm.arrays import (
    lengths_to_offsets,
    ranges,
    find_run_offsets,
    sum_segments,
)
from loglantern.llm.batches import by_size, map_slices
from loglantern.llm.text import select_id_and_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization pattern used by byte-level tokenizers. Merges never cross a pre-token boundary.
PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"

# Letters, numbers and whitespace occur only in the first four Unicode planes, and most texts use only the first (BMP).
PLANE_SIZE, WRITTEN_PLANES = 2**16, 4
SURROGATES = range(0xD800, 0xE000)
NON_BMP_PATTERN = re.compile(r"[^\x00-\uFFFF]")

# Bytes that map to their own code point in a vocabulary file. The rest map to consecutive code points from 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# BPE runs once per distinct pre-token in a slice, so larger slices reduce redundant work.
SLICE_BYTES = 4 * 2**20

END = NO_RANK = np.iinfo(np.int32).max


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, limit: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row, including duplicates.

    ``tokenizer_path`` points to a tokenizer JSON file and defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    Texts are counted without truncation or added BOS/EOS tokens; a special token inside a text counts as
    one token. Null or empty text has zero bytes and zero tokens. Null ids are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    bpe = ByteBpe.load(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )

    def count_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(texts),
            "n_tokens": bpe.count(texts.to_pylist()),
        }

    schema = "doc_id long, n_bytes long, n_tokens long"
    counts = map_slices(
        select_id_and_text(docs),
        count_batch,
        schema,
        partial(by_size, limit=SLICE_BYTES),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


@dataclass(frozen=True)
class ByteBpe:
    """The merge table of a byte-level BPE vocabulary. ``pairs`` is sorted, and ``ranks`` is a parallel array.

    ``joinable[a, b]`` is true if any merge joins a symbol ending in byte ``a`` to one starting with byte ``b``.
    ``first_plane_pre_token`` is a faster ``pre_token`` for texts that have no code point beyond U+FFFF.
    """

    symbol_of_byte: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    symbol_of_rank: np.ndarray
    joinable: np.ndarray
    special: re.Pattern
    pre_token: re.Pattern
    first_plane_pre_token: re.Pattern

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a tokenizer JSON file, rejecting configurations that would give wrong counts, such as a normalizer."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = tokenizer["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        ]
        left, right, merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32
        ).T

        ranks = np.arange(len(merges), dtype=np.int32)
        creation_ranks = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(creation_ranks, merged, ranks)
        if np.any(np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks):
            raise ValueError(f"{path} ranks a merge before one that makes its parts")

        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_chars = [
            chr(256 + non_printable.index(byte) if byte in non_printable else byte)
            for byte in range(256)
        ]
        boundary_pairs = {a[-1] + b[0] for a, b in merges}
        special_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]),
            key=len,
            reverse=True,
        )
        pairs = _pack_pair(left, right)
        order = np.argsort(pairs)
        return cls(
            np.array([vocab[char] for char in byte_chars], np.int32),
            pairs[order],
            ranks[order],
            merged.copy(),
            np.array(
                [[a + b in boundary_pairs for b in byte_chars] for a in byte_chars]
            ),
            re.compile("|".join(map(re.escape, special_tokens)) or "(?!)"),
            _compile_pre_token_pattern(WRITTEN_PLANES),
            _compile_pre_token_pattern(1),
        )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, offsets, special_counts = [], [0], []
        for text in texts:
            segments = self.special.split(text)
            pattern = (
                self.pre_token
                if NON_BMP_PATTERN.search(text)
                else self.first_plane_pre_token
            )
            for segment in segments:
                pre_tokens += pattern.findall(segment)
            offsets.append(len(pre_tokens))
            special_counts.append(len(segments) - 1)
        encoded = pa.array(pre_tokens, pa.large_string()).dictionary_encode()
        lengths = pc.binary_length(encoded.dictionary).to_numpy()
        content = np.frombuffer(
            encoded.dictionary.buffers()[2] or b"", np.uint8, lengths.sum()
        )
        token_counts = self._tokens_per_sequence(content, lengths_to_offsets(lengths))
        return (
            sum_segments(token_counts[encoded.indices.to_numpy()], np.array(offsets))
            + special_counts
        )

    def _tokens_per_sequence(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Count tokens per byte sequence, first splitting at boundaries that no merge can cross.

        Without splitting, a very long sequence would need one iteration per merge rank.
        """
        splits = np.union1d(
            offsets, np.flatnonzero(~self.joinable[content[:-1], content[1:]]) + 1
        )
        return sum_segments(
            self._surviving_symbols(content, np.diff(splits)),
            np.searchsorted(splits, offsets),
        )

    def _surviving_symbols(
        self, content: np.ndarray, byte_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the number of symbols in each byte sequence after applying all merges.

        The sequences share one array, each terminated by an ``END`` sentinel. Each iteration merges all
        occurrences of each sequence's lowest-ranked pair and removes sequences with no mergeable pairs left.
        """
        symbols = np.insert(self.symbol_of_byte[content], np.cumsum(byte_lengths), END)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        lengths = byte_lengths + 1
        sequence_ids = np.arange(len(byte_lengths))
        symbol_counts = np.zeros(len(sequence_ids), np.int64)
        while len(sequence_ids):
            symbol_counts[sequence_ids] = lengths - 1
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = min_ranks != NO_RANK
            keep_mask = np.repeat(is_active, lengths)
            positions = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[positions] = self.symbol_of_rank[ranks[positions]]
            keep_mask[positions + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[positions] = True
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            positions = np.flatnonzero(is_merged[keep_mask])
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[is_active]
            sequence_ids = sequence_ids[is_active]

            for changed in (positions - 1, positions):
                ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return symbol_counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = _pack_pair(left, right)
        indices = np.minimum(
            np.searchsorted(self.pairs, pair_keys), len(self.pairs) - 1
        )
        return np.where(self.pairs[indices] == pair_keys, self.ranks[indices], NO_RANK)


@cache
def _compile_pre_token_pattern(planes: int) -> re.Pattern:
    """Compile ``PRE_TOKEN_PATTERN`` with its character classes expanded to the ranges the tokenizers library uses.

    Regex engines ship different Unicode versions and disagree on thousands of newer letters.
    """
    characters = "".join(
        chr(code_point)
        for code_point in range(planes * PLANE_SIZE)
        if code_point not in SURROGATES
    )
    pattern = PRE_TOKEN_PATTERN
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        runs = (
            normalizers.Replace(Regex(f"[^{char_class}]+"), ",")
            .normalize_str(characters)
            .strip(",")
            .split(",")
        )
        pattern = pattern.replace(
            char_class, "".join(f"{run[0]}-{run[-1]}" for run in runs)
        )
    return re.compile(pattern)


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other merge position in a run of overlapping pairs, such as "aaaa", starting from the left."""
    run_lengths = np.diff(find_run_offsets(positions - np.arange(len(positions))))
    return positions[ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0]


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in tokenizer["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
