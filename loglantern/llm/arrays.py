"""Flat array representation of tokenized text, and NumPy helpers shared by the corpus operators."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

NO_WORD_ID = -1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    mixed = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment in a flat array, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive offsets. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Words have equal ``ids`` if and only if they are equal."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        lengths = sum_segments(
            is_word, lengths_to_offsets(tokens.value_lengths().to_numpy())
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def table(
        self, starts: np.ndarray, lengths: np.ndarray, width: int, step: int = 1
    ) -> np.ndarray:
        """Gather a row of word ids from each start, forwards or backwards, padded from its length to ``width``."""
        positions = np.arange(width)
        padded_ids = np.append(self.ids, np.int32(NO_WORD_ID))
        return padded_ids[
            np.where(
                positions < lengths[:, None], starts[:, None] + step * positions, -1
            )
        ]

    def hashes(self, id_matrix: np.ndarray) -> np.ndarray:
        """Hash each row of ids to 64 bits. The hash depends only on the words, so it is consistent across tasks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*word_bytes, b""]), np.uint64
        )
        row_hashes = np.zeros(len(id_matrix), np.uint64)
        for column in id_matrix.T:
            row_hashes = row_hashes * GOLDEN_GAMMA + word_hashes[column]
        return mix64(row_hashes)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode the given word spans to strings, with one space after each word."""
        spaced_vocabulary = pc.binary_join_element_wise(self.vocabulary, "", " ")
        words = spaced_vocabulary.take(self.ids[ranges(starts, lengths)])
        return pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(lengths).astype(np.int32), words
            ),
            "",
        )
