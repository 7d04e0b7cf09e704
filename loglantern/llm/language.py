"""Language identification: calibrated logistic regression on the TF-IDF of character n-grams."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.llm.arrays import lengths_to_segment_ids, find_run_offsets
from loglantern.llm.batches import Batches, by_size, map_slices, distribute_library
from loglantern.llm.logistic import Example, FtrlParams, fit_temperature, softmax
from loglantern.llm.text import document_id, document_text

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
SPACE = ord(" ")

FIT_SCHEMA = "used array<long>, weights binary, temperature double"


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training settings for the classifier.

    The sample has at most ``max_rows`` full texts, roughly balanced across languages. It is cut short if its vectors
    reach ``max_entries`` non-zero values. Every ``calibration_stride``-th text is held out for temperature scaling.
    """

    max_rows: int = 5000
    max_entries: int = 10_000_000
    calibration_stride: int = 5
    optimizer: FtrlParams = FtrlParams()
    seed: int = 0


class SparseVectors(NamedTuple):
    """Sparse vectors in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``slots`` maps features to rows of ``weights``; zero-weight features share row 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of each language for each text."""
        rows, features, values = compute_tf_idf(texts, self.idf)
        slots = self.slots[features]
        logits = [
            np.bincount(rows, values * column[slots], len(texts))
            for column in self.weights.T
        ]
        return softmax(np.column_stack(logits) / self.temperature)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null ``lang`` and at least one letter in their text.

    Document frequencies are computed over all such rows, including duplicates. The weights are fitted in a single
    task on a bounded sample that does not depend on row order. If there are no such rows, the model always
    predicts ``und``.
    """
    labelled = docs.select(document_id(), document_text(), F.col("lang").cast("string"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    counts = dict(labelled.groupBy("lang").count().collect())
    languages = tuple(sorted(counts))
    slots = np.zeros(NUM_FEATURES, np.int32)
    if not languages:
        return LanguageModel(
            (UNDETERMINED_LANGUAGE,),
            np.ones(NUM_FEATURES, np.float32),
            slots,
            np.zeros((1, 1)),
            1.0,
        )
    idf = (
        1
        + np.log(
            (1 + sum(counts.values())) / (1 + _count_document_frequencies(labelled))
        )
    ).astype(np.float32)

    def fit(batches: Batches) -> Batches:
        weights, temperature = _fit_classifier(
            list(_iter_examples(batches, languages, config)), len(languages), config
        )
        nonzero = np.flatnonzero(weights.any(axis=1))
        yield pa.record_batch(
            {
                "used": [nonzero],
                "weights": [weights[nonzero].tobytes()],
                "temperature": [temperature],
            }
        )

    sample = (
        _sample_by_language(labelled, counts, idf, config)
        .repartition(1)
        .sortWithinPartitions("place")
    )
    ((nonzero, weights, temperature),) = sample.mapInArrow(fit, FIT_SCHEMA).collect()
    slots[nonzero] = np.arange(len(nonzero)) + 1
    weights = np.frombuffer(weights, np.float32).reshape(-1, len(languages))
    return LanguageModel(
        languages, idf, slots, np.pad(weights, [(1, 0), (0, 0)]), temperature
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its probability ``score`` for every row.

    Predictions use only the text, which is never truncated. Texts that are null, empty or have no letters get
    ``und`` with score 0. Ties go to the first language in code point order. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    predicted = docs.select(
        document_id(), _predict_language(docs, model).alias("prediction")
    )
    return predicted.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop rows whose language is undetermined or scores below ``min_score``, leaving the rest unchanged."""
    predicted = docs.select(
        F.struct("*").alias("row"), _predict_language(docs, model).alias("prediction")
    )
    is_identified = (F.col("prediction.lang_pred") != UNDETERMINED_LANGUAGE) & (
        F.col("prediction.score") >= min_score
    )
    return predicted.filter(is_identified).select("row.*")


def count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count the hashed character n-grams in each text, after normalising it to lowercase words and single spaces."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = _build_case_folding_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ]
    key_type = np.min_scalar_type((len(padded) + 1) << FEATURE_BITS)
    rows = (
        lengths_to_segment_ids(np.array([len(text) for text in padded], int)).astype(
            key_type
        )
        << FEATURE_BITS
    )
    keep_mask = (code_points != SPACE) | (np.roll(code_points, 1) != SPACE)
    keep_mask[find_run_offsets(rows)[:-1]] = True
    code_points = code_points[keep_mask]
    rows = rows[keep_mask]

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[shift:]
        ) * NGRAM_MULTIPLIER
        within_text = rows[shift:] == rows[: len(hashes)]
        keys.append((rows[shift:] | (hashes >> (32 - FEATURE_BITS)))[within_text])
    sorted_keys = np.sort(np.concatenate(keys))
    offsets = find_run_offsets(sorted_keys)
    unique_keys = sorted_keys[offsets[:-1]].astype(np.int64)
    return SparseVectors(
        unique_keys >> FEATURE_BITS, unique_keys & (NUM_FEATURES - 1), np.diff(offsets)
    )


def compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequency."""
    rows, features, counts = count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return SparseVectors(
        rows,
        features,
        (values / np.sqrt(np.bincount(rows, values**2))[rows]).astype(np.float32),
    )


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    """Build the prediction column.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it for each filter on its fields.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = by_size([pa.record_batch({"text": texts})])
        probabilities = np.concatenate(
            [model.probabilities(batch["text"]) for batch in batches]
        )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        predicted = np.where(
            has_letter,
            np.array(model.languages)[probabilities.argmax(axis=1)],
            UNDETERMINED_LANGUAGE,
        )
        score = np.where(
            predicted == UNDETERMINED_LANGUAGE, 0.0, probabilities.max(axis=1)
        )
        return pa.StructArray.from_arrays([predicted, score], ["lang_pred", "score"])

    distribute_library(docs.sparkSession)
    return predict.asNondeterministic()(document_text())


def _count_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> dict:
        doc_counts = np.bincount(count_ngrams(batch["text"]).features)
        return {
            "feature": np.flatnonzero(doc_counts),
            "texts": doc_counts[doc_counts > 0],
        }

    partial_counts = map_slices(
        labelled.select("text"), count_batch, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), NUM_FEATURES
    )


def _sample_by_language(
    labelled: DataFrame, counts: dict[str, int], idf: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Draw and vectorize a balanced sample, ranking rows by a seeded hash scaled by their language's row count.

    The sample keys are selected before any text is shuffled.
    """
    hashed = labelled.withColumn(
        "lot",
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), *labelled.columns), 1),
    )
    lang_count = F.map_from_arrays(
        F.lit(list(counts)), F.lit([float(n) for n in counts.values()])
    )[F.col("lang")]
    ranked_keys = (
        hashed.select("lot", (F.col("lot") * lang_count).alias("place"))
        .distinct()
        .orderBy("place", "lot")
    )
    sample = hashed.join(
        F.broadcast(ranked_keys.limit(config.max_rows)), "lot"
    ).dropDuplicates(["lot"])

    def vectorize(batch: pa.RecordBatch) -> dict:
        rows, features, values = compute_tf_idf(batch["text"], idf)
        offsets = find_run_offsets(rows).astype(np.int32)
        return {
            "place": batch["place"],
            "lang": batch["lang"],
            "features": pa.ListArray.from_arrays(offsets, features.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, values),
        }

    return map_slices(
        sample,
        vectorize,
        "place double, lang string, features array<int>, values array<float>",
    )


def _iter_examples(
    batches: Batches, languages: tuple[str, ...], config: TrainingConfig
) -> Iterator[Example]:
    num_entries = 0
    for batch in batches:
        for features, values, language in zip(
            batch["features"], batch["values"], batch["lang"].to_pylist()
        ):
            num_entries += len(features)
            if num_entries <= config.max_entries:
                yield Example(
                    features.values.to_numpy(),
                    values.values.to_numpy(),
                    languages.index(language),
                )


def _fit_classifier(
    examples: list[Example], num_classes: int, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    holdout = slice(config.calibration_stride - 1, None, config.calibration_stride)
    calibration = examples[holdout]
    del examples[holdout]
    weights = config.optimizer.fit(examples, NUM_FEATURES, num_classes)
    logits = np.array(
        [values @ weights[features] for features, values, _ in calibration]
    ).reshape(-1, num_classes)
    return weights, fit_temperature(
        logits, np.array([example.label for example in calibration], int)
    )
