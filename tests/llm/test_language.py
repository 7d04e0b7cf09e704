"""Language identification tests. The small cases use synthetic languages built from a few syllables each."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loglantern.llm.language import (
    TrainingConfig,
    drop_unidentified,
    identify_languages,
    count_ngrams,
    train_language_model,
)
from loglantern.llm.logistic import Example, FtrlParams, fit_temperature, softmax
from loglantern.llm.queries import language_predictions
from tests.llm.support import documents, make_numbered_documents
from tests.support import collect_rows, values

SYLLABLES = {
    "ka": ["ka", "ki", "ru", "to"],
    "ol": ["ol", "em", "sé", "an"],
    "жу": ["жу", "да", "ни", "ро"],
}
SMALL_SAMPLE = TrainingConfig(max_rows=60)


def generate_text(language, word_count, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def lessons():
    languages = ["ka"] * 300 + ["ol"] * 40 + ["жу"] * 15
    rows = [
        (doc_id, generate_text(language, 20, doc_id), language)
        for doc_id, language in enumerate(languages)
    ]
    return [
        *rows,
        rows[0],
        (900, "no label", None),
        (901, None, "empty"),
        (None, "123", "digits"),
    ]


@pytest.fixture(scope="module")
def model(spark, lessons):
    return train_language_model(documents(spark, lessons), SMALL_SAMPLE)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels = dict(
        values(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "lang")
    )
    predictions = collect_rows(language_predictions(spark, sample_dir))
    held_out = [row for row in predictions if row["held_out"]]
    accuracy = np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out])
    assert len(predictions) == len(labels) and len(held_out) == pytest.approx(
        len(labels) / 3, rel=0.2
    )
    assert accuracy >= 0.98
    assert np.mean([row["score"] for row in held_out]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_handles_rare_languages_long_texts_and_texts_without_letters(spark, model):
    long_text = (
        f"{generate_text('ka', 3, 'opening')} {generate_text('ol', 200_000, 'long')}"
    )
    texts = [
        generate_text("ka", 5, "a"),
        generate_text("жу", 5, "b").upper(),
        long_text,
        None,
        "",
        "12 + 3!",
    ]
    actual = sorted(
        values(
            identify_languages(make_numbered_documents(spark, texts), model),
            "doc_id",
            "lang_pred",
            "score",
        )
    )
    assert model.languages == ("ka", "ol", "жу")
    assert [language for _, language, _ in actual] == [
        "ka",
        "жу",
        "ol",
        "und",
        "und",
        "und",
    ]
    assert all(0.5 < score <= 1 for _, _, score in actual[:3]) and not any(
        score for _, _, score in actual[3:]
    )


def test_drops_unidentified_rows_and_leaves_others_unchanged(spark, model):
    valid_rows = [
        (1, generate_text("ka", 9, 1)),
        (1, generate_text("ka", 9, 1)),
        (None, generate_text("ol", 9, 2)),
    ]
    docs = documents(spark, [*valid_rows, (1, "語語語"), (None, None), (3, "42")])
    result = drop_unidentified(docs, model)
    assert result.columns == docs.columns
    assert Counter(values(result, "doc_id", "text", "version")) == Counter(
        (*row, "extra") for row in valid_rows
    )


def test_training_is_independent_of_row_order(spark, lessons, model):
    retrained = train_language_model(
        documents(spark, lessons[::-1]).repartition(5), SMALL_SAMPLE
    )
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = make_numbered_documents(spark, ["some words"])
    assert values(
        identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_ngrams_are_counted_within_each_text():
    row_indices, _, counts = count_ngrams(pa.array(["Abab, ab", "", "ba"]))
    for row_index, normalized in enumerate([" abab ab ", " ", " ba "]):
        ngrams = Counter(
            normalized[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalized) - n + 1)
        )
        assert sorted(counts[row_indices == row_index]) == sorted(ngrams.values())


def test_l1_penalty_zeroes_uninformative_features():
    examples = [
        Example(np.array([label, 2]), np.array([1.0, 0.01]), label)
        for label in [0, 1] * 50
    ]
    weights = FtrlParams(l1=0.05).fit(examples, features=4, classes=2)
    assert (
        weights[0, 0] > 0 > weights[0, 1]
        and weights[1, 1] > 0
        and not weights[2:].any()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3)) * 2
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
