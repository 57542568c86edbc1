"""Test language identification on held-out data. Synthetic languages are generated from made-up syllables."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterbook.errors import JobError
from quarterbook.llm.language_id import (
    fit_language_model,
    identify_languages,
    run_identify_languages,
)
from quarterbook.llm.linear_svm import fit_svm, one_versus_one
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    write_documents,
)
from tests.support.tables import read_rows, collect_sorted_rows

# Within a family the languages share most of their syllables.
SYLLABLES = {
    "es": "la de co ra men te ción ll ue",
    "pt": "la de co ra men te ção lh ão",
    "it": "la de co ra men te zio gli cch",
    "ru": "на по ко ст ро ый эт ыв",
    "uk": "на по ко ст ро ії єт ґа",
    "xx": "qo xi zu kw",
}


def labelled_texts(seed, texts_per_language, n_words=40):
    rng = random.Random(seed)
    labels = list(SYLLABLES) * texts_per_language
    return [
        (doc_id, generate_text(rng, n_words, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, labelled_texts(0, 30)), texts_per_language=24
    )


def test_svm_maximizes_margin():
    features = np.array([[2, 0], [3, 1], [-2, 0], [-4, -1]], np.float32)
    assert fit_svm(features, np.array([1, 1, -1, -1]), tolerance=1e-6) == pytest.approx(
        [0.5, 0], abs=1e-3
    )


def test_one_versus_one_predicts_by_vote_and_breaks_ties_by_margin():
    predictions, confidence = one_versus_one(
        np.array([[-0.1, 3, 0.2], [1, -2, 0.5], [0, 0, 0]]), 3
    )
    assert predictions.tolist() == [1, 2, 0]
    assert confidence[1] < confidence[2] == 0.5 < confidence[0]


def test_distinguishes_languages_within_family(spark, model):
    assert (
        model.families == (("es", "it", "pt"), ("ru", "uk"), ("xx",))
        and model.weights.shape[1] == 3 + 3 + 1
    )
    held_out = [
        (doc_id, text.upper(), lang) for doc_id, text, lang in labelled_texts(1, 30)
    ]
    assert (
        identify_languages(documents(spark, held_out), model)
        .filter("lang_pred <> lang OR score < 0.5")
        .isEmpty()
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 5_000, SYLLABLES['ru'])} {generate_text(rng, 50_000, SYLLABLES['pt'])}"
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "pt"


def test_training_ignores_row_order_duplicates_and_invalid_rows(
    spark, large_scale, model
):
    rows = labelled_texts(0, 30)
    invalid_rows = [
        (None, None, "es"),
        (1, "123", "fr"),
        (2, "text", None),
        (3, "text", "und"),
    ]
    refitted = fit_language_model(
        documents(spark, rows[::-1] + rows[:1] * 100 + invalid_rows).repartition(3), 24
    )
    assert refitted.families == model.families and np.array_equal(
        refitted.weights, model.weights
    )


def test_handles_edge_cases_and_empty_input(spark, model):
    predictions = identify_languages(
        edge_case_documents(spark).withColumn("score", F.lit("x")), model
    )
    for row in predictions.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letter
            else row[-2:] == (0, "und")
        )
    assert_colliding_columns_preserved(predictions)
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([(1, "some", "en")], ("en", 1))]
)
def test_predicts_with_zero_or_one_training_language(spark, rows, answer):
    predictions = identify_languages(
        documents(spark, ["text"]), fit_language_model(documents(spark, rows))
    )
    assert collect_sorted_rows(predictions.select("lang_pred", "score")) == [answer]


def test_rejects_too_many_languages(spark):
    with pytest.raises(JobError, match="more than 5 languages"):
        fit_language_model(documents(spark, labelled_texts(0, 1)), max_languages=5)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    rows = labelled_texts(0, 12)
    data_dir = write_documents(
        tmp_path,
        [(n, text, "de" if is_held_out(n) else lang) for n, text, lang in rows],
    )
    predictions = run_identify_languages(spark, data_dir).drop("score")
    assert collect_sorted_rows(predictions) == [
        (n, is_held_out(n), lang) for n, _, lang in rows
    ]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir, "documents")}
    held_out = run_identify_languages(spark, sample_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.97
