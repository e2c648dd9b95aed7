from __future__ import annotations

import zlib
from statistics import mean

import pytest
from pyspark.sql.functions import col

from starkeep.llm.language import drop_unidentified, identify_language, train_filter
from starkeep.llm.queries import document_languages
from tests.llm.corpus import (
    collect_sorted,
    documents,
    edge_case_documents,
    physical_plan,
    generate_text,
    stored,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Ten synthetic languages, so that the filter needs a second plane. Adjacent languages share consonants.
SYLLABLES = {
    f"l{i}": [
        consonant + vowel
        for consonant in "bcdfghjklmnpq"[i : i + 4]
        for vowel in "aeiouäö"[i % 3 :]
    ]
    for i in range(10)
}


def make_labelled_docs(seeds: range, num_words: int) -> list[tuple]:
    return [
        (seed, generate_text(seed, num_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


def predict_languages(model, docs):
    return docs.select(
        "*", identify_language(model, col("text")).alias("guess")
    ).collect()


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(0, None, "l0"), (0, "zzz www", None), (None, "", "l1")]
    return train_filter(
        documents(
            spark, make_labelled_docs(range(20), 200) + unusable_rows, LABELLED_SCHEMA
        )
    )


def test_classifies_unseen_texts_without_shuffle(spark, model):
    assert model.languages == sorted(SYLLABLES)
    rows = predict_languages(
        model,
        documents(spark, make_labelled_docs(range(100, 105), 30), LABELLED_SCHEMA),
    )
    assert all(
        row.guess.lang_pred == row.lang and 0.9 < row.guess.score <= 1 for row in rows
    )
    assert "Exchange" not in physical_plan(
        spark.range(3).select(identify_language(model, col("id")))
    )


def test_corrects_for_false_positives_in_saturated_filter(spark):
    saturated_model = train_filter(
        documents(spark, make_labelled_docs(range(20), 200), LABELLED_SCHEMA),
        max_filter_bytes=4096,
    )
    assert (
        saturated_model.planes.size == 4096
        and saturated_model.false_positive_rates.max() > 0.5
    )
    unknown_lang_text = generate_text(
        0,
        3000,
        [consonant + vowel for consonant in "βγδζθκλμνπρστ" for vowel in "αεηιουω"],
    )
    rows = predict_languages(
        saturated_model,
        documents(
            spark,
            [*make_labelled_docs(range(100, 102), 400), (0, unknown_lang_text, None)],
            LABELLED_SCHEMA,
        ),
    )
    assert all(row.guess.lang_pred == row.lang for row in rows if row.lang)
    assert (
        max(row.guess.score for row in rows if not row.lang)
        < saturated_model.false_positive_rates.max() - 0.2
    )


def test_edge_cases_get_one_valid_prediction_per_row(spark, model):
    rows = predict_languages(model, documents(spark, edge_case_documents()))
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.guess.lang_pred in SYLLABLES and 0 <= row.guess.score <= 1
            if has_letter
            else row.guess == ("und", 0)
        )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 5000, SYLLABLES['l0'])} {generate_text(2, 60_000, SYLLABLES['l9'])}"
    assert (
        predict_languages(model, documents(spark, [(1, text)]))[0].guess.lang_pred
        == "l9"
    )


def test_breaks_ties_alphabetically(spark):
    docs = documents(
        spark, [(1, "same words", "yy"), (2, "same words", "xx")], LABELLED_SCHEMA
    )
    assert {
        row.guess.lang_pred for row in predict_languages(train_filter(docs), docs)
    } == {"xx"}


def test_learns_languages_from_downsampled_data(spark):
    sampled_model = train_filter(
        documents(spark, make_labelled_docs(range(60), 200), LABELLED_SCHEMA),
        rows_per_language=15,
    )
    rows = predict_languages(
        sampled_model,
        documents(spark, make_labelled_docs(range(100, 102), 50), LABELLED_SCHEMA),
    )
    assert all(row.guess.lang_pred == row.lang for row in rows)


def test_drops_only_unidentified_documents(spark, model):
    known_lang_row = (1, generate_text(7, 20, SYLLABLES["l3"]))
    docs = documents(
        spark,
        [
            known_lang_row,
            known_lang_row,
            (2, None),
            (3, "42"),
            (4, "Совсем другой язык"),
        ],
    )
    filtered = drop_unidentified(docs, model)
    assert (filtered.columns, collect_sorted(filtered, "doc_id", "text")) == (
        docs.columns,
        [known_lang_row, known_lang_row],
    )


def test_empty_model_identifies_nothing_and_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "some words", None), (2, "42", None)], LABELLED_SCHEMA)
    empty_model = train_filter(docs)
    assert {row.guess for row in predict_languages(empty_model, docs)} == {("und", 0)}
    assert collect_sorted(drop_unidentified(docs, empty_model), "doc_id") == [(1,)]
    assert (
        predict_languages(
            train_filter(documents(spark, [], LABELLED_SCHEMA)), documents(spark, [])
        )
        == []
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    labels = dict(stored(data_root / "sf0.01", "documents", "doc_id", "lang"))
    rows = document_languages(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out) > 0.97
    )
