"""Tests for language identification with error-correcting output codes."""

import random

import numpy as np
import pytest

from routetally.llm import queries
from routetally.llm.language import (
    LanguageIdentifier,
    fit_language_identifier,
    filter_by_language,
    make_codewords,
)
from routetally.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents_df,
    make_documents_df,
    generate_text,
)
from tests.support import to_multiset, tuples


@pytest.mark.parametrize(("languages", "wrong_bits"), [(4, 1), (6, 7), (30, 6)])
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    codewords = make_codewords(languages)
    model = LanguageIdentifier(
        [], codewords, None, None, np.full(codewords.shape, 1 / codewords.shape[1])
    )
    margins = 5.0 * codewords
    for row in margins:
        row[random.Random(0).sample(range(len(row)), wrong_bits)] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[3.0, -4.0]])
    for reliability, expected_class in (([0.5, 0.5], 1), ([0.9, 0.1], 0)):
        model = LanguageIdentifier(
            [], codewords, None, None, np.array([reliability] * 2)
        )
        assert model.decode(margins).argmax() == expected_class


def test_learns_many_languages_from_small_sample(spark):
    def make_text(language, seed):
        letters = random.Random(language).sample("abcdefghijklmnopqrstuvwxyzабвгд", 7)
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(30))

    rows = [(n, make_text(n % 9, n), f"l{n % 9}", "web") for n in range(270)]
    model = fit_language_identifier(
        make_documents_df(spark, rows[:180]), max_examples=60
    )
    predictions = tuples(
        model.identify(make_documents_df(spark, rows[180:])).select(
            "lang", "lang_pred", "ambiguous"
        )
    )
    assert all(
        label == predicted and not ambiguous
        for label, predicted, ambiguous in predictions
    )


def test_tie_is_flagged_as_ambiguous(spark):
    docs = make_documents_df(
        spark,
        [(0, generate_text(0, 50), "b", "web"), (1, generate_text(0, 50), "a", "web")],
    )
    predictions = (
        fit_language_identifier(docs)
        .identify(docs)
        .select("lang_pred", "score", "ambiguous")
    )
    assert to_multiset(predictions) == to_multiset([("a", 0.5, True)] * 2)


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents_df(spark)
    model = fit_language_identifier(docs)
    predictions = tuples(model.identify(docs).select("lang_pred", "score"))
    assert predictions[:4] == [("und", 0.0)] * 4 and all(
        0 < score <= 1 for _, score in predictions[4:]
    )
    assert [language for language, _ in predictions[5:-1]] == [
        row[2] for row in EDGE_CASE_DOCUMENTS[5:-1]
    ]
    assert to_multiset(filter_by_language(docs, model, ["de"])) == to_multiset(
        docs.filter("doc_id = 6")
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(0, "word", None, "web")], [("und", 0.0)]),
        ([(0, "word", "en", "web")], [("en", 1.0)]),
    ],
    ids=["no rows", "no language", "one language"],
)
def test_handles_insufficient_training_data(spark, rows, expected):
    docs = make_documents_df(spark, rows)
    assert (
        tuples(
            fit_language_identifier(docs).identify(docs).select("lang_pred", "score")
        )
        == expected
    )


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    predictions = queries.document_languages(spark, medium_tables).filter("held_out")
    match_counts = to_multiset(
        predictions.join(
            read_table(spark, medium_tables, "documents"), "doc_id"
        ).selectExpr("lang = lang_pred")
    )
    assert match_counts[True,] >= 0.99 * match_counts.total() > 0
