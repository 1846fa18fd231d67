"""Tests the hidden Markov model against brute-force path enumeration, and its scores on counts and held-out text."""

import math
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from routetally.llm import queries, queries_sql
from routetally.llm.arrays import lengths_to_offsets
from routetally.llm.hmm import HiddenMarkovModel
from routetally.llm.lm_scoring import MarkovLanguageModel
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents_df,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import to_multiset, run_sql, tuples

STATES, SYMBOLS = 3, 4
SEQUENCES = [[0, 1, 2, 3, 1], [2], [3, 3, 0], [1, 0, 2]]


def flatten_with_offsets(sequences):
    return np.concatenate(sequences), lengths_to_offsets(
        [len(sequence) for sequence in sequences]
    )


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    start, *transitions = rng.dirichlet(np.ones(STATES), 1 + STATES)
    return HiddenMarkovModel(
        start, np.array(transitions), rng.dirichlet(np.ones(SYMBOLS), STATES).T
    )


def test_likelihoods_and_expected_counts_match_brute_force(model):
    likelihoods = []
    counts = np.zeros((1 + STATES + SYMBOLS, STATES))
    for sequence in SEQUENCES:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * model.emissions[sequence, path].prod()
            for path in product(range(STATES), repeat=len(sequence))
        }
        likelihoods.append(math.log10(total := sum(path_probs.values())))
        for path, prob in path_probs.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(1 + STATES + symbol for symbol in sequence),
            ]
            np.add.at(counts, (rows, path + path), prob / total)
    assert model.log10_likelihoods(*flatten_with_offsets(SEQUENCES)) == pytest.approx(
        likelihoods, rel=1e-12
    )
    assert model.expected_counts(*flatten_with_offsets(SEQUENCES)) == pytest.approx(
        counts, rel=1e-4
    )


def test_each_em_iteration_increases_likelihood_of_long_sequences(model):
    data = flatten_with_offsets([[0, 1, 2, 3, 3] * 700, [2, 2, 1] * 20])
    log_likelihoods = []
    for _ in range(5):
        log_likelihoods.append(model.log10_likelihoods(*data).sum())
        counts = model.expected_counts(*data)
        assert counts[1 + STATES :].sum() == pytest.approx(len(data[0]), rel=1e-4)
        model = HiddenMarkovModel.from_counts(
            1000 * counts, np.full(SYMBOLS, 1 / SYMBOLS)
        )
    assert -math.inf < log_likelihoods[0] and all(
        before < after for before, after in pairwise(log_likelihoods)
    )


def test_scores_are_independent_of_partitioning_and_tokens_in_memory(spark):
    docs = make_documents_df(
        spark, [generate_text(n, 50, ["en", "de"][n % 2]) for n in range(40)]
    )
    unseen_docs = make_documents_df(spark, [generate_text(99, 80), "never seen", None])
    options = {"states": 2, "iterations": 2, "own_symbols": 10}
    low_memory_scores = MarkovLanguageModel.fit(
        docs.repartition(3), tokens_in_memory=10, **options
    ).score(unseen_docs)
    default_scores = MarkovLanguageModel.fit(docs, **options).score(unseen_docs)
    assert np.array(sorted(tuples(low_memory_scores))) == pytest.approx(
        np.array(sorted(tuples(default_scores))), rel=1e-5
    )


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents_df(spark)
    empty_docs = make_documents_df(spark, [])
    model = MarkovLanguageModel.fit(docs, iterations=1)
    scores = tuples(model.score(docs))
    assert to_multiset([row[:3] for row in scores]) == to_multiset(
        [(row[0], *[len(split_words(row[1])) + 1] * 2) for row in EDGE_CASE_DOCUMENTS]
    )
    assert all(-math.inf < value < 0 for row in scores for value in row[3:])
    assert tuples(model.score(empty_docs)) == []
    untrained_scores = tuples(
        MarkovLanguageModel.fit(empty_docs, iterations=1).score(
            make_documents_df(spark, ["a b"])
        )
    )
    assert (
        untrained_scores[0][:4] == (0, 3, 0, 0.0)
        and -math.inf < untrained_scores[0][4] < 0
    )


def test_baseline_matches_sql_and_model_outperforms_it_on_held_out_text(
    spark, medium_tables
):
    rows = sorted(queries.text_likelihoods(spark, medium_tables).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    training_sql = (
        f"SELECT unnest({[row.doc_id for row in rows if not row.held_out]}) AS doc_id"
    )
    expected = run_sql(
        medium_tables,
        f"WITH training AS ({training_sql}) FROM ({queries_sql.UNIGRAM_LIKELIHOODS})",
    )
    assert np.array(
        [[row[name] for name in expected.column_names] for row in rows]
    ) == pytest.approx(np.array(sorted(tuples(expected))), rel=1e-9)
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) >= 0.95 * len(beats_baseline) > 0
