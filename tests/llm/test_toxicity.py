"""Tests for Viterbi deobfuscation and toxicity detection. All insults are synthetic test data."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from routetally.llm import queries
from routetally.llm.deobfuscation import Deobfuscator, build_lattice
from routetally.llm.toxicity import drop_toxic, fit_toxicity
from routetally.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    INSULTS,
    make_edge_case_documents_df,
    make_documents_df,
    generate_text,
)
from tests.support import to_multiset, tuples

LABEL_DDL = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_text(n, 60) + (" " + " ".join(rng.sample(INSULTS, 2))) * (n % 4 == 0)
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (1, None),
        (4, 0),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        make_documents_df(spark, texts), spark.createDataFrame(labels, LABEL_DDL)
    )


@pytest.mark.parametrize(
    ("disguised", "restored"),
    [
        ("1d10t", "idiot"),
        ("ther S T U P I D oned", "ther stupid oned"),
        ("l.o.s.e.r.", "loser."),
        ("traaaaaash!!!", "trash!!!"),
        ("w0rthle$$", "worthless"),
        ("st*pid stuupid", "stupid stupid"),
        ("1 d 1 0 t", "idiot"),
        ("ther,  oned!\n(2024) 3.14", "ther,  oned!\n(2024) 3.14"),
        (None, ""),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, disguised, restored):
    assert Deobfuscator(model.characters)(pa.array(["ther", disguised, "ed"])) == [
        "ther",
        restored,
        "ed",
    ]


@pytest.mark.parametrize("stretch", ["1d10t", "$$t-up1d", "l 0 s", "thhe3r!", "a*b"])
def test_viterbi_matches_exhaustive_search(model, stretch):
    deobfuscator = Deobfuscator(model.characters)

    def compute_path_cost(path):
        state, total_cost = 0, 0.0
        for emitted, channel_cost in [*path, (" ", 0.0)]:
            state, model_cost = deobfuscator.step(state, emitted)
            total_cost += channel_cost + model_cost
        return total_cost

    assert deobfuscator.decode(stretch) == "".join(
        emitted
        for emitted, _ in min(product(*build_lattice(stretch)), key=compute_path_cost)
    )


def test_detects_single_obfuscated_insult_at_end_of_long_text(spark, model):
    texts = [
        generate_text(1000, 20_000),
        f"{generate_text(1000, 20_000)} 1 d 1 0 t",
        "l0000ser",
        generate_text(1001, 5),
    ]
    predictions = tuples(
        model.score(make_documents_df(spark, texts), with_restored=True).select(
            "predicted", "restored"
        )
    )
    assert [predicted for predicted, _ in predictions] == [0, 1, 1, 0]
    assert predictions[2][1] == "loser"


def test_edge_case_documents_are_scored_and_preserved(spark, model):
    docs_df = make_edge_case_documents_df(spark)
    scores = tuples(model.score(docs_df).select("score", "predicted", "row"))
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row[0] < 0.5 and row[1:] == (0, "mine") for row in scores
    )
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(docs_df)


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_DOCUMENTS], ids=["no documents", "no toxic label"]
)
def test_predicts_non_toxic_without_positive_labels(spark, rows):
    docs_df = make_documents_df(spark, rows)
    untrained_model = fit_toxicity(
        docs_df, spark.createDataFrame([(0, 0), (7, 0), (5, None)], LABEL_DDL)
    )
    assert tuples(untrained_model.score(docs_df).select("score", "predicted")) == [
        (0.0, 0)
    ] * len(rows)


def test_held_out_labels_are_predicted(spark, medium_tables):
    scores_df = queries.toxicity_scores(spark, medium_tables)
    assert scores_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_df = scores_df.filter(col("held_out")).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    confusion = to_multiset(held_out_df.select("toxic", "predicted"))
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
        and confusion[1, 1] > 0
    )
