"""Tests that each pipeline stage is applied to the previous stage's output. All insults are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from routetally.llm.tables import materialize_compressed
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    DOCUMENT_SCHEMA,
    INSULTS,
    SYLLABLES,
    document_table,
    generate_text,
    split_words,
)
from tests.support import tuples

LANGUAGES = list(SYLLABLES)
CLEAN = [
    (n, generate_text(n, 120, LANGUAGES[n % 3]), LANGUAGES[n % 3], f"s{n % 2}")
    for n in range(100, 160)
]
TOXIC = [
    (n, f"{generate_text(n, 40)} {INSULTS[n % 5]} {INSULTS[n % 3]}", "en", "s0")
    for n in range(200, 230)
]
OBFUSCATED_TOXIC = (300, f"{generate_text(300, 40)} s t u p 1 d", "en", "s1")
NEAR_DUPLICATE = (301, f"{CLEAN[2][1]} ther", "en", "s1")


def write_corpus(data_dir, rows):
    table = document_table(rows)
    pq.write_table(
        table.append_column("score", pa.repeat("mine", len(table))),
        data_dir / "documents.parquet",
    )
    labels = {
        "doc_id": [row[0] for row in CLEAN + TOXIC],
        "toxic": [0] * len(CLEAN) + [1] * len(TOXIC),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_output(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        [*EDGE_CASE_DOCUMENTS, *CLEAN, *TOXIC, OBFUSCATED_TOXIC, NEAR_DUPLICATE],
    )
    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize_compressed(stage(spark, tables[-1], data_dir), name))
    assert all(table.columns == DOCUMENT_SCHEMA.names for table in tables[1:-1])
    raw, non_toxic, language_filtered, deduplicated, mixed, packed = map(tuples, tables)

    def get_dropped_ids(before, after):
        return {row[0] for row in before} - {row[0] for row in after}

    assert get_dropped_ids(raw, non_toxic) == {
        row[0] for row in [*TOXIC, OBFUSCATED_TOXIC]
    }
    assert (
        {0, 1, 2, 3} <= get_dropped_ids(non_toxic, language_filtered) <= {0, 1, 2, 3, 4}
    )
    assert (
        get_dropped_ids(language_filtered, deduplicated) == {NEAR_DUPLICATE[0]}
        and len(language_filtered) - len(deduplicated) == 3
    )
    words_before, words_after = (
        sum(len(split_words(row[1])) for row in rows) for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=3) and all(
        len(row[1]) == row[4] for row in mixed
    )
    assert sum(row[1] == 0 for row in packed) == len(mixed) and not get_dropped_ids(
        mixed, packed
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert tuples(corpus_pipeline.run(spark, write_corpus(tmp_path, []))) == []
