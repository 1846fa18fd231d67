"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the tables directory. All stages except the last
return only the columns of the ``documents`` table. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from routetally.llm.jaccard_join import drop_near_duplicates
from routetally.llm.language import fit_language_identifier, filter_by_language
from routetally.llm.mixing import apply_mix, plan_mix, round_robin_weights
from routetally.llm.packing import pack
from routetally.llm.queries import (
    END_ID,
    MAX_EPOCHS,
    MIX_SHARE,
    SOURCE_WEIGHTS,
    TOKENIZER,
    WINDOW,
    with_checksums,
)
from routetally.llm.tables import materialize_compressed
from routetally.llm.tokenizing import read_tokenizer
from routetally.llm.toxicity import drop_toxic, fit_toxicity
from routetally.session import build_session
from routetally.sources.tables import read_table
from routetally.storage import release_materialized

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Null and empty texts are kept."""
    return drop_toxic(
        docs.select(COLUMNS), fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no identifiable language. A null ``lang`` alone does not drop a document."""
    return filter_by_language(docs.select(COLUMNS), fit_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match source weights. Repeats keep their id; wordless texts are dropped."""
    mixed_df = apply_mix(
        plan_mix(
            docs.select(COLUMNS),
            round_robin_weights(SOURCE_WEIGHTS),
            MIX_SHARE,
            MAX_EPOCHS,
        )
    )
    return mixed_df.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence segments with their token ids. A document is packed once per input row."""
    return with_checksums(pack(docs, read_tokenizer(TOKENIZER), END_ID, WINDOW))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize_compressed(stage(spark, docs, sf_dir), name)
        if stage_index:
            release_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.target
    )
