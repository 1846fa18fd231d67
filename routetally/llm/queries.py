"""Predefined corpus queries. Each takes a SparkSession and a data directory, and reads its input tables in full."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, log1p, octet_length

from routetally.llm.embedding_dedup import find_near_duplicate_vectors
from routetally.llm.jaccard_join import cluster_similar_documents
from routetally.llm.language import fit_language_identifier
from routetally.llm.lm_scoring import MarkovLanguageModel
from routetally.llm.mixing import plan_mix, round_robin_weights
from routetally.llm.packing import pack
from routetally.llm.sharding import assign_shards
from routetally.llm.tokenizing import read_tokenizer
from routetally.llm.toxicity import fit_toxicity
from routetally.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
WINDOW = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def held_out(n_folds: int, fold: int) -> Column:
    """Flag rows where the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select("doc_id", is_held_out, "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = pack(
        read_table(spark, data_dir, "documents"),
        read_tokenizer(TOKENIZER),
        END_ID,
        WINDOW,
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings with cosine similarity >= 0.9, and pick one to keep from each."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    model = fit_language_identifier(docs.filter(~is_held_out))
    return model.identify(docs).select(
        "doc_id", is_held_out, "lang_pred", "score", "ambiguous"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents (Jaccard similarity >= 0.9 on three-word shingles)."""
    clusters = cluster_similar_documents(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, clustered by source, language and length."""
    dimensions = ["source", "lang", log1p(octet_length("text"))]
    # Compute the checksum first so that the text column is pruned before the shuffle that assigns slots.
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    return assign_shards(docs, dimensions, shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a mix of 1.5x the corpus size, capped at two epochs."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"),
        round_robin_weights(SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_EPOCHS,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(7, 2)
    model = MarkovLanguageModel.fit(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
