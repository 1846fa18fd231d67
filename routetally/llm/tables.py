"""DataFrame helpers shared by the operators: scratch tables, sampling and joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from routetally.operators.joins import null_safe_join, measure_skew
from routetally.session import settings
from routetally.storage import materialize
from routetally.validation import validate_integer

# Maximum number of ids to broadcast (about 100 MB).
MAX_BROADCAST_IDS = 1_000_000

# Upstream shuffle files are never read again once a table is written, so they can be cleaned up immediately.
_SCRATCH_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "parquet.compression.codec.zstd.level": 1,
}


def materialize_compressed(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a compressed table in shared storage, where it survives executor loss."""
    with settings(df.sparkSession, _SCRATCH_SETTINGS):
        return materialize(df, label)


def sample_by_id(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows deterministically by the hash of ``doc_id``. Intended for narrow DataFrames."""
    return df.orderBy(xxhash64("doc_id"), *df.columns).limit(
        validate_integer("the sample's size", size)
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized table to a lookup with few rows per key, salting the table's hot keys."""
    return measure_skew(df, keys).join(df, lookup, keys, how)


def join_texts(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Join each row of the materialized table ``doc_ids`` to every ``text`` with the same ``doc_id``.

    Broadcasts ``doc_ids`` if it is small enough, and falls back to a shuffle join otherwise.
    """
    texts = docs.select("doc_id", "text")
    return null_safe_join(
        texts,
        broadcast(doc_ids) if doc_ids.count() <= MAX_BROADCAST_IDS else doc_ids,
        ["doc_id"],
    )
