"""Null-safe joins and salted joins for skewed keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from routetally.functions.literals import collection_literal
from routetally.session import shuffle_partitions
from routetally.storage import materialize

_SALT = "_salt"

# Hot keys are split into salt buckets sized at this fraction of an average partition, subject to a minimum row count.
_SALT_BUCKET_FRACTION = 0.5
_MIN_SALT_BUCKET_ROWS = 1_000

# Hot key detection samples this many rows per salt bucket, which estimates key sizes to within about 10%.
_SAMPLES_PER_SALT_BUCKET = 100


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the left keys. Supports inner, left, semi and anti."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class KeySkew:
    """A table's row count and the number of salt buckets for each of its hot keys.

    ``pieces`` maps key hashes to bucket counts. These affect only load balancing, never the
    result of a join.
    """

    row_count: int
    pieces: Mapping[int, int]

    def join(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a lookup with few rows per key, using a salted :func:`null_safe_join`.

        A hot key's rows are distributed across its salt buckets and its lookup rows are replicated to
        each, so neither side has to be small and no task processes an entire hot key.
        """
        return null_safe_join(
            self.deal(df, keys), self.copy(lookup, keys), self.salted(keys), how
        ).drop(_SALT)

    def salted(self, keys: Sequence[str]) -> list[str]:
        """Return the join keys, plus the salt column if there are hot keys."""
        return [*keys, _SALT] if self.pieces else list(keys)

    def deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each row to one of its key's salt buckets. Duplicates in different partitions are spread out too."""
        if not self.pieces:
            return df
        return df.withColumn(
            _SALT,
            pmod(xxhash64(*df.columns, spark_partition_id()), self._pieces_of(keys)),
        )

    def copy(self, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if not self.pieces:
            return lookup
        return lookup.withColumn(
            _SALT, explode(sequence(lit(0).cast("long"), self._pieces_of(keys) - 1))
        )

    def _pieces_of(self, keys: Sequence[str]) -> Column:
        # Spark map lookups are linear scans, so build a hash table with as many small maps as there are keys.
        maps = [{} for _ in self.pieces]
        for key_hash, num_buckets in self.pieces.items():
            maps[key_hash % len(maps)][key_hash] = num_buckets
        hash_table = collection_literal(maps, "array<map<string, long>>").cast(
            "array<map<long, long>>"
        )
        hash_expr = xxhash64(*keys)
        return coalesce(
            try_element_at(
                hash_table[pmod(hash_expr, lit(len(maps))).cast("int")], hash_expr
            ),
            lit(1),
        )


def measure_skew(df: DataFrame, keys: Sequence[str]) -> KeySkew:
    """Detect the hot keys of a materialized or cached DataFrame."""
    return _detect_hot_keys(df, keys, df.count())


def materialize_and_measure_skew(
    df: DataFrame, keys: Sequence[str], label: str
) -> tuple[DataFrame, KeySkew]:
    """Write ``df`` to a scratch table, counting rows during the write, and detect its hot keys."""
    observation = Observation()
    table = materialize(df.observe(observation, F.count("*").alias("row_count")), label)
    return table, _detect_hot_keys(table, keys, observation.get["row_count"])


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row. Unlike a window function, this never sends a whole group to one task."""
    table, skew = materialize_and_measure_skew(df, keys, "groups")
    return skew.join(table, table.groupBy(*keys).agg(*aggregates), keys)


def _detect_hot_keys(df: DataFrame, keys: Sequence[str], row_count: int) -> KeySkew:
    """Sample to find keys with more rows than one salt bucket. There are at most about two per shuffle partition."""
    rows_per_bucket = max(
        _MIN_SALT_BUCKET_ROWS,
        _SALT_BUCKET_FRACTION * row_count / shuffle_partitions(df.sparkSession),
    )
    if row_count <= rows_per_bucket:
        return KeySkew(row_count, {})
    sample = df.select(*keys).sample(_SAMPLES_PER_SALT_BUCKET / rows_per_bucket, seed=0)
    hot_keys = (
        sample.groupBy(xxhash64(*keys))
        .count()
        .filter(col("count") > _SAMPLES_PER_SALT_BUCKET)
    )
    return KeySkew(
        row_count,
        {
            key_hash: math.ceil(count / _SAMPLES_PER_SALT_BUCKET)
            for key_hash, count in hot_keys.collect()
        },
    )
