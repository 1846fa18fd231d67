"""Test that salting preserves join results and distributes hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from routetally.operators.joins import (
    null_safe_join,
    materialize_and_measure_skew,
    measure_skew,
    with_group_totals,
)
from routetally.session import settings
from tests.support import to_multiset, tuples

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with settings(spark, spark_conf):
        yield


@pytest.fixture(params=["hub", None])
def lopsided(spark, request):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, lit(request.param)).otherwise(
        (col("id") % 500).cast("string")
    )
    return spark.range(NUM_ROWS).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(
        [("hub", 1), (None, 2), ("7", 3), ("unused", 4)], "key string, found int"
    )


def test_null_matches_null_but_not_empty_string(spark, lookup):
    df = spark.createDataFrame([(None,), ("",)], "key string")
    assert to_multiset(null_safe_join(df, lookup, ["key"], "left")) == to_multiset(
        [(None, 2), ("", None)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, lookup, how):
    skew = measure_skew(lopsided, ["key"])
    assert skew.row_count == NUM_ROWS and len(skew.pieces) == 1
    assert to_multiset(skew.join(lopsided, lookup, ["key"], how)) == to_multiset(
        null_safe_join(lopsided, lookup, ["key"], how)
    )


def test_salting_distributes_hot_key_across_partitions(lopsided, lookup):
    def max_partition_fraction(joined_df):
        return (
            max(to_multiset(joined_df.select(spark_partition_id())).values()) / NUM_ROWS
        )

    materialized_df, skew = materialize_and_measure_skew(lopsided, ["key"], "test")
    assert (
        max_partition_fraction(null_safe_join(materialized_df, lookup, ["key"], "left"))
        > 1 / 3
    )
    assert (
        max_partition_fraction(skew.join(materialized_df, lookup, ["key"], "left"))
        < 1 / 6
    )


def test_hundreds_of_hot_keys_are_all_salted(spark):
    df = spark.range(1_500_000).withColumn("key", col("id") % 300)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 1000, "spark.sql.adaptive.enabled": True},
    ):
        skew = measure_skew(df, ["key"])
    bucket_counts_df = skew.deal(df, ["key"]).groupBy(*skew.salted(["key"])).count()
    assert (
        len(skew.pieces) == 300
        and bucket_counts_df.agg(F.max("count")).first()[0] <= 1_500
    )


def test_group_totals_are_joined_to_every_row(lopsided):
    group_sizes = dict(tuples(lopsided.groupBy("key").count()))
    totals_df = with_group_totals(lopsided, ["key"], count("*").alias("size"))
    assert to_multiset(totals_df) == to_multiset(
        [(row_id, key, group_sizes[key]) for row_id, key in tuples(lopsided)]
    )
