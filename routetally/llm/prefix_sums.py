"""Distributed prefix sums over groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftright

from routetally.llm.tables import materialize_compressed
from routetally.operators.joins import null_safe_join
from routetally.session import shuffle_partitions

_RANGES_PER_PARTITION = 8

# Maximum number of range offsets to broadcast.
_MAX_BROADCAST_RANGES = 1_000_000


class PrefixSums:
    """Prefix sums of ``amount`` within each ``group``, ordered by the 64-bit hash column ``lot``.

    The hashes are uniformly distributed, so their leading bits split each group into equal ranges without sampling.
    The first pass computes each range's total. The second sorts each range independently and adds the totals of the
    preceding ranges, so the slice of a group that one task must process is at most an eighth of an average partition.
    Only rows with an identical ``lot`` cannot be split across ranges.
    """

    def __init__(self, df: DataFrame):
        range_bits = (
            _RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession)
        ).bit_length()
        self._rows = df.withColumn("range", shiftright("lot", 64 - range_bits))
        self._ranges = materialize_compressed(
            self._rows.groupBy("group", "range").agg(F.sum("amount").alias("amount")),
            "ranges",
        )

    def totals(self) -> DataFrame:
        """Return the ``total`` amount for each ``group``."""
        return self._ranges.groupBy("group").agg(F.sum("amount").alias("total"))

    def rows(self, group_attrs: DataFrame | None = None) -> DataFrame:
        """Return the rows with their exclusive prefix sum as ``before``, joined to any ``group_attrs`` on ``group``."""
        offsets = self._ranges.select(
            "group", "range", _exclusive_prefix_sum(["group"], "range").alias("before")
        )
        offsets = materialize_compressed(
            (
                offsets
                if group_attrs is None
                else null_safe_join(offsets, group_attrs, ["group"])
            ),
            "offsets",
        )
        if offsets.count() <= _MAX_BROADCAST_RANGES:
            offsets = broadcast(offsets)
        local_sums = self._rows.withColumn(
            "within", _exclusive_prefix_sum(["group", "range"], "lot")
        )
        joined = null_safe_join(local_sums, offsets, ["group", "range"])
        return joined.withColumn("before", col("before") + col("within")).drop(
            "range", "within"
        )


def _exclusive_prefix_sum(partition_cols: list[str], order_col: str):
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("amount").over(window) - col("amount")
