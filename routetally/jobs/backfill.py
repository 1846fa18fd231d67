"""Backfill streaming window counts with the records that were dropped as late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, collect_set, lit, when

from routetally.functions.sketches import key_hash
from routetally.functions.times import Windows
from routetally.operators.counts import explode_windows
from routetally.schemas import AIRPORT_KEY, WINDOW_COLUMNS
from routetally.storage import cached, materialize
from routetally.streaming.sliding import CurrentWindowCounts
from routetally.validation import ReconciliationError

_KEY = (*AIRPORT_KEY, *WINDOW_COLUMNS)


def repair_counts(job: CurrentWindowCounts, feed: DataFrame) -> DataFrame:
    """Backfill a stopped job's stored counts to match a full recount of ``feed``.

    ``feed`` must contain the deliveries that the job has processed; otherwise nothing is changed. Returns the
    corrections, with ``streamed_count`` and ``full_count``. Idempotent: a second run finds no corrections.
    """
    job.claim_target()
    table = job.counts
    with cached(
        _join_stored_and_full_counts(table.read(), feed, job.windows)
    ) as recount:
        mismatches = recount.filter(col("streamed_count") != col("full_count"))
        corrections = materialize(
            mismatches.select(*_KEY, "streamed_count", "full_count"), "corrections"
        )
        has_overcount, stale_partitions, expected_checksum = recount.agg(
            bool_or(col("streamed_count") > col("full_count")),
            collect_set(
                when(col("streamed_count") != col("full_count"), table.slice_by)
            ),
            _checksum("full_count"),
        ).first()
        if has_overcount:
            raise ReconciliationError(
                f"{table.path} counts records that the feed does not hold"
            )
        if stale_partitions:
            repaired = recount.filter(
                table.slice_by.isin(stale_partitions)
            ).withColumnRenamed("full_count", "count_routes")
            table.rewrite(table.parts(set(stale_partitions)), repaired)
    if table.read().agg(_checksum("count_routes")).first()[0] != expected_checksum:
        raise ReconciliationError(
            f"{table.path} still differs from the recount after its repair"
        )
    return corrections


def _join_stored_and_full_counts(
    stored: DataFrame, feed: DataFrame, windows: Windows
) -> DataFrame:
    """Return ``streamed_count``, ``full_count`` and the other stored columns for each airport and window."""
    records = explode_windows(feed, AIRPORT_KEY, "event_ts", windows).withColumn(
        "full_count", lit(1)
    )
    combined = stored.withColumnRenamed("count_routes", "streamed_count").unionByName(
        records, allowMissingColumns=True
    )
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("streamed_count", "full_count", "count_updates")
    )
    return combined.groupBy(*_KEY).agg(
        *sums, F.max("last_delivery_no").alias("last_delivery_no")
    )


def _checksum(count_col: str) -> Column:
    """Sum the counts weighted by key hash, so that count tables can be compared without shuffling their rows."""
    return F.sum(key_hash(_KEY).cast("decimal(19)") * col(count_col))
