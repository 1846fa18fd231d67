"""Compaction and deduplication of the feed archive."""

import math
from functools import partial
from itertools import accumulate, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, struct, xxhash64

from routetally.functions.literals import collection_literal
from routetally.schemas import ROUTE_COLUMNS
from routetally.session import settings, shuffle_partitions
from routetally.sinks.upsert_table import PartitionPaths, UpsertTable
from routetally.storage import UNSORTED_WRITE, Location
from routetally.streaming.route_tables import UNKNOWN_HOUR, FeedArchive
from routetally.validation import ReconciliationError, validate_integer

FILE_BYTES = 256 * 1024 * 1024

_COMPACTED = "-compacted"

# Hourly partitions rewritten per commit, which limits the work lost if the job is interrupted.
_HOURS_AT_ONCE = 48

# Target on-disk input size per deduplication task. The rows take over ten times as much space in memory.
_TASK_BYTES = 16 * 1024 * 1024


def compact_archive(
    spark: SparkSession, target: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact each past hourly partition of the archive in ``target`` into the fewest files of about ``file_bytes``.

    An hour counts as past once a later hour has a record. Rows are deduplicated on event time and all route columns,
    keeping the first arrival and storing the number of arrivals in ``copies``. Files are replaced atomically, and
    only if the ``copies`` totals reconcile. Partitions that are already compacted are skipped. Returns the archive.

    Superseded files are deleted only if this run wrote them. The list-superseded job lists those from earlier runs.
    """
    validate_integer("file_bytes", file_bytes)
    archive = FeedArchive(spark, target, versions_kept=1).archive
    # Compaction shrinks the data, so another pass may reduce the file count further.
    while pending := list(_plan_file_counts(archive, file_bytes).items()):
        for start in range(0, len(pending), _HOURS_AT_ONCE):
            _compact_hours(archive, dict(pending[start : start + _HOURS_AT_ONCE]))
    return archive.read()


def fold_resends(df: DataFrame) -> DataFrame:
    """Deduplicate resent records, keeping the first arrival and summing ``copies``."""
    earliest = F.min(struct("delivery_no", "record_id")).alias("first")
    deduped = df.groupBy("event_hour", "event_ts", *ROUTE_COLUMNS).agg(
        earliest, F.sum("copies").alias("copies")
    )
    return deduped.select("first.*", *deduped.drop("first").columns)


def _plan_file_counts(archive: UpsertTable, file_bytes: int) -> dict[str, int]:
    """Return the target file count for each past hourly partition that has too many files or uncompacted rows."""
    partition_paths, file_counts = archive.parts(), {}
    for hour in sorted(partition_paths.keys() - {UNKNOWN_HOUR}, key=int)[:-1]:
        folders = [
            Location(archive.spark, f"{archive.path}/{path}")
            for path in partition_paths[hour]
        ]
        target_count = math.ceil(sum(folder.size() for folder in folders) / file_bytes)
        current_count = sum(
            name.endswith(".parquet") for folder in folders for name in folder.names()
        )
        if current_count > target_count or any(
            _COMPACTED not in path for path in partition_paths[hour]
        ):
            file_counts[hour] = target_count
    return file_counts


def _compact_hours(archive: UpsertTable, file_counts: dict[str, int]) -> None:
    old_paths = archive.parts(file_counts)
    df = archive.read_parts(old_paths)
    *offsets, total_files = accumulate(file_counts.values(), initial=0)
    file_ranges = {
        hour: [offset, file_counts[hour]]
        for hour, offset in zip(file_counts, offsets, strict=True)
    }
    file_range = collection_literal(file_ranges, "map<string, array<int>>")[
        archive.slice_by
    ]
    file_index = (file_range[0] + pmod(xxhash64("record_id"), file_range[1])).cast(
        "int"
    )
    compacted = fold_resends(df).repartitionById(total_files, file_index)
    with settings(
        archive.spark, UNSORTED_WRITE | _get_task_size_settings(archive, old_paths)
    ):
        archive.rewrite(
            old_paths,
            compacted,
            _COMPACTED,
            verify=partial(_reconcile_arrival_counts, df),
        )


def _get_task_size_settings(
    archive: UpsertTable, paths: PartitionPaths
) -> dict[str, int]:
    """Return Spark settings that scale the task count with the input size, keeping each task's input bounded."""
    total_bytes = sum(
        Location(archive.spark, f"{archive.path}/{path}").size()
        for path in chain(*paths.values())
    )
    num_tasks = max(
        shuffle_partitions(archive.spark), math.ceil(total_bytes / _TASK_BYTES)
    )
    return {
        "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
        "spark.sql.shuffle.partitions": num_tasks,
    }


def _reconcile_arrival_counts(old: DataFrame, new: DataFrame) -> None:
    old_counts, new_counts = (
        dict(df.groupBy("event_hour").sum("copies").collect()) for df in (old, new)
    )
    if old_counts != new_counts:
        raise ReconciliationError(
            f"the hours stood for {old_counts} arrivals, but their new files for {new_counts}"
        )
