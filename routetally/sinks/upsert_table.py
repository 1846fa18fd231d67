"""Parquet tables with upsert support, for clusters without a transactional table format."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from routetally.operators.counts import sum_by
from routetally.operators.joins import null_safe_join, measure_skew
from routetally.sources.tables import empty_dataframe
from routetally.storage import (
    Location,
    ManagedFile,
    OwnFolder,
    ManagedPath,
    cached,
    force_evaluation,
    materialize,
)
from routetally.validation import validate_integer

BUCKETS = 16

# Compaction threshold: a bucket with more data directories than this has its newest ones compacted.
_MAX_PARTS = 8

# Per table, maps each path created by this run to the last version that referenced it.
_MADE: defaultdict[str, dict[ManagedPath, int]] = defaultdict(dict)

# Maps each partition to data directories ("parts") that hold its rows, oldest first.
PartitionPaths = dict[str, list[str]]


@dataclass(frozen=True)
class _Version:
    """A table snapshot: the last committed batch and each partition's directories, relative to the table root."""

    number: int = 0
    batch_id: int = -1
    parts: PartitionPaths = field(default_factory=dict)

    def has_seen(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.batch_id

    def folders(self) -> set[str]:
        return {
            folder
            for parts in self.parts.values()
            for part in parts
            for folder in (part, part.split("/")[0])
        }


class UpsertTable:
    """A partitioned copy-on-write table that rewrites only the partitions affected by a change.

    ``slice_by`` is the partition expression and must yield an integer or a simple string, such as the
    row's hour; without it the table has one partition. New directories are written alongside the old
    ones and committed atomically by a small version file, so readers only see complete versions and
    an interrupted job leaves the table unchanged. The latest ``versions_kept`` versions are retained so
    in-flight queries can finish. Concurrent writers are not supported. ``schema`` is a DDL string.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        slice_by: Column | None = None,
        versions_kept: int = 10,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = StructType.fromDDL(schema)
        self._is_sliced = slice_by is not None
        self.slice_by = (slice_by if self._is_sliced else lit(0)).cast("string")
        self._versions = Location(spark, f"{self.path}/_versions")
        self._versions_kept = versions_kept

    def exists(self) -> bool:
        return self._current().number > 0

    def parts(self, partitions: Collection[str] | None = None) -> PartitionPaths:
        """Return the latest version's data directories, optionally limited to ``partitions``."""
        return {
            name: parts
            for name, parts in self._current().parts.items()
            if partitions is None or name in partitions
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to ``partitions``."""
        return self.read_parts(self.parts(partitions))

    def read_parts(self, parts: PartitionPaths) -> DataFrame:
        """Read the given data directories."""
        paths = [
            f"{self.path}/{part}"
            for partition_parts in parts.values()
            for part in partition_parts
        ]
        return (
            self.spark.read.schema(self._schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self._schema)
        )

    def slices_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return {name for (name,) in df.select(self.slice_by).distinct().collect()}

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without rewriting existing data. An already committed ``batch_id`` is skipped."""
        if not self._current().has_seen(batch_id):
            self._commit(df, {}, batch_id)

    def rewrite(
        self,
        old_parts: PartitionPaths,
        df: DataFrame,
        label: str = "",
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace ``old_parts`` with ``df``. The commit is aborted if ``verify`` raises on the written data."""
        self._commit(df, old_parts, label=label, verify=verify)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Insert ``df``, replacing existing rows with the same ``keys``. The keys must determine the partition."""

        def replace_matches(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            return null_safe_join(
                existing_df, changes_df.select(*keys), keys, "left_anti"
            ).unionByName(changes_df)

        self.merge(df, replace_matches, batch_id)

    def add(
        self, counts_df: DataFrame, keys: Sequence[str], name: str, batch_id: int
    ) -> None:
        """Add the counts in column ``name`` to the stored totals with the same ``keys``."""
        self.merge(
            counts_df,
            lambda existing, changes: sum_by(existing.unionByName(changes), keys, name),
            batch_id,
        )

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        reach: Callable[[DataFrame], set[str]] | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``combine(existing rows, changes_df)``.

        An already committed ``batch_id`` leaves the table unchanged. If the changes affect partitions
        other than their own, pass ``reach`` to compute the full set of affected partitions.
        """
        version = self._current()
        if version.has_seen(batch_id):
            force_evaluation(changes_df)
        elif self._is_sliced and version.parts:
            with cached(changes_df):
                if affected_partitions := (reach or self.slices_of)(changes_df):
                    old_parts = self.parts(affected_partitions)
                    self._commit(
                        combine(self.read_parts(old_parts), changes_df),
                        old_parts,
                        batch_id,
                    )
        else:
            self._commit(
                combine(self.read_parts(version.parts), changes_df),
                version.parts,
                batch_id,
            )

    def _current(self) -> _Version:
        return next(_read_latest_versions(self._versions, 1), _Version())

    def _commit(
        self,
        df: DataFrame,
        old_parts: PartitionPaths,
        batch_id: int | None = None,
        label="",
        verify=None,
    ) -> None:
        current = self._current()
        with OwnFolder(
            self.spark, self.path, f"v{current.number + 1}{label}"
        ).removed_on_failure() as folder:
            partitioned_df = df.to(self._schema).withColumn("slice", self.slice_by)
            partitioned_df.write.mode("append").partitionBy("slice").parquet(
                folder.path
            )
            partition_dirs = [
                name for name in folder.names() if name.startswith("slice=")
            ]
            added = {
                name.removeprefix("slice="): [f"{folder.name}/{name}"]
                for name in partition_dirs
            }
            if verify:
                verify(self.read_parts(added))
        removed = set().union(*old_parts.values())
        retained = {
            name: [part for part in parts if part not in removed]
            for name, parts in current.parts.items()
        }
        new_parts = {
            name: parts
            for name in retained | added
            if (parts := retained.get(name, []) + added.get(name, []))
        }
        new_version = _Version(
            current.number + 1,
            current.batch_id if batch_id is None else batch_id,
            new_parts,
        )
        version_file = ManagedFile(
            self._versions,
            f"{new_version.number:012d}.json",
            json.dumps(asdict(new_version)),
        )
        self._remove_superseded(
            new_version, [version_file, folder, *map(folder.own, partition_dirs)]
        )

    def _remove_superseded(
        self, version: _Version, new_paths: Iterable[ManagedPath]
    ) -> None:
        """Delete paths created by this run that no retained version references."""
        last_used = _MADE[self.path]
        last_used |= dict.fromkeys(new_paths, version.number)
        in_use = {f"{self.path}/{folder}" for folder in version.folders()}
        for managed_path, last_version in list(last_used.items()):
            if managed_path.path in in_use:
                last_used[managed_path] = version.number
            elif version.number - last_version >= self._versions_kept:
                managed_path.remove()
                del last_used[managed_path]


class MergeOnReadTable(UpsertTable):
    """A table for updates spread across the key space. Changes are appended and then merged at read time.

    ``fold`` is the merge function, for example one that keeps the latest row per key. Rows are hash-partitioned
    on ``keys`` into ``buckets`` buckets. Size-tiered compaction merges a bucket's newest parts with older parts
    of similar size, which keeps write amplification low: each row is rewritten only a few times.
    Set ``fold_rereads`` if ``fold`` scans its input more than once, so lookups materialize the join result first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fold: Callable[[DataFrame], DataFrame],
        buckets: int = BUCKETS,
        fold_rereads: bool = False,
    ):
        super().__init__(
            spark,
            path,
            schema,
            pmod(xxhash64(*keys), validate_integer("buckets", buckets)),
        )
        self._keys = list(keys)
        self._fold = fold
        self._fold_rereads = fold_rereads

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        parts = self.parts(partitions)
        df = self.read_parts(parts)
        return df if _is_compacted(parts) else self._fold(df)

    def with_keys_of(
        self, df: DataFrame, as_if_appended: bool = False, is_key_list: bool = False
    ) -> DataFrame:
        """Look up rows by the keys in ``df``. Only matching buckets are read, and small key sets avoid a shuffle.

        With ``as_if_appended``, return the result as it would be after ``append(df)``, without reading ``df`` back.
        Set ``is_key_list`` if ``df`` is a materialized table with one row per key, to skip deduplicating its keys.
        """
        appended_df = (
            df.to(self._schema)
            if as_if_appended
            else empty_dataframe(self.spark, self._schema)
        )
        if not self.parts():
            return self.read().unionByName(appended_df)
        keys_df = df.select(*self._keys)
        lookup_df = keys_df if is_key_list else materialize(keys_df.distinct(), "keys")
        parts = self.parts(self.slices_of(lookup_df))
        existing_df = self.read_parts(parts)
        matched_df = (
            measure_skew(existing_df, self._keys)
            .join(existing_df, lookup_df, self._keys, "left_semi")
            .unionByName(appended_df)
        )
        if _is_compacted(parts) and not as_if_appended:
            return matched_df
        return self._fold(
            materialize(matched_df, "found") if self._fold_rereads else matched_df
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``, which must already be reduced by ``fold``, and compact buckets as needed."""
        super().append(self._by_bucket(df), batch_id)
        candidates = {
            name: self._of_like_size(parts)
            for name, parts in self.parts().items()
            if len(parts) > _MAX_PARTS
        }
        if to_compact := {
            name: parts for name, parts in candidates.items() if len(parts) > 1
        }:
            self.rewrite(
                to_compact, self._by_bucket(self._fold(self.read_parts(to_compact)))
            )

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("slice", self.slice_by).hint("rebalance", "slice")

    def _of_like_size(self, parts: list[str]) -> list[str]:
        """Select the parts to compact, starting at the oldest that is no larger than all newer parts combined."""
        sizes = [Location(self.spark, f"{self.path}/{part}").size() for part in parts]
        return next(
            (parts[i:] for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            [],
        )


def find_obsolete_paths(
    spark: SparkSession, table: str, versions_kept: int = 2
) -> list[str]:
    """Return the paths under a table that its latest versions do not reference and that are safe to delete.

    Each run only cleans up paths it created, so these are leftovers from earlier runs and crashes.
    """
    root = Location(spark, table.rstrip("/"))
    retained_versions = list(
        _read_latest_versions(
            root / "_versions", validate_integer("versions_kept", versions_kept)
        )
    )
    if not retained_versions:
        return []
    in_use, unused = (
        set().union(*(version.folders() for version in retained_versions)),
        [],
    )
    for name in root.names():
        # Skip directories with a higher version number, since a running job may still be writing them.
        if (version_match := re.match(r"v(\d+)\b", name)) and int(
            version_match[1]
        ) <= retained_versions[0].number:
            partition_dirs = [
                f"{name}/{entry}"
                for entry in (root / name).names()
                if entry.startswith("slice=")
            ]
            unused += set(partition_dirs) - in_use if name in in_use else [name]
    expired_version_files = [
        f"_versions/{name}"
        for name in _list_version_files(root / "_versions")[versions_kept:]
    ]
    return sorted(f"{root.path}/{name}" for name in unused + expired_version_files)


def _is_compacted(parts: PartitionPaths) -> bool:
    """Return whether every bucket has a single part. Each part is already merged, so no merge on read is needed."""
    return all(len(bucket_parts) == 1 for bucket_parts in parts.values())


def _list_version_files(folder: Location) -> list[str]:
    return sorted(
        (name for name in folder.names() if name.endswith(".json")), reverse=True
    )


def _read_latest_versions(folder: Location, count: int) -> Iterable[_Version]:
    return (
        _Version(**json.loads((folder / name).read_text()))
        for name in _list_version_files(folder)[:count]
    )
