"""Path utilities for any file system that Spark supports, and scratch space shared across the cluster."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from routetally.session import is_single_machine
from routetally.validation import OptionError

# The directory backing each scratch table, and the directories created in the current ``passing_scratch`` scope.
_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, "ScratchFolder"] = WeakKeyDictionary()
_PASSING: ContextVar[list["ScratchFolder"]] = ContextVar("passing")

# Let a task that writes to a few partitions keep one writer open for each instead of sorting its rows.
# Keep row groups small, since they are the smallest unit a reader can split a file into.
UNSORTED_WRITE = {
    "spark.sql.maxConcurrentOutputFileWriters": 8,
    "parquet.block.size": 16 * 1024 * 1024,
}


class Location:
    """A file or directory, accessed through the same Hadoop FileSystem that Spark uses for it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def has(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob pattern."""
        return bool(self._fs.globStatus((self / pattern)._path))

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def holds(self, other: "Location") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return other._qualified().startswith(self._qualified())

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the contents of a small metadata file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _qualified(self) -> str:
        return self._fs.makeQualified(self._path).toString().rstrip("/") + "/"


class ManagedPath(Location):
    """A path created by this run. Only managed paths can be deleted, which protects the caller's data."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class ManagedFile(ManagedPath):
    """A small metadata file, created atomically. The path must not already exist."""

    def __init__(self, folder: Location, name: str, text: str):
        super().__init__(folder.spark, f"{folder.path}/{name}")
        temp_file = folder / f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class OwnFolder(ManagedPath):
    """A new, uniquely named directory."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.make_folder()

    def own(self, name: str) -> ManagedPath:
        """Return a child as a managed path, since this run created everything in the directory."""
        return ManagedPath(self.spark, f"{self.path}/{name}")

    @contextmanager
    def removed_on_failure(self) -> Iterator["OwnFolder"]:
        """Delete the directory if the ``with`` block raises, so no partial output remains."""
        try:
            yield self
        except Exception:
            self.remove()
            raise


class ScratchFolder(OwnFolder, AbstractContextManager):
    """A temporary directory in shared storage, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, shared_folder(spark), f"routetally-{label}")
        self._fs.deleteOnExit(self._path)
        _PASSING.get([]).append(self)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)

    def __exit__(self, *exc_info) -> None:
        self.remove()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``OptionError`` if overwriting ``target`` would delete ``source``."""
    if Location(spark, target).holds(Location(spark, source)):
        raise OptionError(f"the target {target} holds the source {source}")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise OptionError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="routetally-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory in shared storage and return its path. It is deleted when the application exits."""
    return ScratchFolder(spark, label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss, and gives the
    optimizer accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    with ScratchFolder(spark, label).removed_on_failure() as folder:
        path = (folder / "rows").path
        rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _TABLE_FOLDERS[table] = folder
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by :func:`materialize`. The tables must not be read afterwards."""
    for table in tables:
        _TABLE_FOLDERS.pop(table).remove()


@contextmanager
def passing_scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete scratch directories created in the block, except for tables passed to the yielded function."""
    folders, outer_folders = [], _PASSING.get([])

    def retain(table: DataFrame) -> DataFrame:
        folders.remove(_TABLE_FOLDERS[table])
        outer_folders.append(_TABLE_FOLDERS[table])
        return table

    token = _PASSING.set(folders)
    try:
        yield retain
    finally:
        _PASSING.reset(token)
        for folder in folders:
            folder.remove()


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate ``rows`` for its side effects, such as populating a cache or committing streaming state."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
