"""Stage stored tables as input files for the file-based jobs. No rows are modified or added."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from routetally.operators.records import conform_to_schema
from routetally.schemas import ROUTE_SCHEMA
from routetally.sinks.csv import write_csv
from routetally.storage import ScratchFolder


@contextmanager
def as_download(lines: DataFrame) -> Iterator[str]:
    """Write ``raw_line`` as text files to a temporary directory and yield its path."""
    with ScratchFolder(lines.sparkSession, "download") as folder:
        lines.select("raw_line").write.mode("append").text(folder.path)
        yield folder.path


@contextmanager
def as_route_files(routes: DataFrame) -> Iterator[str]:
    """Write the routes as CSV files with headers to a temporary directory and yield its path."""
    with ScratchFolder(routes.sparkSession, "route-files") as folder:
        write_csv(conform_to_schema(routes, ROUTE_SCHEMA), folder.path, "append")
        yield folder.path
