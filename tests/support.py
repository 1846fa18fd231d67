"""Helpers to build small tables and to compare results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from routetally.schemas import FEED_SCHEMA, ROUTE_SCHEMA, ROUTE_COLUMNS

HEADER = ",".join(ROUTE_COLUMNS)
MIDNIGHT = datetime(2025, 3, 9, tzinfo=UTC)


def _string_fields(*names):
    return [(name, pa.string()) for name in names]


TABLE_SCHEMAS = {
    "routes": _string_fields(*ROUTE_COLUMNS),
    "route_lines": [("line_id", pa.int64()), *_string_fields("raw_line")],
    "route_files": [("file_id", pa.int64()), *_string_fields("file_name", "file_text")],
    "route_feed": [
        ("record_id", pa.int64()),
        ("delivery_no", pa.int32()),
        ("event_ts", pa.timestamp("us", "UTC")),
        *_string_fields(*ROUTE_COLUMNS),
    ],
    "airports": _string_fields(
        "airport_id", "airport_code", "airport_name", "city", "country"
    ),
    "events": [
        ("event_id", pa.int64()),
        ("ts", pa.timestamp("us")),
        *_string_fields("event_type"),
    ],
    "lineitem": [
        ("l_orderkey", pa.int64()),
        ("l_partkey", pa.int64()),
        ("l_suppkey", pa.int64()),
    ],
    "supplier": [("s_suppkey", pa.int64()), *_string_fields("s_name")],
}


def timestamp_at(seconds):
    """Return the UTC timestamp ``seconds`` after ``MIDNIGHT``, or None if ``seconds`` is None."""
    return None if seconds is None else MIDNIGHT + timedelta(seconds=seconds)


def make_route(source, destination="ZZZ", source_id="1", airline="XA", code_share=None):
    return (airline, "9", source, source_id, destination, "2", code_share, "0", "738")


def make_routes_df(spark, rows):
    return spark.createDataFrame(arrow_table("routes", rows), ROUTE_SCHEMA)


def make_feed_rows(*deliveries):
    """Build feed rows from one list of ``(seconds, source airport)`` pairs per delivery."""
    rows = [
        (delivery_no, *record)
        for delivery_no, records in enumerate(deliveries, start=1)
        for record in records
    ]
    return [
        (record_id, delivery_no, timestamp_at(seconds), *make_route(source))
        for record_id, (delivery_no, seconds, source) in enumerate(rows)
    ]


def make_feed_df(spark, *deliveries):
    return spark.createDataFrame(
        arrow_table("route_feed", make_feed_rows(*deliveries)), FEED_SCHEMA
    )


def arrow_table(name, rows):
    schema = pa.schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder, **rows_by_table):
    """Write every table to ``folder`` as Parquet. Tables with no rows provided are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def tuples(table):
    """Collect the rows of a DataFrame or an Arrow table as a list of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(table):
    """Return the rows as a multiset, normalizing timestamps to UTC and floats to nine decimal places."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
        if isinstance(value, float):
            return f"{value:.9f}"
        return tuple(value) if isinstance(value, list) else value

    rows = table if isinstance(table, list) else tuples(table)
    return Counter(tuple(map(normalize, row)) for row in rows)


def assert_matches_sql(actual_df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.column_names
    assert to_multiset(actual_df) == to_multiset(expected)


def csv_lines(folder):
    """Return the lines of each CSV file in ``folder``."""
    return [path.read_text().splitlines() for path in sorted(folder.glob("*.csv"))]


@contextmanager
def task_metrics(spark, folder):
    """Capture task metrics via an event log in ``folder``. The yielded list is populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


def rows_read(metrics):
    """Sum the input records read by the tasks in :func:`task_metrics`. A cached batch of rows counts as one record."""
    return sum(task["Input Metrics"]["Records Read"] for task in metrics)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
