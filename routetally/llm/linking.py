"""Shared deduplication helpers: collapse exact duplicates, tile large buckets, and label connected components."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from routetally.llm.arrays import distinct
from routetally.llm.tables import skew_join, materialize_compressed
from routetally.operators.components import connected_components
from routetally.operators.joins import with_group_totals
from routetally.session import shuffle_partitions

# Distributed graph contraction runs until at most this many edges remain, which one task resolves in about 100 MB.
MAX_LINKS_IN_A_TASK = 1_000_000


def tiles(
    members: DataFrame,
    bucket_cols: Sequence[str],
    chunk_id: Column,
    n_chunks: Column,
    n_chunks_to_compare: Column,
) -> DataFrame:
    """Replicate each bucket member to one ``tile`` for every chunk that its own chunk must be compared with.

    Those are the first ``n_chunks_to_compare`` of the bucket's ``n_chunks``. A tile holds two chunks, on ``side`` 0
    and 1, or one chunk compared with itself, on side -1. This bounds the work per tile for any bucket size and never
    compares a pair twice. A bucket's tiles are assigned to partitions round-robin from a hashed offset, then sorted
    for :func:`iter_tiles`.
    """
    own_chunk = col("own_chunk")
    other_chunk = col("other_chunk")
    replicated = members.filter(n_chunks_to_compare > 0).select(
        "*",
        chunk_id.cast("long").alias("own_chunk"),
        explode(sequence(lit(0), n_chunks_to_compare - 1)).alias("other_chunk"),
    )
    low = least(own_chunk, other_chunk)
    high = greatest(own_chunk, other_chunk)
    tile_index = low * n_chunks - shiftright(low * (low + 1), 1) + high
    n_partitions = shuffle_partitions(members.sparkSession)
    partition_id = pmod(F.hash(*bucket_cols) + tile_index, lit(n_partitions)).cast(
        "int"
    )
    side = when(own_chunk == other_chunk, -1).otherwise(
        (own_chunk > other_chunk).cast("int")
    )
    tiled = replicated.withColumns(
        {"tile": xxhash64(*bucket_cols, tile_index), "side": side, "task": partition_id}
    )
    partitioned = tiled.repartitionById(n_partitions, "task").drop(
        "own_chunk", "other_chunk", "task"
    )
    return partitioned.sortWithinPartitions("tile", "side")


def iter_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each tile that has more than one row, along with a square mask of the pairs to compare."""
    for tile in _group_batches_by_tile(batches):
        if len(tile) > 1:
            side = tile["side"].to_numpy()
            order = np.arange(len(side)) if side[0] < 0 else side
            yield tile, order[:, None] < order


def label_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``size - 1`` with the minimum node in their connected component, given edges ``(src, dst)``."""
    parent = np.arange(size)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return parent


def collapse_exact_duplicates(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per ``digest`` with its minimum ``id`` (``least_id``), count (``copies``) and ``extra_aggs``."""
    return df.groupBy("digest").agg(
        F.min("id").alias("least_id"), count("*").alias("copies"), *extra_aggs
    )


def assign_node_ids(nodes: DataFrame, precedence: str | None = None) -> DataFrame:
    """Add a unique ``node`` id and materialize the result. Rows with ``precedence`` near 0 get the lowest ids."""
    leading_byte = least(col(precedence), lit(255)) if precedence else lit(0)
    node_id = shiftleft(leading_byte.cast("long"), 55) + monotonically_increasing_id()
    return materialize_compressed(nodes.withColumn("node", node_id), "nodes")


def assign_class_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest`` and ``class_id`` (the minimum ``least_id`` in its component) for each node in ``links``."""
    components = connected_components(
        links, _resolve_remaining_components, MAX_LINKS_IN_A_TASK
    )
    members = components.join(nodes.select("node", "digest", "least_id"), "node")
    return with_group_totals(
        members, ["component"], F.min("least_id").alias("class_id")
    ).select("digest", "class_id")


def join_on_digest(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join the materialized ``df`` with ``lookup`` on ``digest``, salting skewed keys."""
    return skew_join(df, lookup, ["digest"], "left")


def _group_batches_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tile_ids, start = batch["tile"].to_numpy(), 0
        for stop in (np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1).tolist():
            yield batch[start:stop]
            start = stop
        pending = [batch[start:]]
    yield from pending


def _resolve_remaining_components(links: DataFrame) -> DataFrame:
    return materialize_compressed(
        links.coalesce(1).mapInArrow(
            _compute_local_components, "node long, component long"
        ),
        "remainder",
    )


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if edges:
        edges = np.concatenate(edges, axis=1)
        nodes = distinct(edges.ravel())
        labels = label_components(len(nodes), *np.searchsorted(nodes, edges))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
