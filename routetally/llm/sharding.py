"""Partition a corpus into shards of equal byte size, clustered by metadata. Each shard is a leaf of a k-d tree."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from routetally.functions.literals import collection_literal
from routetally.llm.prefix_sums import PrefixSums
from routetally.llm.tables import materialize_compressed
from routetally.storage import release_materialized
from routetally.validation import OptionError, validate_integer

# A row's sort key in each dimension packs its quantized position, a text hash and an id hash, in that order. This
# keeps identical texts adjacent while still allowing a median to split any group of tied values.
_POSITION_BITS, _TEXT_BITS, _ID_BITS = 16, 24, 22
_MAX_POSITION = (1 << _POSITION_BITS) - 1
_MAX_KEY = (1 << _POSITION_BITS + _TEXT_BITS + _ID_BITS) - 1

# Each pass narrows a median search to one histogram bin. The bins are divided among the nodes of a level.
_BINS, _LEAST_BINS_PER_NODE = 1 << 16, 16

# The tree is embedded in the query plan as a literal, with one entry per shard and level.
MAX_SHARDS = 1 << 17

_ADDED_COLUMNS = ("size", "shard", "slot")


@dataclass
class _Split:
    """A tree node covering shards ``[first, end)``. Rows with a key greater than ``cut`` go to the right child."""

    first: int
    end: int
    dimension: int = 0
    cut: int = _MAX_KEY

    @property
    def middle(self) -> int:
        return (self.first + self.end + 1) // 2


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and zero-based ``slot`` within the shard.

    Each node is split at the byte-weighted median of its widest dimension, relative to the corpus-wide range, until no
    leaf exceeds ``target_bytes``. If ``shards`` is given, the target is the corpus size divided by ``shards``. A node
    with an odd number of leaves is split at the corresponding quantile instead of the median. Each split is accurate
    to within one document or ``tolerance`` times the shard size. Numeric dimensions are used directly; other types
    are hashed.

    ``size`` is the text's UTF-8 byte length plus one, so a null or empty text has size 1. Null and non-finite metadata
    sort first. Ties are broken by text and then by id; only rows equal in both are guaranteed to share a shard, and
    each still gets its own slot. All input columns are preserved, except those overwritten by the three new columns.
    Empty input returns an empty DataFrame.
    """
    if not dimensions:
        raise OptionError("a k-d tree needs at least one dimension")
    payload = docs.drop(*_ADDED_COLUMNS)
    payload_aliases = [f"column_{position}" for position in range(len(payload.columns))]
    df = docs.select(payload["*"], *_build_point_columns(docs, dimensions)).toDF(
        *payload_aliases, "values", "tie", "lot", "size"
    )

    points = materialize_compressed(df.select("values", "tie", "size"), "points")
    values = [col("values")[dimension] for dimension in range(len(dimensions))]
    total_bytes, *extents = points.agg(
        F.sum("size"), *(struct(F.min(value), F.max(value)) for value in values)
    ).first()
    if shards is None:
        shards = math.ceil(
            (total_bytes or 1) / validate_integer("target_bytes", target_bytes)
        )
    if validate_integer("shards", shards) > MAX_SHARDS:
        raise OptionError(
            f"{shards} shards are more than {MAX_SHARDS}; raise target_bytes"
        )
    keys = array(
        *(
            _build_sort_key(value, *extent)
            for value, extent in zip(values, extents, strict=True)
        )
    )
    levels = _build_split_tree(
        points.withColumn("keys", keys),
        len(dimensions),
        shards,
        tolerance * (total_bytes or 0) / shards,
    )
    release_materialized(points)

    leaves = (
        [shard for split in levels[-1] for shard in (split.first, split.middle)]
        if levels
        else [0]
    )
    shard = collection_literal(leaves, "array<int>")[col("node")]
    routed = _assign_tree_nodes(df.withColumn("keys", keys), levels)
    slots = PrefixSums(
        routed.select(
            *payload_aliases,
            "size",
            shard.alias("group"),
            "lot",
            lit(1).alias("amount"),
        )
    ).rows()
    return slots.select(*payload_aliases, "size", "group", "before").toDF(
        *payload.columns, *_ADDED_COLUMNS
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, as one Parquet file per shard sorted by slot."""
    df.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _build_point_columns(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> list[Column]:
    values = []
    for dimension in dimensions:
        value = col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = when(value.isNotNull(), xxhash64(value))
        value = value.cast("double")
        values.append(when(F.abs(value) < math.inf, value))
    text_hash = xxhash64("text")
    id_hash = xxhash64("doc_id")
    tiebreaker = shiftleft(
        _leading_bits(text_hash, _TEXT_BITS), _ID_BITS
    ) + _leading_bits(id_hash, _ID_BITS)
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    return [array(*values), tiebreaker, xxhash64(text_hash, id_hash), size]


def _leading_bits(hash_col: Column, n_bits: int) -> Column:
    return shiftrightunsigned(hash_col, 64 - n_bits)


def _build_sort_key(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    if min_value == max_value:
        return col("tie")
    position = (
        floor(
            (value / 2 - min_value / 2)
            / (max_value / 2 - min_value / 2)
            * (_MAX_POSITION - 1)
        )
        + 1
    )
    return shiftleft(coalesce(position, lit(0)), _TEXT_BITS + _ID_BITS) + col("tie")


def _build_split_tree(
    points: DataFrame, n_dimensions: int, shards: int, tolerance_bytes: float
) -> list[list[_Split]]:
    """Build the k-d tree, splitting a whole level at a time. The children of node ``n`` are ``2n`` and ``2n + 1``."""
    levels, level = [], [_Split(0, shards)]
    while any(split.end - split.first > 1 for split in level):
        routed = _assign_tree_nodes(points, levels)
        keys = [col("keys")[dimension] for dimension in range(n_dimensions)]
        node_stats = routed.groupBy("node").agg(
            F.sum("size"), *(struct(F.min(key), F.max(key)) for key in keys)
        )
        searches = {}
        for node, size, *bounds in node_stats.collect():
            split = level[node]
            if split.end - split.first > 1:
                widths = [high - low for low, high in bounds]
                split.dimension = widths.index(max(widths))
                target_left_bytes = (
                    size * (split.middle - split.first) // (split.end - split.first)
                )
                searches[node] = (*bounds[split.dimension], target_left_bytes)
        while searches:
            searches = _refine_split_ranges(routed, level, searches, tolerance_bytes)
        levels.append(level)
        halves = [
            half
            for split in level
            for half in ((split.first, split.middle), (split.middle, split.end))
        ]
        level = [_Split(*half) for half in halves]
    return levels


def _refine_split_ranges(
    routed: DataFrame,
    level: list[_Split],
    searches: dict[int, tuple],
    tolerance_bytes: float,
) -> dict[int, tuple]:
    """Narrow each split search with one histogram pass, and return the searches that have not converged.

    ``searches`` maps each node to ``(low key, high key, target bytes counted from the low key)``.
    """
    search = collection_literal(
        [searches.get(node) for node in range(len(level))], "array<array<long>>"
    )[col("node")]
    dimension = collection_literal([split.dimension for split in level], "array<int>")[
        col("node")
    ]
    key = col("keys")[dimension]
    low = search[0]
    high = search[1]
    bin_width = (
        call_function(
            "div", high - low, lit(max(_BINS // len(searches), _LEAST_BINS_PER_NODE))
        )
        + 1
    )
    # Rows outside the search range get a null bin. A filter would make Spark evaluate each row's node several times.
    binned = routed.withColumn(
        "bin", when(key.between(low, high), call_function("div", key - low, bin_width))
    )
    bins = (
        binned.groupBy("node", "bin")
        .agg(F.min(key), F.max(key), F.sum("size"))
        .collect()
    )

    remaining_bytes = {node: search[2] for node, search in searches.items()}
    pending = {}
    for node, _, min_key, max_key, size in sorted(
        row for row in bins if row.bin is not None
    ):
        if 0 <= remaining_bytes[node] < size:
            if min_key == max_key or size <= tolerance_bytes:
                level[node].cut = (
                    max_key if 2 * remaining_bytes[node] >= size else min_key - 1
                )
            else:
                pending[node] = (min_key, max_key, remaining_bytes[node])
        remaining_bytes[node] -= size
    return pending


def _assign_tree_nodes(points: DataFrame, levels: list[list[_Split]]) -> DataFrame:
    """Add a ``node`` column with the node that each row reaches after traversing the given levels."""

    def descend(node: Column, level: Column) -> Column:
        return 2 * node + (
            col("keys")[level[node][0].cast("int")] > level[node][1]
        ).cast("int")

    tree = [[(split.dimension, split.cut) for split in level] for level in levels]
    return points.withColumn(
        "node",
        aggregate(
            collection_literal(tree, "array<array<array<long>>>"), lit(0), descend
        ),
    )
