"""Bounded-size sketches for approximate top-k and distinct counts, using Spark's built-in aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    to_json,
    when,
    xxhash64,
)

# 2**13 HyperLogLog registers: a standard error of about 1.1% in at most 8 KB. At low cardinality
# the sketch uses a sparse representation, so it is much smaller and nearly exact.
_DISTINCT_PRECISION = 13


def frequency_sketch(item: Column, capacity: int) -> Column:
    """Aggregate items into a mergeable frequency sketch that can track at least ``capacity`` items."""
    return call_function("approx_top_k_accumulate", item, lit(capacity))


def frequent_items(sketch_col: str, n: int, capacity: int) -> Column:
    """Merge frequency sketches and return the ``n`` most frequent items as an array of ``(item, count)``.

    The error of each count is less than ``3 / capacity`` of the total row count, regardless of input order.
    """
    merged = call_function("approx_top_k_combine", col(sketch_col), lit(capacity))
    return call_function("approx_top_k_estimate", merged, lit(n))


def distinct_count_sketch(value: Column) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _DISTINCT_PRECISION)


def estimate_distinct_count(
    sketch_col: str, window_spec: WindowSpec | None = None
) -> Column:
    """Merge HyperLogLog sketches over a group or window and estimate the distinct count."""
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(
        merged if window_spec is None else merged.over(window_spec)
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of a composite key. Null flags are included because ``xxhash64`` skips nulls."""
    return xxhash64(*keys, *map(isnull, keys))


def pack_key(keys: Sequence[str]) -> Column:
    """Serialize string columns as a JSON array for single-column sketches. Nulls remain distinct from strings."""
    return to_json(array(*keys))


def unpack_key(packed_key: Column, keys: Sequence[str]) -> list[Column]:
    """Deserialize a key produced by :func:`pack_key` into its columns."""
    values = from_json(packed_key, "array<string>")
    return [values[index].alias(name) for index, name in enumerate(keys)]
