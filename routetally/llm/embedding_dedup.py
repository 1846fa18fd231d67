"""Find near-duplicate embeddings with Euclidean p-stable locality-sensitive hashing (Datar et al., SoCG 2004).

For unit vectors, a cosine similarity of at least ``t`` means a distance of at most ``sqrt(2 - 2t)``. Each hash table
quantizes several Gaussian projections into bins, and vectors that match in all of them share a bucket. Every candidate
pair in a bucket is then verified by exact cosine similarity.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    exists,
    first,
    forall,
    isnotnull,
    lit,
    lpad,
    pmod,
    posexplode_outer,
    unhex,
    when,
    xxhash64,
)

from routetally.llm.arrays import to_list_array, splitmix64, slice_by_size
from routetally.llm.linking import (
    assign_class_ids,
    iter_tiles,
    collapse_exact_duplicates,
    label_components,
    assign_node_ids,
    tiles,
    join_on_digest,
)
from routetally.llm.tables import MAX_BROADCAST_IDS, materialize_compressed
from routetally.storage import passing_scratch
from routetally.validation import OptionError, validate_integer

# Quantization bin width, as a multiple of the search radius.
_STEP_RADII = 4.0

# Target number of unrelated vectors per bucket. Comparing this many costs about as much as shuffling one vector.
_BUCKET_SIZE = 256

# Each hash table shuffles every vector. Processing this many per pass bounds disk usage for any number of tables.
_TABLES_PER_PASS = 10

_BLOCK_VALUES = 1 << 20


@dataclass(frozen=True)
class StableHashes:
    """A set of ``tables`` LSH functions, each combining ``projections`` Gaussian projections with bin width ``step``."""

    tables: int
    projections: int
    step: float
    seed: int = 0
    _drawn: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def planned(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> "StableHashes":
        """Choose enough projections to keep buckets small and enough tables to reach ``recall`` at the threshold."""
        radius = math.sqrt(2 - 2 * threshold)
        bin_width = _STEP_RADII * radius
        min_projections = math.log(max(num_vectors / _BUCKET_SIZE, 2)) / -math.log(
            _collision_probability(bin_width / math.sqrt(2))
        )
        num_projections = math.ceil(min_projections)
        min_tables = math.log(1 - recall) / math.log1p(
            -(_collision_probability(_STEP_RADII) ** num_projections)
        )
        return cls(math.ceil(min_tables), num_projections, bin_width, seed)

    def buckets(self, unit_vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return bucket keys with one row per unit vector and one column per hash table in ``tables``."""
        projection_slice = slice(
            tables.start * self.projections, tables.stop * self.projections
        )
        directions, shifts, multipliers = (
            param[..., projection_slice] for param in self._draw(unit_vectors.shape[1])
        )
        bins = np.floor(
            (_quantize(unit_vectors) @ directions + shifts) / self.step
        ).astype(np.int64)
        keys = (
            (bins * multipliers)
            .reshape(len(unit_vectors), len(tables), self.projections)
            .sum(axis=2)
        )
        return splitmix64(
            keys + (np.array(tables, np.int64) << 32) + unit_vectors.shape[1]
        ).view(np.int64)

    def _draw(self, dimensions: int) -> tuple[np.ndarray, ...]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            count = self.tables * self.projections
            directions = _quantize(rng.standard_normal((dimensions, count)))
            self._drawn[dimensions] = (
                directions,
                rng.uniform(0, self.step, count),
                rng.integers(1 << 62, size=count),
            )
        return self._drawn[dimensions]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    chunk_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of direct neighbors), ``component_id`` (minimum
    id in its connected component) and ``kept`` (whether the row has that id). Pairs below the threshold are never
    linked. Pairs at the threshold are found with probability ``recall``, closer pairs with higher probability, and
    exact duplicates always. Buckets are never truncated: oversized ones are compared in chunks of about
    ``chunk_rows``, and tasks emit only counts and spanning edges.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked. Vectors of
    different dimensions are never linked to each other. Repeated rows count as exact duplicates and each gets a result.
    Rows with a null id are linked as usual but never kept. Other columns are ignored. Empty input gives empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise OptionError(
            f"threshold ({threshold}) and recall ({recall}) must lie between 0 and 1"
        )
    validate_integer("chunk_rows", chunk_rows)
    embedding = col("embedding")
    is_finite = forall(
        embedding, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists(embedding, lambda value: value != 0)
    digest_parts = (
        lpad(F.hex(xxhash64(lit(salt), embedding)), 16, "0") for salt in range(2)
    )
    digest = when(is_valid, unhex(concat(*digest_parts)))
    hashed_vectors = vectors.select(
        col("vec_id").alias("id"), digest.alias("digest"), "embedding"
    )

    with passing_scratch() as keep:
        nodes = assign_node_ids(
            collapse_exact_duplicates(
                hashed_vectors.filter(isnotnull("digest")),
                first("embedding").alias("embedding"),
            )
        )
        hashes = StableHashes.planned(nodes.count(), threshold, recall, seed)
        labeled_nodes = keep(
            materialize_compressed(
                _with_duplicate_classes(nodes, hashes, threshold, chunk_rows), "classes"
            )
        )
    component_id = coalesce("class_id", "least_id", "id")
    return join_on_digest(
        materialize_compressed(hashed_vectors.drop("embedding"), "vectors"),
        labeled_nodes,
    ).select(
        col("id").alias("vec_id"),
        (coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def _with_duplicate_classes(
    nodes: DataFrame, hashes: StableHashes, threshold: float, chunk_rows: int
) -> DataFrame:
    """Add ``class_id`` and ``links`` (number of linked rows, excluding exact duplicates) to each distinct vector."""
    compare = partial(_compare_tiles, hashes, threshold)
    pass_results = []
    for first_table in range(0, hashes.tables, _TABLES_PER_PASS):
        members = _assign_tiles(
            nodes,
            hashes,
            range(hashes.tables)[first_table : first_table + _TABLES_PER_PASS],
            chunk_rows,
        )
        pass_results.append(
            materialize_compressed(
                members.mapInArrow(compare, "src long, dst long, links long"), "found"
            )
        )
    edges = reduce(DataFrame.unionByName, pass_results)
    classes = assign_class_ids(nodes, edges.filter("src != dst"))
    degrees = edges.groupBy(col("src").alias("node")).agg(F.sum("links").alias("links"))
    return (
        nodes.drop("embedding")
        .join(degrees, "node", "left")
        .join(classes, "digest", "left")
    )


def _assign_tiles(
    nodes: DataFrame, hashes: StableHashes, tables: range, chunk_rows: int
) -> DataFrame:
    """Assign vectors to their buckets' tiles. Buckets are sized from keys alone, so vectors are shuffled only once."""

    def compute_bucket_keys(embeddings: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(embeddings).to_numpy()
        keys = np.empty((len(lengths), len(tables)), np.int64)
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            for block in slice_by_size(
                lengths[row_indices] + len(tables) * hashes.projections, _BLOCK_VALUES
            ):
                keys[row_indices[block]] = hashes.buckets(
                    _normalize_vectors(embeddings.take(row_indices[block])), tables
                )
        return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * len(tables))

    keys = posexplode_outer(arrow_udf(compute_bucket_keys, "array<long>")("embedding"))
    members = nodes.select("node", "copies", "embedding", keys.alias("table", "bucket"))
    members = members.withColumn("table", col("table") + tables.start)
    chunk_counts = members.groupBy("bucket").agg(
        ceil(F.count("*") / chunk_rows).alias("chunks")
    )
    oversized_buckets = materialize_compressed(
        chunk_counts.filter("chunks > 1"), "crowded"
    )
    members = members.join(
        (
            broadcast(oversized_buckets)
            if oversized_buckets.count() <= MAX_BROADCAST_IDS
            else oversized_buckets
        ),
        "bucket",
        "left",
    )
    num_chunks = coalesce("chunks", lit(1))
    return tiles(
        members, ["bucket"], pmod(xxhash64("node"), num_chunks), num_chunks, num_chunks
    ).drop("bucket", "chunks")


def _compare_tiles(
    hashes: StableHashes, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each matched vector in a tile, yield an edge to its local component root and its count of linked rows."""
    for tile, candidate_mask in iter_tiles(batches):
        unit_vectors = _normalize_vectors(tile["embedding"])
        is_match = candidate_mask & (unit_vectors @ unit_vectors.T >= threshold)
        if not is_match.any():
            continue
        matched_indices = np.flatnonzero(is_match.any(axis=0) | is_match.any(axis=1))
        left, right = np.nonzero(is_match[np.ix_(matched_indices, matched_indices)])
        # Deduplicate pairs across hash tables: count each only in the first table where it collides.
        for keys in hashes.buckets(
            unit_vectors[matched_indices], range(tile["table"][0].as_py())
        ).T:
            keys_differ = keys[left] != keys[right]
            left = left[keys_differ]
            right = right[keys_differ]
        num_nodes = len(matched_indices)
        nodes = tile["node"].to_numpy()[matched_indices]
        copies = tile["copies"].to_numpy()[matched_indices]
        link_counts = (
            np.bincount(left, copies[right], num_nodes)
            + np.bincount(right, copies[left], num_nodes)
        ).astype(np.int64)
        roots = nodes[label_components(num_nodes, left, right)]
        if link_counts.any():
            yield pa.record_batch(
                {"src": nodes, "dst": roots, "links": link_counts}
            ).filter(link_counts > 0)


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension, applying max-abs scaling first to avoid overflow and underflow."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-20, so dot products are exact in any summation order and all tasks agree on buckets."""
    return np.rint(values * 2**20) / 2**20


def _collision_probability(width_ratio: float) -> float:
    """Return the probability that two points project to the same bin, given the ratio of bin width to their distance."""
    tail = (1 - math.exp(-(width_ratio**2) / 2)) * math.sqrt(2 / math.pi) / width_ratio
    return math.erf(width_ratio / math.sqrt(2)) - tail
