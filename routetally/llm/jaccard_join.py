"""Exact document similarity join using the Jaccard similarity of word shingles.

The parity sketches of two similar sets differ in at most ``d`` keys. By the pigeonhole principle they then share one
of their ``d + 1`` rarest keys, so an equi-join on those keys (prefix filtering) has no false negatives.

1. Prune sets with more than ``d`` keys that occur in no other set. This removes most of a corpus in one aggregation.
2. Group the remaining sets by their rarest keys. Keys with the same minimum node id, the pivot, form one group.
   Sets with the fewest unshared keys get the lowest ids, so a dense cluster's pivot lies at its centre.
3. Verify each set against the pivot of most of its keys, which connects a dense cluster of any size in linear time.
4. Compare each group's unconnected pairs in tiles: first by Hamming distance, then by exact Jaccard similarity.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from routetally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    splitmix64,
    slice_by_size,
)
from routetally.llm.linking import (
    assign_class_ids,
    iter_tiles,
    collapse_exact_duplicates,
    assign_node_ids,
    tiles,
    join_on_digest,
)
from routetally.llm.parity_sketch import JaccardBounds, Sets
from routetally.llm.tables import skew_join, materialize_compressed, join_texts
from routetally.llm.texts import hash_strings, iter_text_blocks
from routetally.storage import passing_scratch
from routetally.validation import validate_proportion, validate_integer

# Approximate maximum number of shingles per chunk of a large group. Bounds task memory.
_CHUNK_SHINGLES = 1 << 19

# Prefilter sketch bits per shingle in which similar sets may differ. Large enough that differences rarely cancel out.
_SIFTING_BITS = 16

_DOCUMENT = "id long, text_hash long, digest binary, n_shingles long, sketches array<struct<sketch long, distance long>>"
_SET = (
    "digest binary, least_id long, unshared long, n_shingles long, shingles array<long>"
)


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_rows: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component) for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its distinct n-grams of
    ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two documents are connected if their
    Jaccard similarity is at least ``threshold``. Shingles are compared by 64-bit hash; nothing else is approximate,
    and group size is not capped: large groups are compared in chunks of about ``chunk_rows``. The last column,
    ``text_hash``, is the ``xxhash64`` of the text and distinguishes rows that share an id.

    Null texts and texts without words have no shingles and match nothing. Duplicate rows each get a result. A null id
    is matched like any other but is never chosen as a component id. Other columns are ignored. Empty input returns no
    rows.
    """
    validate_integer("shingle_words", shingle_words)
    validate_integer("chunk_rows", chunk_rows)
    bounds = JaccardBounds(
        Fraction(validate_proportion("threshold", threshold)).limit_denominator(10_000)
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    summaries = materialize_compressed(
        hashed.mapInArrow(
            partial(_summarize_shingle_sets, shingle_words, bounds), _DOCUMENT
        ),
        "documents",
    )

    with passing_scratch() as keep:
        candidates = materialize_compressed(
            _find_candidate_sets(texts, summaries, shingle_words, bounds), "open"
        )
        sets = join_texts(texts, candidates).mapInArrow(
            partial(_build_shingle_sets, shingle_words), _SET
        )
        nodes = assign_node_ids(sets.dropDuplicates(["digest"]), precedence="unshared")
        classes = keep(
            materialize_compressed(
                assign_class_ids(
                    nodes, _find_similarity_edges(nodes, bounds, chunk_rows)
                ),
                "classes",
            )
        )

    exact_duplicates = collapse_exact_duplicates(
        summaries.filter("n_shingles > 0")
    ).filter("copies > 1")
    component_id = coalesce("class_id", "least_id", "id").alias("component_id")
    result = join_on_digest(
        summaries.drop("sketches"), exact_duplicates.join(classes, "digest", "full")
    )
    return result.select(
        col("id").alias("doc_id"), "n_shingles", component_id, "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the minimum id in each component from :func:`cluster_similar_documents`, with all columns.

    Documents without words match nothing and are kept. Rows with the same id and text are deduplicated.
    """
    representatives = cluster_similar_documents(docs, shingle_words, threshold).filter(
        "doc_id <=> component_id"
    )
    dedup_keys = ["id_hash", "text_hash"]
    keyed = docs.select(
        struct("*"), xxhash64(col("doc_id").cast("long")), xxhash64("text")
    )
    # Spark drops duplicates within each task before the shuffle, and the join needs no second shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*dedup_keys).orderBy(*dedup_keys)
    )
    deduplicated = (
        keyed.toDF("row", *dedup_keys).withColumn("copy", row_number).filter("copy = 1")
    )
    return deduplicated.join(
        representatives.withColumn("id_hash", xxhash64("doc_id")), dedup_keys, "semi"
    ).select("row.*")


def _find_candidate_sets(
    texts: DataFrame, summaries: DataFrame, shingle_words: int, holes: JaccardBounds
) -> DataFrame:
    """Return ``digest``, minimum ``doc_id`` and ``unshared`` key count for sets that share enough keys to match."""
    sketches = texts.mapInArrow(
        partial(_sketch_texts, shingle_words, holes), "sketch long, keys array<long>"
    )
    sketch_keys = sketches.select("sketch", explode("keys").alias("key"))
    key_stats = sketch_keys.groupBy("key").agg(
        F.min("sketch").alias("sketch"), F.max("sketch").alias("last_sketch")
    )
    unshared_counts = (
        key_stats.filter("sketch = last_sketch")
        .groupBy("sketch")
        .agg(count("*").alias("unshared"))
    )
    doc_sketches = summaries.select("id", "digest", inline("sketches"))
    distance_limits = doc_sketches.groupBy("digest", "sketch", "distance").agg(
        F.min("id").alias("doc_id")
    )
    candidates = (
        distance_limits.join(unshared_counts, "sketch", "left")
        .fillna({"unshared": 0})
        .filter("unshared <= distance")
    )
    return candidates.groupBy("digest", "doc_id").agg(
        F.max("unshared").alias("unshared")
    )


def _find_similarity_edges(
    nodes: DataFrame, holes: JaccardBounds, chunk_rows: int
) -> DataFrame:
    """Return enough verified ``(src, dst)`` edges to span each connected component of the similarity graph."""
    node_pivots = materialize_compressed(_assign_pivots(nodes, holes), "meetings")
    anchor_edges = materialize_compressed(
        _verify_anchors(node_pivots, nodes, holes), "anchored"
    )
    tile_edges = _assign_tiles(node_pivots, anchor_edges, nodes, chunk_rows).mapInArrow(
        partial(_compare_tiles, holes), "src long, dst long"
    )
    return anchor_edges.unionByName(materialize_compressed(tile_edges, "links"))


def _assign_pivots(nodes: DataFrame, holes: JaccardBounds) -> DataFrame:
    """Count the shared keys (``words``) per ``node`` and ``pivot``, and flag whether any is a prefix key (``rare``)."""
    schema = "node long, band long, distance long, keys array<long>"
    sketches = nodes.select("node", "shingles").mapInArrow(
        partial(_sketch_sets, holes), schema
    )
    sketch_keys = materialize_compressed(
        sketches.select("node", "band", "distance", explode("keys").alias("key")),
        "words",
    )
    key_stats = sketch_keys.groupBy("key").agg(
        count("*").alias("holders"), F.min("node").alias("pivot")
    )
    rarity_rank = (
        F.row_number().over(
            Window.partitionBy("node", "band").orderBy("holders", "key")
        )
        - 1
    )
    ranked = skew_join(sketch_keys, key_stats, ["key"]).withColumn(
        "rare", rarity_rank <= col("distance")
    )
    shared_keys = ranked.filter("holders > 1").groupBy("node", "pivot")
    return shared_keys.agg(count("*").alias("words"), bool_or("rare").alias("rare"))


def _verify_anchors(
    node_pivots: DataFrame, nodes: DataFrame, holes: JaccardBounds
) -> DataFrame:
    """Return an edge from each node to its anchor (the pivot of most of its keys) if the pair meets the threshold."""
    top_pivot = max_by("pivot", struct("words", -col("pivot"))).alias("dst")
    anchors = materialize_compressed(
        node_pivots.filter("node != pivot")
        .groupBy(col("node").alias("src"))
        .agg(top_pivot),
        "anchors",
    )
    pairs = skew_join(
        anchors, nodes.select("node", "shingles").toDF("dst", "theirs"), ["dst"]
    )
    pairs = pairs.join(nodes.select("node", "shingles").toDF("src", "own"), "src")
    is_similar = holes.similar(
        size(array_intersect("own", "theirs")).cast("long"),
        size("own") + size("theirs"),
    )
    return pairs.filter(is_similar).select("src", "dst")


def _assign_tiles(
    node_pivots: DataFrame, anchor_edges: DataFrame, nodes: DataFrame, chunk_rows: int
) -> DataFrame:
    """Tile the groups that are not yet connected. Pairs that share the group's main anchor need no comparison."""
    load = least(
        greatest("n_shingles", lit(-(-_CHUNK_SHINGLES // chunk_rows))),
        lit(_CHUNK_SHINGLES),
    )
    node_loads = nodes.select("node", load.alias("load"))
    members = (
        node_pivots.filter("rare")
        .join(node_loads, "node")
        .join(anchor_edges.toDF("node", "anchor"), "node", "left")
    )
    members = materialize_compressed(
        members.select(
            "pivot", "node", "load", coalesce("anchor", "node").alias("anchor")
        ),
        "members",
    )
    anchor_loads = members.groupBy("pivot", "anchor").agg(F.sum("load").alias("load"))
    groups = anchor_loads.groupBy("pivot").agg(
        max_by("anchor", struct("load", "anchor")).alias("main_anchor"),
        ceil(F.sum("load") / _CHUNK_SHINGLES).alias("chunks"),
        ceil((F.sum("load") - F.max("load")) / _CHUNK_SHINGLES).alias("loose_chunks"),
    )
    members = skew_join(members, groups.filter("loose_chunks > 0"), ["pivot"]).join(
        nodes, "node"
    )

    n_chunks = col("chunks")
    n_unresolved_chunks = col("loose_chunks")
    node_hash = xxhash64("node")
    is_resolved = (col("anchor") == col("main_anchor")) & (
        n_chunks > n_unresolved_chunks
    )
    chunk_id = when(
        is_resolved,
        n_unresolved_chunks + pmod(node_hash, n_chunks - n_unresolved_chunks),
    ).otherwise(pmod(node_hash, n_unresolved_chunks))
    tiled = tiles(
        members,
        ["pivot"],
        chunk_id,
        n_chunks,
        when(is_resolved, n_unresolved_chunks).otherwise(n_chunks),
    )
    return tiled.select("tile", "side", "node", "anchor", "shingles")


def _summarize_shingle_sets(
    width: int, holes: JaccardBounds, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        sets = Sets.of_shingles(block["text"], width)
        bands, offsets = holes.bands(sets.sizes)
        rows = parent_indices(offsets)
        digests = sets.digests()
        sketches = [
            _make_sketch_ids(digests, rows, bands),
            holes.band_distance(sets.sizes[rows], bands),
        ]
        yield pa.record_batch(
            {
                "id": block["doc_id"],
                "text_hash": block["text_hash"],
                "digest": digests,
                "n_shingles": sets.sizes,
                "sketches": to_list_array(
                    pa.StructArray.from_arrays(sketches, ["sketch", "distance"]),
                    offsets,
                ),
            }
        )


def _sketch_texts(
    width: int, holes: JaccardBounds, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        sets = Sets.of_shingles(block["text"], width)
        bands, offsets = holes.bands(sets.sizes)
        rows = parent_indices(offsets)
        keys = to_list_array(*holes.keys(sets.take(rows), bands))
        yield pa.record_batch(
            {"sketch": _make_sketch_ids(sets.digests(), rows, bands), "keys": keys}
        )


def _make_sketch_ids(
    digests: pa.Array, rows: np.ndarray, bands: np.ndarray
) -> np.ndarray:
    """Derive sketch ids from the set digest and band, so that exact duplicates count only once per key."""
    return (hash_strings(digests)[rows] ^ splitmix64(bands)).view(np.int64)


def _build_shingle_sets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build the candidates' shingle sets, filtering by digest to exclude other texts with the same id."""
    for block in iter_text_blocks(batches):
        sets = Sets.of_shingles(block["text"], width)
        metadata = {
            "digest": block["digest"],
            "least_id": block["doc_id"],
            "unshared": block["unshared"],
        }
        result = pa.record_batch(
            {**metadata, "n_shingles": sets.sizes, "shingles": sets.to_arrow()}
        )
        yield result.filter(pc.equal(sets.digests(), block["digest"]))


def _sketch_sets(
    holes: JaccardBounds, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = Sets.from_arrow(batch["shingles"])
        all_bands, offsets = holes.bands(sets.sizes)
        all_rows = parent_indices(offsets)
        for block in slice_by_size(sets.sizes[all_rows], _CHUNK_SHINGLES):
            rows, bands = all_rows[block], all_bands[block]
            distance = holes.band_distance(sets.sizes[rows], bands)
            keys = holes.keys(sets.take(rows), bands)
            yield pa.record_batch(
                {
                    "node": batch["node"].take(rows),
                    "band": bands,
                    "distance": distance,
                    "keys": to_list_array(*keys),
                }
            )


def _compare_tiles(
    holes: JaccardBounds, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, pair_mask in iter_tiles(batches):
        sets = Sets.from_arrow(tile["shingles"])
        labels = tile["anchor"].to_numpy().copy()
        edges = list(_find_spanning_edges(holes, sets, pair_mask, labels))
        if edges:
            src, dst = tile["node"].to_numpy()[np.array(edges).T]
            yield pa.record_batch({"src": src, "dst": dst})


def _find_spanning_edges(
    holes: JaccardBounds, sets: Sets, pair_mask: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield similar pairs in ``pair_mask`` that connect different components, merging their ``labels`` in place."""
    sizes = sets.sizes
    sketches = sets.bit_sketches(
        64 * (1 + _SIFTING_BITS * int(holes.distance(sizes.max())) // 64)
    )
    unique_shingles, shingle_ids = np.unique(sets.members, return_inverse=True)
    last_seen_row = np.full(len(unique_shingles), -1, np.int32)
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        candidates = np.flatnonzero(pair_mask[row] & (labels != labels[row]))
        hamming = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
        candidates = candidates[
            hamming <= holes.pair_distance(sizes[candidates] + sizes[row])
        ]
        if not len(candidates):
            continue
        last_seen_row[shingle_ids[sets.offsets[row] : sets.offsets[row + 1]]] = row
        is_shared = (
            last_seen_row.take(
                shingle_ids.take(
                    concat_ranges(sets.offsets[candidates], sizes[candidates])
                )
            )
            == row
        )
        intersection_sizes = reduce_lists(
            is_shared.astype(np.int64), lengths_to_offsets(sizes[candidates])
        )
        matches = candidates[
            holes.similar(intersection_sizes, sizes[candidates] + sizes[row])
        ]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        yield from ((row, other) for other in matches[first_indices])
        labels[np.isin(labels, matched_labels)] = labels[row]
