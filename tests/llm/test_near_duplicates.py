"""Tests Jaccard and embedding near-duplicate detection against brute-force pairwise comparison."""

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from routetally.llm import embedding_dedup, jaccard_join, linking, queries, queries_sql
from routetally.llm.embedding_dedup import StableHashes, find_near_duplicate_vectors
from routetally.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from routetally.llm.parity_sketch import JaccardBounds, Sets
from routetally.session import settings
from tests.llm.corpus import (
    make_edge_case_documents_df,
    make_documents_df,
    reference_connected_components,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, to_multiset, tuples

VECTOR_DDL = "vec_id long, embedding array<double>"


def shingles(text, width):
    tokens = split_words(text, lower=True)
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 2)] = [f"x{rng.randrange(9)}"] * rng.randint(
            0, 1
        )
    return " ".join(tokens)


def make_similar_texts():
    """Generate near-threshold clusters, an edit chain, prefixes across size bands, and texts with a shared passage."""
    rng = random.Random(3)
    chain = [generate_text(0, 200)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    clusters = [
        apply_random_edits(
            rng, generate_text(size, size), rng.randint(0, 1 + size // 30)
        )
        for size in (2, 6, 40, 150) * 60
    ]
    prefixes = [
        " ".join(generate_text(1, 300).split()[: int(1.12**step)]) for step in range(50)
    ]
    return [
        *chain,
        *clusters,
        *prefixes,
        *(
            f"{generate_text(7, 90)} {generate_text(n, n % 25)}"
            for n in range(500, 560)
        ),
    ]


def test_hamming_distance_never_exceeds_symmetric_difference():
    texts = make_similar_texts()[:40]
    sets = Sets.of_shingles(pa.array(texts), 3)
    exact_sets = [shingles(text, 3) for text in texts]
    word_sketches = sets.word_sketches(np.full(len(texts), 50)).reshape(-1, 50)
    bit_sketches = sets.bit_sketches(256)
    assert sets.sizes.tolist() == [len(shingle_set) for shingle_set in exact_sets]
    for i, j in combinations(range(len(texts)), 2):
        difference = len(exact_sets[i] ^ exact_sets[j])
        assert (
            bool(difference)
            <= (word_sketches[i] != word_sketches[j]).sum()
            <= difference
        )
        assert np.bitwise_count(bit_sketches[i] ^ bit_sketches[j]).sum() <= difference


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(9, 10), Fraction(1)])
def test_candidate_pairs_share_a_band_that_covers_their_distance(threshold):
    bounds = JaccardBounds(threshold)
    sizes = np.arange(200)
    bands, offsets = bounds.bands(sizes)
    for small, large in combinations(range(1, 200), 2):
        if small >= threshold * large:
            band = bands[offsets[small + 1] - 1]
            assert band in bands[offsets[large] : offsets[large + 1]]
            assert bounds.band_distance(
                sizes[[small, large]], band
            ).min() >= bounds.pair_distance(small + large)


@pytest.mark.parametrize(
    ("width", "percent", "chunk_rows", "links_in_a_task"),
    [(3, 90, 8, 0), (5, 80, 256, 10**6)],
)
def test_components_match_brute_force(
    spark, monkeypatch, width, percent, chunk_rows, links_in_a_task
):
    monkeypatch.setattr(linking, "MAX_LINKS_IN_A_TASK", links_in_a_task)
    texts = make_similar_texts()
    sets = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (n, m)
        for (n, left), (m, right) in pairs
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    expected = [
        (n, len(sets[n]), component_id)
        for n, component_id in reference_connected_components(
            range(len(sets)), edges
        ).items()
    ]
    actual = cluster_similar_documents(
        make_documents_df(spark, texts), width, percent / 100, chunk_rows
    )
    assert to_multiset(actual.drop("text_hash")) == to_multiset(expected)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []

    def tiles_spy(*args):
        tile_row_counts.append(linking.tiles(*args).count())
        return linking.tiles(*args)

    monkeypatch.setattr(jaccard_join, "tiles", tiles_spy)
    actual = cluster_similar_documents(
        make_documents_df(
            spark, [f"{generate_text(1, 200)} page{n}" for n in range(1500)]
        ),
        chunk_rows=8,
    )
    assert to_multiset(actual.select("component_id")) == {(0,): 1500}
    assert tile_row_counts == [0]


@pytest.mark.parametrize(
    ("chunks", "loose_chunks", "tiles_per_task"), [(7, 7, 4), (11, 2, 3)]
)
def test_bucket_tiles_are_distributed_evenly_across_partitions(
    spark, chunks, loose_chunks, tiles_per_task
):
    members = spark.range(5 * chunks).withColumn("bucket", lit(9))
    chunk = col("id") % chunks
    chunks_to_compare = when(chunk < loose_chunks, chunks).otherwise(loose_chunks)
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        tiled = linking.tiles(
            members, ["bucket"], chunk, lit(chunks), chunks_to_compare
        )
        assignments = set(tuples(tiled.select("tile", spark_partition_id())))
    assert len({tile for tile, _ in assignments}) == len(assignments)
    assert sorted(partition_id for _, partition_id in assignments) == sorted(
        [*range(7)] * tiles_per_task
    )


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents_df(spark)
    deduplicated = drop_near_duplicates(docs)
    assert to_multiset(deduplicated) == to_multiset(
        docs.filter(
            ~(col("doc_id").eqNullSafe(7) & (col("text") == generate_text(7, 40)))
        )
    )
    assert tuples(cluster_similar_documents(make_documents_df(spark, []))) == []


def test_near_duplicate_clusters_match_sql(spark, small_tables):
    result = queries.near_copy_classes(spark, small_tables)
    assert_matches_sql(result, small_tables, queries_sql.NEAR_COPY_CLASSES)


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def random_unit_vectors(rng, count):
    vectors = rng.standard_normal((count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("corpus_size", [10**3, 10**6, 10**9])
def test_planned_lsh_tables_find_pairs_at_threshold(corpus_size):
    rng = np.random.default_rng(0)
    hashes = StableHashes.planned(corpus_size, 0.9, recall=0.98)
    vectors = random_unit_vectors(rng, 500)
    buckets, neighbor_buckets = (
        hashes.buckets(batch, range(hashes.tables))
        for batch in (vectors, make_vectors_at_cosine(rng, vectors, 0.9))
    )
    assert (buckets == neighbor_buckets).any(axis=1).mean() >= 0.95


def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TABLES_PER_PASS", 2)
    rng = np.random.default_rng(1)
    base = random_unit_vectors(rng, 300)
    cluster = make_vectors_at_cosine(rng, base[[0] * 150], 0.995)
    above_threshold = make_vectors_at_cosine(rng, base[100:200], 0.901)
    below_threshold = make_vectors_at_cosine(rng, base[200:], 0.899)
    vectors = np.vstack(
        [base, cluster, cluster[:20], cluster[:5], above_threshold, below_threshold]
    )
    rows = [(n, (vector * (1 + n % 2)).tolist()) for n, vector in enumerate(vectors)]
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected_rows = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]

    actual_rows = sorted(
        tuples(
            find_near_duplicate_vectors(
                spark.createDataFrame(rows, VECTOR_DDL), chunk_rows=32
            )
        )
    )
    mismatches = [
        row
        for row, expected in zip(actual_rows, expected_rows, strict=True)
        if row != expected
    ]
    assert all(
        row == (row[0], 0, row[0], True) and adjacency[row[0]].sum() == 1
        for row in mismatches
    )
    assert len(mismatches) <= 0.1 * 2 * len(above_threshold)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        *[(21, [1e-300, 1e-300])] * 2,
        (None, [2.0, 2.0]),
        (5**20, [1.0] * 3),
    ]
    vectors = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows], VECTOR_DDL
    ).withColumn("digest", lit("mine"))
    expected_valid = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (5**20, 0, 5**20, True),
    ]
    assert to_multiset(find_near_duplicate_vectors(vectors)) == to_multiset(
        [*((n, 0, n, True) for n in range(len(invalid_vectors))), *expected_valid]
    )
    assert tuples(find_near_duplicate_vectors(vectors.limit(0))) == []
