"""Tests that data mixing meets its word count targets and that shards are balanced and compact."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from routetally.llm import queries
from routetally.llm.mixing import (
    apply_mix,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from routetally.llm.prefix_sums import PrefixSums
from routetally.llm.sharding import assign_shards, write_shards
from routetally.session import settings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents_df,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import to_multiset, physical_plan, tuples


def test_prefix_sums_are_exact_and_distribute_skewed_group(spark):
    rows = spark.range(6000).selectExpr(
        "nullif(id % 9 div 8, 0) AS group", "xxhash64(id) AS lot", "id % 5 AS amount"
    )
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 8}
    ):
        prefix_sums = (
            PrefixSums(rows).rows().withColumn("task", spark_partition_id()).collect()
        )
    running_totals = Counter()
    for row in sorted(prefix_sums, key=lambda row: row.lot):
        assert row.before == running_totals[row.group]
        running_totals[row.group] += row.amount
    assert max(Counter(row.task for row in prefix_sums).values()) < len(prefix_sums) / 4


def test_sources_are_truncated_at_targets_and_excess_is_redistributed(spark):
    # B and the null source would each get 5/13 of 1,500 words. Both are capped, so a and é split the other 1,100 2:1.
    sizes = {"B": 100, "a": 400, "é": 400, None: 100}
    rows = [
        (source, generate_text(n, 10))
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    docs = make_documents_df(
        spark,
        [(n, f" {text}\n", "en", source) for n, (source, text) in enumerate(rows)],
    )
    plan = plan_mix(docs, round_robin_weights([5, 2, 1]), total_share=1.5, max_epochs=2)
    totals = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), count_if(col("taken") % 10 > 0)
    )
    expected = [
        ("B", 100, 200.0, 200, 0),
        ("a", 400, 2200 / 3, 733, 1),
        ("é", 400, 1100 / 3, 367, 1),
    ]
    assert to_multiset(totals) == to_multiset([*expected, (None, 100, 200.0, 200, 0)])
    assert to_multiset(plan) == to_multiset(
        plan_mix(docs.repartition(3), round_robin_weights([5, 2, 1]), 1.5, 2)
    )

    mixed, word_counts = apply_mix(plan), Counter()
    for doc_id, text, epoch in tuples(mixed.select("doc_id", "text", "epoch")):
        assert f" {rows[doc_id][1]}\n".startswith(text) and epoch in (0, 1)
        word_counts[doc_id] += len(split_words(text))
    assert word_counts == Counter(dict(tuples(plan.select("doc_id", "taken"))))
    assert "Python" not in physical_plan(mixed) and "InArrow" not in physical_plan(
        mixed
    )


def test_mixing_handles_edge_case_documents(spark):
    plan = plan_mix(
        make_edge_case_documents_df(spark), named_weights({"web": 1.0}), max_epochs=3
    )
    expected = [
        (
            row[0],
            len(split_words(row[1])),
            3 * len(split_words(row[1])) * (row[3] == "web"),
            "mine",
        )
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert to_multiset(plan.select("doc_id", "size", "taken", "`a.b`")) == to_multiset(
        expected
    )
    assert apply_mix(plan).count() == 3 * sum(row[2] > 0 for row in expected)
    assert (
        tuples(
            apply_mix(plan_mix(make_documents_df(spark, []), round_robin_weights([1])))
        )
        == []
    )


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_reach_target_bytes_and_do_not_overlap(spark, tmp_path):
    rng = random.Random(5)
    points = [
        (n, "x" * rng.randrange(20), rng.random(), rng.expovariate(1))
        for n in range(2000)
    ]
    duplicate_points = [(n, "one and the same", 0.5, 0.5) for n in range(2000, 3000)]
    docs = spark.createDataFrame(
        points + duplicate_points, "doc_id long, text string, x double, y double"
    )
    total_bytes = sum(len(row[1]) + 1 for row in points + duplicate_points)
    write_shards(
        assign_shards(docs, ["x", "y"], target_bytes=total_bytes // 5 + 50),
        str(tmp_path / "shards"),
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()

    assert sorted(row[:4] for row in rows) == points + duplicate_points
    assert_slots_are_contiguous(rows)
    shards = [[row for row in rows if row.shard == shard] for shard in range(5)]
    assert all(
        abs(sum(row.size for row in shard) - total_bytes / 5) <= 40 for shard in shards
    )
    bounding_boxes = [
        [(min(values), max(values)) for values in list(zip(*shard, strict=True))[2:4]]
        for shard in shards
    ]
    for i, box in enumerate(bounding_boxes):
        for other_box in bounding_boxes[i + 1 :]:
            assert any(
                high <= low + 0.001
                for (_, high), (low, _) in zip(box, other_box, strict=True)
            )


def test_deep_tree_produces_balanced_shards(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'text' AS text")
    assert to_multiset(
        assign_shards(docs, ["doc_id"], shards=1000).selectExpr("shard = doc_id div 3")
    ) == {(True,): 3000}


def test_sharding_handles_edge_case_documents(spark):
    key_with_nans = when(col("doc_id") > 5, lit(float("nan"))).otherwise(col("n_chars"))
    rows = assign_shards(
        make_edge_case_documents_df(spark), ["source", key_with_nans, "keys"], shards=4
    ).collect()
    assert Counter((row.doc_id, row.size, row.node) for row in rows) == Counter(
        (row[0], len((row[1] or "").encode()) + 1, "mine")
        for row in EDGE_CASE_DOCUMENTS
    )
    assert {row.shard for row in rows} <= set(range(4))
    assert_slots_are_contiguous(rows)
    assert tuples(assign_shards(make_documents_df(spark, []), ["lang"], shards=2)) == []


def test_corpus_is_split_into_sixteen_balanced_shards(spark, medium_tables):
    rows = queries.document_shards(spark, medium_tables).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert_slots_are_contiguous(rows)
    assert sizes.keys() == set(range(16)) and max(sizes.values()) - min(
        sizes.values()
    ) <= max(row.size for row in rows)
