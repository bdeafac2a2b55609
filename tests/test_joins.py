import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from syllabase.operators import joins, reach
from syllabase.operators.similarity import (
    MAX_PAIR_SIGNATURE_SET_SIZE,
    find_similar_pairs,
)
from tests.support import to_multiset, get_executed_plan


def keys(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "key int")


@pytest.mark.parametrize(
    ("others", "not_in", "not_exists", "found"),
    [
        ([1, 1], [2], [2, None], [1]),
        ([1, None], [], [2, None], [1]),
        ([], [1, 2, None], [1, 2, None], []),
    ],
)
def test_not_in_anti_and_semi_joins_follow_sql_null_semantics(
    spark, others, not_in, not_exists, found
):
    df = keys(spark, 1, 2, None)
    others = keys(spark, *others)
    assert to_multiset(joins.not_in(df, others, "key")) == to_multiset(zip(not_in))
    assert to_multiset(joins.anti_join(df, others, "key")) == to_multiset(
        zip(not_exists)
    )
    assert to_multiset(joins.semi_join(df, others, "key")) == to_multiset(zip(found))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_key_when_lookup_is_an_aggregate(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "30k",
        }
    )
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    lookup_df = (
        spark.range(2000)
        .groupBy(expr("id % 1000 AS key"))
        .agg(F.max("id").alias("extra"))
    )
    joined_df = joins.lookup_join(skewed_df, lookup_df, "key", how)
    result_df = joined_df.groupBy("key").agg(F.max(xxhash64(*joined_df.columns)))
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


def test_salted_join_spreads_key_skewed_on_both_sides_across_partitions(spark):
    size = 3 * joins.ROWS_PER_SALT_BUCKET
    left_df = spark.range(size + 5).selectExpr(
        f"greatest(id - {size} + 1, 0) AS key", "id AS a"
    )
    joined_df = joins.salted_join(left_df, left_df.toDF("key", "b"), "key")
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.sum(expr("a * b"))
    )
    _, counts, products = zip(*partition_stats_df.collect())
    assert sum(counts) == size**2 + 5
    assert sum(products) == sum(range(size)) ** 2 + sum(
        n * n for n in range(size, size + 5)
    )
    assert max(counts) < size**2 / 2


def test_diff_by_key_reports_change_type_and_changed_columns(spark):
    schema = "key int, a string, b string"
    before_df = spark.createDataFrame(
        [(1, "x", None), (2, "x", None), (3, None, None)], schema
    )
    after_df = spark.createDataFrame(
        [(1, "x", None), (2, None, ""), (4, None, None)], schema
    )
    assert to_multiset(
        joins.diff_by_key(before_df, after_df, ["key"], ["a", "b"])
    ) == to_multiset([(2, "changed", "a,b"), (3, "dropped", None), (4, "added", None)])


@pytest.mark.parametrize(
    "busy_links", [0, 3, 70], ids=["no hub", "some hubs", "too many hubs"]
)
def test_reachable_target_counts_match_brute_force(spark, busy_links):
    rng = random.Random(busy_links)
    hub_size = reach.HUB_ROW_THRESHOLD + 5

    def generate_edges():
        hub_edges = [
            (link, node)
            for link in range(busy_links)
            for node in rng.sample(range(900), hub_size)
        ]
        non_hub_edges = [
            (rng.randrange(100, 400), rng.randrange(900)) for _ in range(900)
        ]
        return hub_edges + non_hub_edges + non_hub_edges[:50] + [(None, 1), (100, None)]

    sources = generate_edges()
    targets = [(link, t, t and t % 2 or None) for link, t in generate_edges()]
    reachable = {
        (source, kind, target)
        for link, source in sources
        for target_link, target, kind in targets
        if link == target_link and None not in (link, target)
    }
    expected_counts = Counter((source, kind) for source, kind, _ in reachable)
    result_df = reach.count_reachable_targets(
        spark.createDataFrame(sources, "link bigint, source int"),
        spark.createDataFrame(targets, "link bigint, target int, kind int"),
        "link",
        "target",
        "reached",
    )
    assert to_multiset(result_df) == to_multiset(
        (*key, count) for key, count in expected_counts.items()
    )


@pytest.mark.parametrize("source_type", ["int", "bigint"])
def test_reachable_target_counts_support_64_bit_links_with_32_bit_hub_ids(
    spark, source_type
):
    hub_nodes = range(reach.HUB_ROW_THRESHOLD + 1)
    hub_edges = [(7, node) for node in hub_nodes]
    sources = hub_edges + [(2**40 if source_type == "bigint" else 8, 0)]
    result_df = reach.count_reachable_targets(
        spark.createDataFrame(sources, f"link {source_type}, source int"),
        spark.createDataFrame(
            hub_edges + [(8, 100), (2**40, 101)], "link bigint, target int"
        ),
        "link",
        "target",
        "reached",
    )
    assert to_multiset(result_df) == to_multiset(
        (source, len(hub_nodes) + (source == 0)) for source in hub_nodes
    )


@pytest.mark.parametrize(
    "threshold", [*map(Fraction, ["4/5", "1/2", "1/3", "1"])], ids=str
)
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(2)
    base_sets = [
        {0, 1, *rng.sample(range(2, 40), rng.randrange(14))} for _ in range(25)
    ]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(40), rng.randrange(4)))
        for _ in range(200)
    ]
    sets += [set(), set(), {0}, {0}, {1, 2, 3, 4}, {1, 2, 3, 4, 5}]
    boundary_sizes = range(
        MAX_PAIR_SIGNATURE_SET_SIZE - 30, MAX_PAIR_SIGNATURE_SET_SIZE + 40, 5
    )
    sets += [
        set(range(shift, size + shift))
        for size in boundary_sizes
        for shift in (0, 7, 12)
    ]
    pairs = combinations(enumerate(sets), 2)
    overlaps = [(i, j, len(a & b), len(a | b)) for (i, a), (j, b) in pairs]
    expected = [row for row in overlaps if row[2] and row[2] >= threshold * row[3]]
    rows = [*enumerate(map(list, sets)), (-1, None)]
    result_df = find_similar_pairs(
        spark.createDataFrame(rows, "k int, s array<int>"), "k", "s", threshold
    )
    assert len(expected) > 20
    assert to_multiset(result_df) == to_multiset(expected)
