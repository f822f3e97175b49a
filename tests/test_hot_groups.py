"""Check that skew-aware operators match their naive equivalents and distribute hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfshift.operators import pairing, ranking
from shelfshift.operators.dedupe import keep_first, keep_last
from shelfshift.operators.joins import with_group_totals
from shelfshift.scratch import materialize
from tests.comparison import assert_same_rows
from tests.made_up import create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_task_share(df, partition_col=None):
    counts = Counter(
        partition_id
        for (partition_id,) in df.select(
            partition_col or F.spark_partition_id()
        ).collect()
    )
    return max(counts.values()) / counts.total()


@pytest.fixture
def tied_rows(spark):
    """Return a skewed DataFrame where most rows share one group key and most of those tie on one value."""
    rng = random.Random(7)
    rows = [
        (
            "hot" if rng.random() < 0.8 else f"g{rng.randrange(30)}",
            n,
            rng.choice([5, 5, rng.randint(-9, 20)]),
        )
        for n in range(1500)
    ]
    return create_df(
        spark, "g string, id bigint, v bigint", [*rows, ("alone", 1500, -3)]
    )


def test_running_sums_match_window_functions(tied_rows):
    group_window = Window.partitionBy("g")
    ordered_window = group_window.orderBy(F.desc("v"), "id")
    expected = tied_rows.select(
        "*",
        F.rank().over(group_window.orderBy(F.desc("v"))),
        F.row_number().over(ordered_window),
        F.sum("v").over(ordered_window),
        F.sum("v").over(group_window),
        F.sum(F.greatest("v", F.lit(0))).over(group_window),
    )
    assert_same_rows(
        ranking.running_sum_within(tied_rows, ["g"], "v", ["id"]), expected
    )


def test_ascending_ranks_match_window_functions(tied_rows):
    group_window = Window.partitionBy("g")
    expected = tied_rows.select(
        "*", F.rank().over(group_window.orderBy("v")), F.count("*").over(group_window)
    )
    assert_same_rows(
        ranking.rank_within(tied_rows, ["g"], "v", ["id"], ascending=True), expected
    )


def test_ranking_splits_tied_rows_of_hot_key(spark, tied_rows):
    slices = spark.read.parquet(
        *ranking.rank_within(tied_rows, ["g"], "v", ["id"]).inputFiles()
    )
    assert largest_task_share(slices, "_slice") < 0.2


@pytest.mark.parametrize("tile_side", [4, 1000])
def test_unordered_pairs_match_brute_force(spark, tile_side):
    members = [("wide", n, n % 3) for n in range(30)] + [
        ("two", 1, 9),
        ("two", 2, None),
        ("", 1, 0),
        (None, 1, 1),
    ]
    pairs = pairing.build_unordered_pairs(
        create_df(spark, "g string, item int, v int", members), ["g"], "item", tile_side
    )
    expected = [
        (*a, *b[1:])
        for a in members
        for b in members
        if a[0] is not None and a[0] == b[0] and a[1] <= b[1]
    ]
    assert_same_rows(pairs, expected)


@pytest.mark.parametrize("gaps", [[1], [0, 1], [-1, 0, 1]])
def test_offset_pairs_match_brute_force(spark, gaps):
    sizes = {
        ("u", 1): 2,
        ("u", 2): 19,
        ("u", 3): 11,
        ("u", 4): 1,
        ("u", 6): 9,
        ("w", 1): 1,
        ("w", 2): 3,
    }
    members = [(*key, item) for key, size in sizes.items() for item in range(size)]
    pairs = pairing.build_offset_pairs(
        create_df(spark, "g string, at int, item int", members),
        ["g"],
        "at",
        gaps,
        tile_side=4,
    )
    expected = [
        (*b, a[2], b[1] - a[1])
        for a in members
        for b in members
        if a[0] == b[0] and b[1] - a[1] in gaps
    ]
    assert_same_rows(pairs.select("g", "at", "b_item", "a_item", "gap"), expected)


def test_large_group_pairs_are_distributed_across_tasks(spark):
    pairs = pairing.build_unordered_pairs(
        spark.range(200).selectExpr("'crawler' AS g", "id"), ["g"], "id", tile_side=10
    )
    assert largest_task_share(pairs) < 2 / spark.sparkContext.defaultParallelism


def test_reverse_pairs_are_added_without_duplicating_self_pairs(spark):
    pairs = create_df(spark, "a int, b int, n int", [(1, 2, 7), (3, 3, 8)])
    assert_same_rows(
        pairing.add_reverse_pairs(pairs, "a", "b"), [(1, 2, 7), (2, 1, 7), (3, 3, 8)]
    )


def test_group_totals_use_skew_join_for_hot_key(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = materialize(
        spark.range(0, 60_000, 1, 16).selectExpr("if(id % 2 = 0, 0, id) AS k", "id"),
        "rows",
    )
    totals = with_group_totals(skewed_df, ["k"], F.count("*").alias("n"))
    assert Counter(row.n for row in totals.collect()) == {30_000: 30_000, 1: 30_000}
    assert "skew=true" in totals._jdf.queryExecution().executedPlan().toString()


def test_deduplication_keeps_one_intact_row_per_key(spark):
    df = create_df(
        spark,
        "k int, x int, y int",
        [(1, None, 0), (1, 2, None), (1, 2, 9), (1, 3, 1), (None, None, 4)],
    )
    assert_same_rows(keep_first(df, ["k"], ["x", "y"]), [(1, 2, 9), (None, None, 4)])
    assert_same_rows(keep_last(df, ["k"], ["x", "y"]), [(1, 3, 1), (None, None, 4)])
