"""Test the generic operators against brute-force results and under data skew."""

from datetime import timedelta
from functools import partial
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    lag,
    lead,
    reverse,
    spark_partition_id,
)

from pitchledger.operators.assertions import NOT_NULL, UNIQUE, run_column_tests
from pitchledger.operators.balance import FixedPointSolver
from pitchledger.operators.graph import connected_components
from pitchledger.operators.joins import join_dimension
from pitchledger.operators.ranking import sort_with_position
from pitchledger.operators.selection import first_per_key
from pitchledger.operators.timeline import SlicedTimeline, Timeline
from pitchledger.session import temporary_settings
from tests.builders import parse_utc, collect_sorted_rows
from tests.plans import get_executed_plan, task_metrics

# Slice boundaries as [time in microseconds, id]; some split a single hour or timestamp.
SPLIT_POINTS = [
    [-60_000_000, 200],
    [0, None],
    [0, 100],
    [0, 300],
    [3_600_000_000, 7],
    [3_660_000_000, 250],
]


@pytest.fixture(
    params=[Timeline, SlicedTimeline, partial(SlicedTimeline, cuts=SPLIT_POINTS)]
)
def timeline(request):
    return request.param(["key"], "time", ties=["id"])


def events(spark, seed, count=400):
    """Return random events as a list of rows and as a DataFrame.

    Timestamps are skewed and often tied, so some slices are dense and others are empty.
    """
    rng = Random(seed)
    minutes = [-61, -1, 0, 0, 1, 59, 60, 61, 119, 600, *rng.sample(range(9000), 30)]
    rows = [
        (
            rng.choice("aaabc"),
            parse_utc("1970-01-01") + timedelta(minutes=rng.choice(minutes)),
            n,
        )
        for n in range(count)
    ]
    return rows, spark.createDataFrame(rows, "key string, time timestamp, id bigint")


def test_timeline_operations_match_native_window_functions(spark, timeline):
    _, df = events(spark, seed=1)
    window = Window.partitionBy("key").orderBy("time", "id")
    cases = [
        (timeline.with_previous(df, "x", "id"), lag("id").over(window)),
        (timeline.with_next(df, "x", "id"), lead("id").over(window)),
        (timeline.with_running_totals(df, {"x": col("id")}), F.sum("id").over(window)),
        (
            timeline.with_recent(df, "x", "id", 5),
            reverse(collect_list("id").over(window.rowsBetween(-5, -1))),
        ),
    ]
    for actual_df, expected_col in cases:
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            df.withColumn("x", expected_col)
        )


def test_as_of_join_matches_brute_force(spark, timeline):
    facts, facts_df = events(spark, seed=2, count=150)
    probes, probes_df = events(spark, seed=3)
    joined_df = timeline.join_as_of(
        probes_df, facts_df.withColumn("fact", col("id")), "time"
    )

    def latest_id_before(key, time):
        earlier = [
            (fact_time, n)
            for fact_key, fact_time, n in facts
            if fact_key == key and fact_time < time
        ]
        return max(earlier, default=(None, None))[1]

    assert collect_sorted_rows(joined_df, "id", "fact") == [
        (n, latest_id_before(key, time)) for key, time, n in probes
    ]


def test_as_of_join_with_least_matches_brute_force_minimum(spark, timeline):
    facts, facts_df = events(spark, seed=2, count=150)
    probes, probes_df = events(spark, seed=3)
    facts_df = facts_df.withColumn("fact", col("id"))
    joined_df = timeline.join_as_of(probes_df, facts_df, "time", least=True)

    def min_id_before(key, time):
        return min(
            (
                n
                for fact_key, fact_time, n in facts
                if fact_key == key and fact_time < time
            ),
            default=None,
        )

    assert collect_sorted_rows(joined_df, "id", "fact") == [
        (n, min_id_before(key, time)) for key, time, n in probes
    ]


@pytest.mark.parametrize("pause_micros", [9_000_000, 1000, 0])
def test_hot_key_is_spread_across_partitions_at_any_event_density(spark, pause_micros):
    time_expr = f"timestamp_micros(id * {pause_micros}) as time"
    df = spark.range(80_000).selectExpr("'hot' as key", time_expr, "id")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lagged_df = Timeline(["key"], "time", ties=["id"]).run(
            lambda timeline, subset_df: timeline.with_previous(
                subset_df, "previous", "id"
            ),
            df,
        )
        correct_count = count_if(col("previous") == col("id") - 1)
        partition_counts = collect_sorted_rows(
            lagged_df.groupBy(spark_partition_id()).agg(correct_count)
        )
    assert sum(count for _, count in partition_counts) == 79_999
    assert max(count for _, count in partition_counts) < 20_000


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("nullif(id % 3, 0) as key", "id")
    first_df = first_per_key(df, ["key"], desc("id"))
    assert collect_sorted_rows(first_df) == [(1, 997), (2, 998), (None, 999)]
    assert "row_number(), 1, Partial" in get_executed_plan(first_df)


def test_join_dimension_allows_aqe_skew_join(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 > 0, -1, id) as key", "id"
    )
    key_counts_df = df.groupBy("key").count()
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with temporary_settings(spark, skew_join_settings):
        assert "skew=true" in get_executed_plan(
            join_dimension(df, key_counts_df, ["key"])
        )


@pytest.mark.parametrize("descending", [False, True])
def test_sort_with_position_ranks_ties_equally_and_puts_nulls_last(spark, descending):
    values = [5, None, -2500, 5, 999, 1000, None, 7000, -1, 0, 1000]
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    sorted_values = sorted((v for v in values if v is not None), reverse=descending) + [
        None,
        None,
    ]
    ranked_rows = sort_with_position(df, "value", descending).collect()
    assert [tuple(row) for row in ranked_rows] == [
        (sorted_values.index(v) + 1, v) for v in sorted_values
    ]


def test_connected_components_handles_long_chains_spanning_tasks(spark):
    ids = Random(4).sample(range(-500, 500), 150)
    chain, ring, (hub, *spokes) = ids[:90], ids[90:120], ids[120:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *zip(ring, [*ring[1:], ring[0]], strict=True),
        *((spoke, hub) for spoke in spokes * 2),
        (900, 900),
        (901, None),
    ]
    # Use tiny Arrow batches so that no task can resolve the whole graph locally.
    small_batch_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    with temporary_settings(spark, small_batch_settings):
        components_df = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
        )
    groups = (chain, ring, [hub, *spokes])
    assert dict(collect_sorted_rows(components_df)) == {
        node: min(group) for group in groups for node in group
    }


def test_solver_join_fallback_for_oversized_group_matches_in_task_result(spark):
    wins = {
        ("big", 1, 2): 1.0,
        ("big", 2, 3): 0.5,
        ("big", 1, 3): 1.0,
        ("small", 1, 2): 0.0,
    }
    terms_df = spark.createDataFrame(
        [(g, a, b, 1, score) for (g, a, b), score in wins.items()]
        + [(g, b, a, 1, 1 - score) for (g, a, b), score in wins.items()],
        "pool string, one bigint, two bigint, weight bigint, observed double",
    )
    solver = FixedPointSolver(
        ["pool"], ["one"], ["two"], 2, lambda x: 4 / (x + 1), lambda x, y: 1 / (x + y)
    )
    in_task_rows = collect_sorted_rows(solver.solve(terms_df))
    fallback_rows = collect_sorted_rows(solver.solve(terms_df, terms_per_task=2))
    assert [row[:2] for row in fallback_rows] == [row[:2] for row in in_task_rows]
    assert [row[2] for row in fallback_rows] == pytest.approx(
        [row[2] for row in in_task_rows], rel=1e-8
    )


def test_solver_batches_small_groups_with_bounded_task_size(spark):
    count = 200_000 * spark.sparkContext.defaultParallelism
    terms_df = spark.range(count, numPartitions=count // 100_000).selectExpr(
        "id div 400 as pool",
        "id % 2 as one",
        "1 - id % 2 as two",
        "1 as weight",
        "0.5d observed",
    )
    solver = FixedPointSolver(
        ["pool"], ["one"], ["two"], 2, lambda x: 4 / (x + 1), lambda x, y: 1 / (x + y)
    )
    with task_metrics(spark) as stages:
        factors = [row.factor for row in solver.solve(terms_df).collect()]
    assert factors == pytest.approx([1] * (count // 200))
    assert max(task.rows for tasks in stages for task in tasks) < 150_000


def test_column_tests_count_null_rows_and_duplicate_values(spark):
    df = spark.createDataFrame(
        [("a",), ("a",), ("a",), ("",), (None,), (None,)], "name string"
    )
    assert collect_sorted_rows(run_column_tests(df, {"name": [NOT_NULL, UNIQUE]})) == [
        ("name", "not_null", 2, False),
        ("name", "unique", 1, False),
    ]
    with pytest.raises(ValueError, match="Unknown test"):
        run_column_tests(df, {"name": ["positive"]})
