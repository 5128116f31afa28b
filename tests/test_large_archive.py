"""Tests that an archive too large for one task per core is split into smaller tasks with the same results."""

import re

import pytest

from pitchledger.config import LEAGUE_SEASON_KEY
from pitchledger.operators.skew import HOT_KEY_ROWS_SETTING
from pitchledger.plans.archive import newest_fixtures
from pitchledger.plans.warehouse.incremental import (
    compute_league_season_counts,
    seed_staged_fixtures,
)
from pitchledger.session import temporary_settings
from pitchledger.sources.catalog import FIXTURE_ROWS
from pitchledger.sources.tables import KeyedTable
from tests.builders import fixture_archive_row, collect_sorted_rows
from tests.plans import get_executed_plan, task_metrics


@pytest.fixture(params=[0, 3000])
def archive(spark, deliver, request):
    """Return fixture snapshots with tied timestamps, duplicates and null IDs, with or without a hot key."""
    fixture_ids = [*range(1000)] * 3 + [None] * 5 + [7] * request.param
    rows = [
        fixture_archive_row(
            fixture_id, 1, 2, (i, 0), polled=f"2024-09-0{1 + i % 7 // 4}", row_id=i << 8
        )
        for i, fixture_id in enumerate(fixture_ids)
    ]
    return FIXTURE_ROWS.read(spark, deliver(fixture_rows=rows + rows[::10]))


@pytest.fixture
def small_tasks(spark):
    rows_per_task = min(200, 1500 // spark.sparkContext.defaultParallelism)
    settings = {
        "spark.pitchledger.rowsPerTask": str(rows_per_task),
        HOT_KEY_ROWS_SETTING: "50",
    }
    return temporary_settings(spark, settings)


def get_pre_shuffle_plan(df):
    return re.split(r"\bExchange ", get_executed_plan(df))[-1]


def test_latest_fixtures_are_sorted_in_small_tasks(spark, archive, small_tasks):
    expected = collect_sorted_rows(newest_fixtures(archive))
    with small_tasks:
        latest_df = newest_fixtures(archive)
    with task_metrics(spark) as stages:
        assert collect_sorted_rows(latest_df) == expected and len(expected) == 1000
    assert "Sort" not in get_pre_shuffle_plan(latest_df)
    assert max(task.rows for tasks in stages[1:] for task in tasks) < 1500


def test_staged_fixtures_are_seeded_and_counted_in_small_tasks(
    spark, archive, small_tasks, out_dir
):
    baseline_table, repartitioned_table = (
        KeyedTable(spark, f"{out_dir}/{name}", LEAGUE_SEASON_KEY) for name in "ab"
    )
    seed_staged_fixtures(baseline_table, archive)
    with small_tasks:
        with task_metrics(spark) as stages:
            seed_staged_fixtures(repartitioned_table, archive)
        counts_df = compute_league_season_counts(repartitioned_table.read())
    assert collect_sorted_rows(repartitioned_table.read()) == collect_sorted_rows(
        baseline_table.read()
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        compute_league_season_counts(baseline_table.read())
    )
    assert max(task.rows for task in stages[-1]) < 1500
    assert "Aggregate" not in get_pre_shuffle_plan(counts_df)
