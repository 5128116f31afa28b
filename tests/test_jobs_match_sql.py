"""Every job with an exact result must match its independent DuckDB reference query."""

import pytest

from pitchledger import crosscheck
from pitchledger.cli import get_all_jobs
from pitchledger.operators.skew import HOT_KEY_ROWS_SETTING
from pitchledger.session import temporary_settings
from tests.comparison import assert_same_rows, run_query

JOBS = {name: job for name, job in get_all_jobs().items() if name in crosscheck.names()}

# Jobs that write output, run a global aggregation or fit a model, and so could fail on empty input.
EMPTY_INPUT_SENSITIVE_JOBS = (
    "daily_run",
    "gate_envelopes",
    "model_tests",
    "prediction_index_ranges",
    "dashboard_league_table",
    "backfill_season",
    "home_advantage_trend",
    "prediction_weight_search",
    "index_to_probability",
    "team_networks",
    "stream_live_table",
)

# Jobs with skew handling, each with a hot-key row threshold that some keys in unruly_dir reach.
HOT_KEY_THRESHOLDS = {
    "compact_raw_snapshots": 8,
    "standings_change_history": 12,
    "fixture_change_feed": 4,
    "rank_trends": 12,
    "score_corrections": 3,
    "rolling_form": 22,
    "team_streaks": 22,
    "prediction_backtest": 14,
    "stream_standings_lag": 2,
}


def assert_job_matches_sql(spark, job_name, data_dir):
    actual_df = JOBS[job_name](spark, data_dir).drop("loaded_at")
    assert_same_rows(actual_df, run_query(data_dir, crosscheck.statement(job_name)))


@pytest.mark.parametrize("name", HOT_KEY_THRESHOLDS)
def test_job_matches_sql_with_hot_keys(spark, name, unruly_dir):
    with temporary_settings(
        spark, {HOT_KEY_ROWS_SETTING: str(HOT_KEY_THRESHOLDS[name])}
    ):
        assert_job_matches_sql(spark, name, unruly_dir)
