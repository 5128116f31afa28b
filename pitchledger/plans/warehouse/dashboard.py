"""Dashboard tables, each sorted and ranked in display order."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, rank

from pitchledger.functions.times import utc_midnight, utc_date
from pitchledger.operators.ranking import sort_with_position


def build_league_table(team_performance: DataFrame) -> DataFrame:
    """Return the league table in ascending rank order."""
    display_df = team_performance.selectExpr(
        "rank",
        "team_name as team",
        "played",
        "points",
        "goals_diff as goal_difference",
        "points_per_game",
        "form",
    )
    return _with_position(display_df, asc_nulls_last("rank"))


def rank_teams(team_performance: DataFrame, metric_col: str) -> DataFrame:
    """Rank teams by ``metric_col`` in descending order."""
    return _with_position(
        team_performance.select("team_name", metric_col), desc_nulls_last(metric_col)
    )


def _with_position(teams: DataFrame, order_by: Column) -> DataFrame:
    """Add a ``position`` rank and sort by it.

    An unpartitioned window is safe here because one competition has few teams.
    """
    position = rank().over(Window.orderBy(order_by)).cast("bigint").alias("position")
    return teams.select(position, "*").orderBy("position")


def get_upcoming_predictions(
    match_prediction: DataFrame, today: date | None = None
) -> DataFrame:
    """Return predictions on or after ``today`` (default: current UTC date), sorted by kick-off."""
    start_time = utc_midnight(today or datetime.now(UTC).date())
    display_df = match_prediction.filter(col("fixture_date") >= start_time).selectExpr(
        "fixture_date",
        "home_team_name as home_team",
        "away_team_name as away_team",
        "home_win_index as home_win_pct",
        "draw_index as draw_pct",
        "away_win_index as away_win_pct",
    )
    return sort_with_position(display_df, "fixture_date", band=utc_date)
