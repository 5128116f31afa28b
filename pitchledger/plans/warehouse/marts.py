"""Mart transformations built on the staging models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, struct

from pitchledger.config import (
    FEATURED_COMPETITION,
    LEAGUE_SEASON_KEY,
    DEFAULT_PREDICTION_CONFIG,
    UNPLAYED_STATUSES,
    PredictionConfig,
)
from pitchledger.functions.numbers import points_per_game
from pitchledger.operators.selection import filter_to_group_max
from pitchledger.plans.archive import identified_standings, get_latest_standing_per_team
from pitchledger.plans.predictions.formula import (
    FEATURE_COLUMNS,
    STANDING_STAT_COLUMNS,
    PREDICTION_COLUMNS,
    predict,
    standing_stats_struct,
    join_team_stats,
)
from pitchledger.plans.warehouse.staging import (
    FIXTURES,
    STANDINGS,
    latest_document_order,
)
from pitchledger.sources.workspace import checkpoint

TEAM_PERFORMANCE = "mart_team_performance"
MATCH_PREDICTION = "mart_match_prediction"
GROUP_TABLES = "mart_group_tables"

# The grain of the prediction mart. A rescheduled or renamed fixture produces an additional row.
FIXTURE_IDENTITY_COLUMNS = (
    "fixture_id",
    "fixture_date",
    "competition_name",
    "home_team_id",
    "home_team_name",
    "away_team_id",
    "away_team_name",
)

# Staging models pruned to the columns that the prediction mart reads.
PREDICTION_STANDINGS = STANDINGS.only(
    "team_id", *STANDING_STAT_COLUMNS, "form", "updated_at"
)
PREDICTION_FIXTURES = FIXTURES.only(*FIXTURE_IDENTITY_COLUMNS, "status_short")

# Staging columns passed through to the performance mart, in output order.
_PERFORMANCE_COLUMNS = (
    "season",
    "country",
    "competition_name",
    "team_id",
    "team_name",
    "rank",
    "points",
    "played",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
    "goals_diff",
    "home_wins",
    "home_draws",
    "home_losses",
    "away_wins",
    "away_draws",
    "away_losses",
    "form",
)


def build_team_performance(
    standings: DataFrame, competition: str = FEATURED_COMPETITION
) -> DataFrame:
    """Return the competition's standings at its latest ``updated_at``, one row per team.

    Teams with no row at that timestamp are excluded.
    """
    competition_df = standings.filter(col("competition_name") == competition)
    latest_df = filter_to_group_max(
        competition_df,
        ["competition_name"],
        "team_id",
        "updated_at",
        *latest_document_order(),
    )
    loaded_at = current_timestamp().alias("loaded_at")
    return latest_df.select(
        *_PERFORMANCE_COLUMNS, points_per_game(), "updated_at", loaded_at
    )


def build_group_tables(all_groups: DataFrame) -> DataFrame:
    """Return all group standings for each league season, from its latest document that has any."""
    standings_df = identified_standings(all_groups).withColumns(
        {
            "recency": struct("landed_at", "load_id"),
            "seat": struct("response_index", "group_index", "team_id"),
        }
    )
    return filter_to_group_max(
        standings_df, LEAGUE_SEASON_KEY, "seat", "recency", "position"
    ).select(
        *LEAGUE_SEASON_KEY,
        "competition_name",
        "group_name",
        "seat.*",
        "team_name",
        "rank",
        "points",
        "played",
        "wins",
        "draws",
        "losses",
        "goals_for",
        "goals_against",
        "goals_diff",
        points_per_game(),
        "landed_at",
    )


def unplayed_fixtures(
    fixtures: DataFrame,
    key_columns: Sequence[str] = FIXTURE_IDENTITY_COLUMNS,
    statuses: Sequence[str] = UNPLAYED_STATUSES,
) -> DataFrame:
    """Return the distinct keys of fixtures marked as unplayed in any snapshot, however old."""
    return (
        fixtures.filter(col("status_short").isin(*statuses))
        .select(*key_columns)
        .distinct()
    )


def build_match_prediction(
    standings: DataFrame,
    fixtures: DataFrame,
    config: PredictionConfig = DEFAULT_PREDICTION_CONFIG,
    statuses: Sequence[str] = UNPLAYED_STATUSES,
) -> DataFrame:
    """Predict every unplayed fixture from each team's latest standing in any competition."""
    latest_df = get_latest_standing_per_team(standings, *latest_document_order())
    team_stats_df = checkpoint(
        latest_df.select("team_id", standing_stats_struct("form").alias("line"))
    )
    joined_df = join_team_stats(
        unplayed_fixtures(fixtures, statuses=statuses), team_stats_df
    )
    return predict(joined_df, config).selectExpr(
        *FIXTURE_IDENTITY_COLUMNS,
        "coalesce(home.points, 0) as home_points",
        "coalesce(away.points, 0) as away_points",
        *FEATURE_COLUMNS,
        "coalesce(home.form, '') as home_form",
        "coalesce(away.form, '') as away_form",
        *PREDICTION_COLUMNS,
        "current_timestamp() as loaded_at",
    )
