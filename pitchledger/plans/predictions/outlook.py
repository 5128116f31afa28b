"""Apply the prediction formula to upcoming matches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    struct,
    try_subtract,
    try_sum,
    when,
)

from pitchledger.config import (
    LEAGUE_SEASON_KEY,
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    DEFAULT_PREDICTION_CONFIG,
    TEAM_SEASON_KEY,
    PredictionConfig,
)
from pitchledger.functions.numbers import ratio
from pitchledger.operators.joins import union_all
from pitchledger.operators.ranking import rank_within_group
from pitchledger.plans.archive import (
    MATCH_COLUMNS,
    is_pending,
    is_result,
    get_latest_standing_per_team,
    team_games,
)
from pitchledger.plans.predictions.formula import (
    FEATURE_COLUMNS,
    STANDING_STAT_COLUMNS,
    PREDICTION_COLUMNS,
    index_sum,
    predict,
    standing_stats_struct,
    join_team_stats,
)
from pitchledger.plans.warehouse.marts import unplayed_fixtures
from pitchledger.sources.workspace import checkpoint

PAIRING_COLUMNS = ("fixture_id", "fixture_date", "home_team_id", "away_team_id")


def get_latest_team_stats(standing_rows: DataFrame) -> DataFrame:
    """Return each team's latest stats in any competition as ``line``, for ``join_team_stats``."""
    latest = get_latest_standing_per_team(standing_rows, desc("row_id"))
    return checkpoint(latest.select("team_id", standing_stats_struct().alias("line")))


def build_pair_features(
    fixture_rows: DataFrame,
    standing_rows: DataFrame,
    config: PredictionConfig = DEFAULT_PREDICTION_CONFIG,
) -> DataFrame:
    """Build the features and raw home and away biases for every pairing ever listed as unplayed."""
    pairs = join_team_stats(
        unplayed_fixtures(fixture_rows, PAIRING_COLUMNS),
        get_latest_team_stats(standing_rows),
    )
    return predict(pairs, config).selectExpr(
        *PAIRING_COLUMNS,
        *FEATURE_COLUMNS,
        "try_cast(home_bias as decimal(18,6)) as home_bias",
        "try_cast(100 - home_bias as decimal(18,6)) as away_bias",
    )


def predict_within_league(
    pairings: DataFrame,
    current_standings: DataFrame,
    config: PredictionConfig = DEFAULT_PREDICTION_CONFIG,
) -> DataFrame:
    """Predict scheduled or hypothetical pairings, given a league, a season and two team ids.

    Each team is joined to its standing in the same league season. ``known_sides`` counts the teams
    that have one.
    """
    team_stats = checkpoint(
        current_standings.select(
            *TEAM_SEASON_KEY, standing_stats_struct().alias("line")
        )
    )
    known_sides = expr("bigint(int(home is not null) + int(away is not null))")
    pairs = join_team_stats(pairings, team_stats, within=LEAGUE_SEASON_KEY).withColumn(
        "known_sides", known_sides
    )
    return predict(pairs, config)


def predict_pending_fixtures(
    latest_fixtures: DataFrame,
    current_standings: DataFrame,
    config: PredictionConfig = DEFAULT_PREDICTION_CONFIG,
) -> DataFrame:
    """Return one prediction per fixture whose latest status is pending."""
    pending = latest_fixtures.filter(is_pending())
    return predict_within_league(pending, current_standings, config).select(
        "fixture_id",
        *LEAGUE_SEASON_KEY,
        "fixture_date",
        "home_team_id",
        "away_team_id",
        "known_sides",
        *PREDICTION_COLUMNS,
    )


def predict_against_average_opponent(
    current_standings: DataFrame, config: PredictionConfig = DEFAULT_PREDICTION_CONFIG
) -> DataFrame:
    """Compute each team's home and away indices against the pooled stats of the rest of its league.

    This returns two rows per team, whereas listing every pairing would be quadratic in the league
    size. Use ``predict_within_league`` to score an individual pairing.
    """
    league_window = Window.partitionBy(*LEAGUE_SEASON_KEY)

    def sum_over_other_teams(name: str) -> Column:
        has_other_values = count(name).over(league_window) > isnotnull(name).cast("int")
        total = try_subtract(try_sum(name).over(league_window), coalesce(name, lit(0)))
        return when(has_other_values, total).alias(name)

    opponent_stats = struct(*map(sum_over_other_teams, STANDING_STAT_COLUMNS)).alias(
        "rival"
    )
    teams = current_standings.select(
        *TEAM_SEASON_KEY, standing_stats_struct().alias("own"), opponent_stats
    )
    pairs = teams.selectExpr(
        *TEAM_SEASON_KEY,
        "stack(2, 'home', own, rival, 'away', rival, own) as (venue, home, away)",
    )
    return predict(pairs, config).selectExpr(
        *TEAM_SEASON_KEY,
        "venue",
        "if(venue = 'home', home_win_index, away_win_index) as win_index",
        "draw_index",
        "if(venue = 'home', away_win_index, home_win_index) as loss_index",
    )


def project_tables(
    latest_fixtures: DataFrame,
    current_standings: DataFrame,
    config: PredictionConfig = DEFAULT_PREDICTION_CONFIG,
) -> DataFrame:
    """Rank teams by points earned from results plus expected points from pending fixtures."""
    fixtures = checkpoint(
        latest_fixtures.filter(is_result() | is_pending()).select(*MATCH_COLUMNS)
    )
    earned_points = team_games(fixtures.filter(~is_pending())).select(
        *TEAM_SEASON_KEY, "points"
    )

    pending = fixtures.filter(is_pending()).filter("not home_team_id <=> away_team_id")
    win_index = expr("if(venue = 'home', home_win_index, away_win_index)")
    weighted_points = POINTS_FOR_WIN * win_index + POINTS_FOR_DRAW * col("draw_index")
    expected_points = team_games(
        predict_within_league(pending, current_standings, config)
    ).select(*TEAM_SEASON_KEY, ratio(weighted_points, index_sum()).alias("expected"))
    projected_points = F.sum("points") + coalesce(F.sum("expected"), lit(0))
    return (
        union_all([earned_points, expected_points])
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.sum("points").alias("points"),
            count("expected").alias("remaining"),
            projected_points.cast("decimal(18,6)").alias("projected_points"),
        )
        .filter("points is not null")
        .withColumn(
            "projected_rank", rank_within_group(LEAGUE_SEASON_KEY, "projected_points")
        )
    )
