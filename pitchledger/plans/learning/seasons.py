"""Final points forecasts from midseason standings."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, asinh, col, first

from pitchledger.config import POINTS_FOR_WIN, TEAM_SEASON_KEY
from pitchledger.functions.numbers import clamp
from pitchledger.operators.selection import first_per_key
from pitchledger.plans.archive import (
    latest_snapshot_order,
    get_standings_by_games_played,
)
from pitchledger.plans.learning.matches import PRIOR_RATES, PRIOR_GAMES, L2_REG_PARAM
from pitchledger.sources.workspace import checkpoint

_MIN_SEASON_GAMES = 10


def build_midseason_examples(standing_rows: DataFrame) -> DataFrame:
    """Pair each team season's final standing with its latest one with at most half as many games."""
    latest_first = Window.partitionBy(*TEAM_SEASON_KEY).orderBy(
        *latest_snapshot_order()
    )
    final_columns = {
        f"final_{name}": first(name).over(latest_first) for name in ("played", "points")
    }
    first_half = (
        get_standings_by_games_played(standing_rows)
        .withColumns(final_columns)
        .filter(f"final_played >= {_MIN_SEASON_GAMES} and played <= final_played div 2")
    )
    return first_per_key(
        first_half, TEAM_SEASON_KEY, *latest_snapshot_order()
    ).selectExpr(
        *TEAM_SEASON_KEY,
        "played as midway_played",
        "points as midway_points",
        "coalesce(goals_diff, try_subtract(goals_for, goals_against), 0) as midway_goals_diff",
        "final_played",
        "final_points",
    )


def forecast_points(
    examples: DataFrame, training_seasons: Sequence[str], season: str
) -> DataFrame:
    """Forecast final points for ``season`` with a linear regression fitted on ``training_seasons``.

    The label is points per game (PPG) over the rest of the season. With no training examples,
    each team's midseason PPG is extrapolated instead.
    """
    played = col("midway_played")
    points = col("midway_points")
    games_left = col("final_played") - played
    centred_totals = (points - PRIOR_RATES["points"] * played, col("midway_goals_diff"))
    features = (asinh(total / (played + PRIOR_GAMES)) for total in centred_totals)
    dataset = checkpoint(examples).withColumn(
        "features", array_to_vector(array(*features))
    )
    remaining_ppg = (col("final_points") - points) / games_left
    training = dataset.filter(col("season").isin(*training_seasons)).withColumn(
        "label", remaining_ppg
    )
    to_score = dataset.filter(col("season") == season)
    if training.isEmpty():
        scored = to_score.withColumn("prediction", points / played)
    else:
        scored = (
            LinearRegression(solver="normal", regParam=L2_REG_PARAM)
            .fit(training)
            .transform(to_score)
        )
    forecast = points + games_left * clamp(col("prediction"), 0, POINTS_FOR_WIN)
    return scored.select(
        "league_id",
        "team_id",
        "midway_played",
        "midway_points",
        "final_played",
        "final_points",
        forecast.alias("forecast_points"),
    )
