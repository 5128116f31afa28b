"""Prediction jobs that read from the source catalog."""

from pyspark.sql import DataFrame, SparkSession

from pitchledger.plans.archive import (
    read_current_standings,
    read_latest_fixtures,
    read_results,
)
from pitchledger.plans.predictions import backtest, finish, outlook
from pitchledger.sources.catalog import FIXTURE_ROWS, STANDING_ROWS
from pitchledger.sources.workspace import checkpoint


def _read_backtest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.join_pre_match_standings(
        checkpoint(read_results(spark, data_dir)), STANDING_ROWS.read(spark, data_dir)
    )


def fixture_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature ratios and raw biases for every fixture ever listed as unplayed.

    The mart exposes only the clamped integer indices. This job returns the intermediate values
    for the whole archive, for explaining or tuning a prediction.
    """
    return outlook.build_pair_features(
        FIXTURE_ROWS.read(spark, data_dir), STANDING_ROWS.read(spark, data_dir)
    )


def current_match_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pending fixture from the standings of its own league.

    Unlike the mart, this uses only the latest row per fixture, excludes cancelled matches, and
    never uses cup stats for a league match. ``known_sides`` counts the teams that had a standing.
    """
    return outlook.predict_pending_fixtures(
        read_latest_fixtures(spark, data_dir), read_current_standings(spark, data_dir)
    )


def team_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each team's home and away outcomes against an average opponent in its league.

    Returns two rows per current standing. The opponent has the pooled stats of the league's other
    teams.
    """
    return outlook.predict_against_average_opponent(
        read_current_standings(spark, data_dir)
    )


def projected_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each league table over its pending fixtures.

    Each pending fixture adds its expected points, treating the prediction indices as
    probabilities. Fixtures that have not appeared in any snapshot are not included.
    """
    return outlook.project_tables(
        read_latest_fixtures(spark, data_dir), read_current_standings(spark, data_dir)
    )


def season_finish_odds(
    spark: SparkSession, data_dir: str, endings: int = 10_000
) -> DataFrame:
    """Estimate each team's probability of finishing first, in the top three or last.

    Runs ``endings`` Monte Carlo simulations, sampling each pending fixture's outcome in proportion
    to its indices. Teams are ranked by final points, then current goal difference, then a random
    tiebreaker. With the default ``endings`` the standard error is at most 0.005. The output is
    deterministic for a given input.
    """
    return finish.simulate_finish_probabilities(
        read_latest_fixtures(spark, data_dir),
        read_current_standings(spark, data_dir),
        endings,
    )


def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the formula on every finished match, using only pre-match standings snapshots.

    Each row identifies the two standings used, and ``hit`` flags a correct prediction.
    """
    return backtest.run_backtest(_read_backtest_pairs(spark, data_dir))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the formula per league season against a baseline that always predicts a home win.

    ``brier`` is the Brier score, the mean squared error of the indices treated as probabilities:
    0 is perfect, and a uniform forecast scores 0.67.
    """
    return backtest.compute_accuracy(prediction_backtest(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the indices, treated as percentages, with the observed outcome frequencies.

    Forecasts are grouped by outcome into bins of width five. In a well-calibrated bin,
    ``observed_pct`` is close to ``mean_index``. Only matches with both standings are included.
    """
    return backtest.compute_calibration(prediction_backtest(spark, data_dir))


def prediction_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backtest grid search over the formula's three weights.

    Returns one row per combination. ``place`` 1 has the lowest squared error over all matches.
    """
    return backtest.grid_search_weights(_read_backtest_pairs(spark, data_dir))
