"""Machine learning jobs that read from the source catalog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from pitchledger.config import LEAGUE_SEASON_KEY
from pitchledger.plans.archive import (
    to_matches,
    is_league_match,
    is_pending,
    is_result,
    read_current_standings,
    read_latest_fixtures,
    read_results,
)
from pitchledger.plans.learning import calibration, in_play, matches, seasons, styles
from pitchledger.plans.predictions.jobs import prediction_backtest
from pitchledger.plans.predictions.outlook import PAIRING_COLUMNS
from pitchledger.sources.catalog import FIXTURE_ROWS, STANDING_ROWS

TRAINING_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def _build_train_test_features(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> DataFrame:
    return matches.build_match_features(
        read_results(spark, data_dir),
        STANDING_ROWS.read(spark, data_dir),
        trains=col("fixture_date") < cutoff,
    )


def outcome_probability_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict home, draw and away probabilities for results on or after ``cutoff``.

    The model is trained on earlier results only. The actual ``outcome`` is included for
    out-of-sample evaluation.
    """
    scored = matches.with_outcome_probabilities(
        _build_train_test_features(spark, data_dir, cutoff)
    )
    held_out = scored.filter("not is_training")
    return held_out.select("fixture_id", "outcome", *matches.PROBABILITY_COLUMNS)


def expected_goals_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each side's expected goals for results on or after ``cutoff``.

    The model is trained on earlier results only. The actual goals are included for out-of-sample
    evaluation.
    """
    scored = matches.with_expected_goals(
        _build_train_test_features(spark, data_dir, cutoff)
    )
    return scored.filter("not is_training").selectExpr(
        "fixture_id",
        "fulltime_home_goals as home_goals",
        "fulltime_away_goals as away_goals",
        *matches.GOAL_COLUMNS,
    )


def upcoming_match_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities and expected goals for pending fixtures.

    Both match models are trained on all results, as an ML alternative to the fixed formula. Only
    fixtures with a league, a date and two teams are scored.
    """
    is_scheduled = is_pending() & is_league_match() & isnotnull("fixture_date")
    fixtures = to_matches(
        read_latest_fixtures(spark, data_dir).filter(is_result() | is_scheduled)
    )
    match_features = matches.build_match_features(
        fixtures, STANDING_ROWS.read(spark, data_dir), trains=~is_pending()
    )
    scored = matches.with_expected_goals(
        matches.with_outcome_probabilities(match_features)
    )
    return scored.filter("not is_training").select(
        *LEAGUE_SEASON_KEY,
        *PAIRING_COLUMNS,
        *matches.PROBABILITY_COLUMNS,
        *matches.GOAL_COLUMNS,
    )


def in_play_win_chances(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict in-play outcome probabilities for live snapshots on or after ``cutoff``.

    The features are the score, the time remaining and both teams' standings as of the snapshot.
    The model is trained on earlier snapshots only; ``outcome`` is the final result, if known.
    """
    live_features = in_play.build_in_play_features(
        in_play.extract_live_observations(FIXTURE_ROWS.read(spark, data_dir)),
        STANDING_ROWS.read(spark, data_dir),
    )
    is_before_cutoff = col("snapshot_at") < cutoff
    dataset = live_features.withColumn(
        "is_training", is_before_cutoff & isnotnull("outcome")
    )
    scored = matches.with_outcome_probabilities(dataset, ["situation"]).filter(
        ~is_before_cutoff
    )
    context_columns = "status_short", "home_goals", "away_goals", "outcome"
    return scored.select(
        *in_play.OBSERVATION_KEY, *context_columns, *matches.PROBABILITY_COLUMNS
    )


def final_points_forecast(
    spark: SparkSession, data_dir: str, season: int = 2023, training_years: int = 2
) -> DataFrame:
    """Forecast final points for ``season`` from midseason standings, training on prior seasons.

    The model captures regression to the mean, which simple extrapolation misses. Returns one row
    per team with at least ten games, including the actual final points for comparison.
    """
    training_seasons = [str(year) for year in range(season - training_years, season)]
    examples = seasons.build_midseason_examples(STANDING_ROWS.read(spark, data_dir))
    return seasons.forecast_points(examples, training_seasons, str(season))


def index_to_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the home win probability for each value of the formula's home win index.

    The fit is monotonically non-decreasing and can be used as a lookup table from index to
    calibrated probability.
    """
    return calibration.calibrate_home_win_probabilities(
        prediction_backtest(spark, data_dir)
    )


def team_style_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster team seasons into playing styles by goals scored, goals conceded and draws.

    Returns one row per current standing with at least ten games. Cluster IDs are arbitrary
    labels.
    """
    return styles.cluster_styles(read_current_standings(spark, data_dir), num_clusters)
