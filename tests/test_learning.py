"""The models must beat simple baselines on held-out data, without data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pitchledger.crosscheck import statement
from pitchledger.plans.archive import read_results
from pitchledger.plans.learning import jobs, matches
from pitchledger.sources.catalog import STANDING_ROWS
from tests.builders import (
    parse_utc,
    fixture_archive_row,
    archive_row,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_query

PROBABILITY_COLUMNS = ["p_home", "p_draw", "p_away"]
FEATURE_COLUMNS = ["scored_per_game", "conceded_per_game", "draw_share"]


def split_results_by_time(data_dir):
    results = (
        run_query(data_dir, statement("match_results"))
        .to_pandas()
        .set_index("fixture_id")
    )
    is_training = results.fixture_date < jobs.TRAINING_CUTOFF
    return results[is_training], results[~is_training].sort_index()


def to_pandas_by_fixture_id(df):
    return df.toArrow().to_pandas().set_index("fixture_id").sort_index()


def assert_beats_base_rates(predicted, training, held_out):
    probabilities = predicted[PROBABILITY_COLUMNS].to_numpy()
    assert (probabilities > 0).all() and np.allclose(
        probabilities.sum(axis=1), 1, atol=1e-9
    )
    outcome_mask = held_out.outcome.to_numpy()[:, None] == np.array(matches.OUTCOMES)
    base_rates = held_out.outcome.map(training.outcome.value_counts(normalize=True))
    assert (
        -np.log(probabilities[outcome_mask]).mean() < 0.99 * -np.log(base_rates).mean()
    )


def test_outcome_probabilities_beat_base_rates(spark, sample_dir):
    training, held_out = split_results_by_time(sample_dir)
    predicted = to_pandas_by_fixture_id(
        jobs.outcome_probability_model(spark, sample_dir)
    )
    assert predicted.outcome.equals(held_out.outcome)
    assert_beats_base_rates(predicted, training, held_out)


def test_expected_goals_beat_mean_baseline(spark, sample_dir):
    training, held_out = split_results_by_time(sample_dir)
    predicted = to_pandas_by_fixture_id(jobs.expected_goals_model(spark, sample_dir))
    goal_columns = ["fulltime_home_goals", "fulltime_away_goals"]
    goals = held_out[goal_columns].to_numpy()
    assert np.array_equal(predicted[["home_goals", "away_goals"]], goals)
    expected_goals = predicted[["expected_home", "expected_away"]].to_numpy()
    assert (expected_goals > 0).all()
    means = training[goal_columns].mean().to_numpy()
    assert np.mean((goals - expected_goals) ** 2) < 0.98 * np.mean((goals - means) ** 2)


def test_pending_fixture_forecasts_beat_base_rates(spark, sample_dir, deliver):
    # Mask the held-out results by marking their fixtures as not started.
    training, held_out = split_results_by_time(sample_dir)
    fixtures = run_query(sample_dir, statement("newest_fixtures")).to_pylist()
    masked_fields = {
        "status_short": "NS",
        "fulltime_home_goals": None,
        "fulltime_away_goals": None,
    }
    data_dir = deliver(
        fixture_rows=[
            f | masked_fields if f["fixture_id"] in held_out.index else f
            for f in fixtures
        ],
        standing_rows=run_query(
            sample_dir, statement("identified_standings")
        ).to_pylist(),
    )
    forecasts = to_pandas_by_fixture_id(jobs.upcoming_match_forecasts(spark, data_dir))
    assert forecasts.index.is_unique and not forecasts.index.isin(training.index).any()
    assert_beats_base_rates(forecasts.loc[held_out.index], training, held_out)


def test_features_do_not_leak_future_snapshots_or_held_out_scores(spark, unruly_dir):
    results_df = read_results(spark, unruly_dir)
    standings_df = STANDING_ROWS.read(spark, unruly_dir)
    is_training = col("fixture_date") < jobs.TRAINING_CUTOFF
    as_of = parse_utc("2024-10-01 00:30")

    def collect_features(results_df, standings_df):
        features_df = matches.build_match_features(
            results_df, standings_df, is_training
        )
        as_of_df = features_df.where(col("fixture_date") <= as_of)
        return collect_sorted_rows(
            as_of_df, "is_training", "fixture_id", "home", "away"
        )

    def perturb_column(df, column, condition):
        return df.withColumn(column, when(condition, 40).otherwise(col(column)))

    baseline = collect_features(results_df, standings_df)
    assert {row[0] for row in baseline} == {False, True}
    assert baseline == collect_features(
        perturb_column(results_df, "fulltime_home_goals", ~is_training),
        perturb_column(standings_df, "points", col("snapshot_at") >= as_of),
    )


def test_points_forecast_beats_linear_extrapolation(spark, sample_dir):
    forecast = jobs.final_points_forecast(spark, sample_dir).toArrow()
    examples = run_query(sample_dir, statement("midway_and_final_standings"))
    assert_same_rows(forecast.drop_columns("forecast_points"), examples)
    pdf = forecast.to_pandas()
    max_points = pdf.midway_points + 3 * (pdf.final_played - pdf.midway_played)
    assert pdf.forecast_points.between(pdf.midway_points, max_points).all()
    extrapolated_points = pdf.midway_points * pdf.final_played / pdf.midway_played
    error = np.linalg.norm(pdf.forecast_points - pdf.final_points)
    assert error < 0.95 * np.linalg.norm(extrapolated_points - pdf.final_points)


def test_style_clusters_have_low_within_cluster_variance(spark, sample_dir):
    clustered = jobs.team_style_clusters(spark, sample_dir).toArrow()
    assert_same_rows(
        clustered.drop_columns("cluster"),
        run_query(sample_dir, statement("team_traits")),
    )
    pdf = clustered.to_pandas()
    scaled_features = (pdf[FEATURE_COLUMNS] - pdf[FEATURE_COLUMNS].mean()) / pdf[
        FEATURE_COLUMNS
    ].std(ddof=0)
    centroids = scaled_features.groupby(pdf.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == pdf.cluster) >= 0.95
    assert (
        squared_distances[pdf.index, pdf.cluster].sum()
        <= 0.48 * (scaled_features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("earlier_scores", [[], [(1, 0)]])
def test_match_models_handle_little_or_no_training_data(spark, deliver, earlier_scores):
    training_rows = [
        fixture_archive_row(1, 1, 2, score, kickoff="2023-05-01")
        for score in earlier_scores
    ]
    data_dir = deliver(
        fixture_rows=[*training_rows, fixture_archive_row(2, 8, 9, (0, 3))]
    )
    [probabilities] = collect_sorted_rows(
        jobs.outcome_probability_model(spark, data_dir), *PROBABILITY_COLUMNS
    )
    assert all(0 < p < 1 for p in probabilities) and sum(
        probabilities
    ) == pytest.approx(1)
    [expected_goals] = collect_sorted_rows(
        jobs.expected_goals_model(spark, data_dir), "expected_home", "expected_away"
    )
    assert all(0 < goals <= 10 for goals in expected_goals)


def test_season_models_handle_small_zero_variance_input(spark, deliver, empty_dir):
    common_fields = {"season": "2023", "goals_for": 9, "goals_against": 9, "draws": 2}
    standings = [
        archive_row(
            day, team_id=team, played=played, points=2 * played, **common_fields
        )
        for team in (1, 2)
        for day, played in (("2023-06-01", 5), ("2023-09-01", 10))
    ]
    data_dir = deliver(standing_rows=standings)
    assert (
        collect_sorted_rows(
            jobs.final_points_forecast(spark, data_dir), "forecast_points"
        )
        == [(20.0,)] * 2
    )
    assert (
        collect_sorted_rows(jobs.team_style_clusters(spark, data_dir), "cluster")
        == [(0,)] * 2
    )
    assert jobs.team_style_clusters(spark, empty_dir).collect() == []


def test_expected_goals_model_does_not_clip_high_scores(spark, deliver):
    days = ["2023-05-01"] * 20 + ["2024-05-01"]
    rows = [
        fixture_archive_row(n, 2 * n, 2 * n + 1, (14 + n % 2 * 2, 1), day)
        for n, day in enumerate(days)
    ]
    predicted = jobs.expected_goals_model(spark, deliver(fixture_rows=rows)).first()
    assert predicted.expected_home == pytest.approx(15, rel=0.02)
