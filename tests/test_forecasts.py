"""Tests for pending-match, in-play and season forecasts."""

from collections import Counter
from itertools import permutations, product
from math import prod
from random import Random

import numpy as np
import pytest

from pitchledger.plans.leagues.jobs import title_race
from pitchledger.plans.learning.jobs import in_play_win_chances
from pitchledger.plans.predictions import finish
from pitchledger.plans.predictions.jobs import (
    current_match_predictions,
    season_finish_odds,
)
from pitchledger.plans.ratings.jobs import elo_match_forecasts
from tests.builders import fixture_archive_row, archive_row, collect_sorted_rows
from tests.plans import task_metrics

ODDS_COLUMNS = ("p_first", "p_top_three", "p_last")
PROBABILITY_COLUMNS = ("p_home", "p_draw", "p_away")


def test_elo_forecasts_use_final_ratings_and_defaults(spark, deliver):
    pending = [
        fixture_archive_row(2, 2, 1, status="NS"),
        fixture_archive_row(3, None, 9, status="PST"),
    ]
    non_pending = [
        fixture_archive_row(1, 1, 2, (1, 0), "2024-12-01"),
        fixture_archive_row(4, 1, 2, status="CANC"),
    ]
    forecasts_df = elo_match_forecasts(
        spark, deliver(fixture_rows=pending * 2 + non_pending)
    )
    initial_expected_score = 1 / (1 + 10 ** (-60 / 400))
    rating_gain = 20 * (1 - initial_expected_score)
    updated_expected_score = 1 / (1 + 10 ** ((2 * rating_gain - 60) / 400))
    assert collect_sorted_rows(
        forecasts_df, "fixture_id", *forecasts_df.columns[6:]
    ) == [
        pytest.approx(
            (
                2,
                1,
                1,
                1500 - rating_gain,
                1500 + rating_gain,
                updated_expected_score,
                1 - updated_expected_score,
            )
        ),
        pytest.approx(
            (3, 0, 0, 1500, 1500, initial_expected_score, 1 - initial_expected_score)
        ),
    ]


def compute_exact_odds(points, goals_diff, games):
    odds = {team: np.zeros(3) for team in points}
    tiebreak_orders = list(permutations(points))
    for outcomes in product(range(3), repeat=len(games)):
        probability = prod(
            game[2 + outcome] / sum(game[2:]) for game, outcome in zip(games, outcomes)
        )
        final_points = Counter(points)
        for (home, away, *_), outcome in zip(games, outcomes):
            final_points.update({home: (3, 1, 0)[outcome], away: (0, 1, 3)[outcome]})
        for order in tiebreak_orders:
            for rank, team in enumerate(
                sorted(order, key=lambda t: (-final_points[t], -goals_diff[t]))
            ):
                odds[team] += (
                    np.array([rank == 0, rank < 3, rank == 4])
                    * probability
                    / len(tiebreak_orders)
                )
    return np.array(list(odds.values()))


@pytest.mark.parametrize("games_per_shard", [1, 1000])
def test_finish_odds_approximate_exact_odds(
    spark, deliver, monkeypatch, games_per_shard
):
    monkeypatch.setattr(finish, "_GAMES_PER_SHARD", games_per_shard)
    played = [
        fixture_archive_row(1, 1, 5, (2, 0)),
        fixture_archive_row(2, 2, 5, (1, 0)),
        fixture_archive_row(3, 3, 4, (0, 0)),
    ]
    pairs = [(1, 2), (3, 1), (4, 2), (3, 4)]
    pending = [
        fixture_archive_row(10 + n, *pair, status="NS") for n, pair in enumerate(pairs)
    ]
    leader_standing = archive_row(
        "2024-09-01", team_id=1, points=3, played=1, goals_diff=2
    )
    data_dir = deliver(fixture_rows=played + pending, standing_rows=[leader_standing])
    columns = (
        "home_team_id",
        "away_team_id",
        "home_win_index",
        "draw_index",
        "away_win_index",
    )
    games = collect_sorted_rows(current_match_predictions(spark, data_dir), *columns)
    exact = compute_exact_odds(
        {1: 3, 2: 3, 3: 1, 4: 1, 5: 0}, {1: 2, 2: 1, 3: 0, 4: 0, 5: -3}, games
    )
    simulated = np.array(
        collect_sorted_rows(
            season_finish_odds(spark, data_dir), "team_id", *ODDS_COLUMNS
        )
    )[:, 1:]
    assert (
        np.abs(simulated - exact).max() < 0.02
        and ((simulated == 0) == (exact == 0)).all()
    )
    assert simulated.sum(axis=0) == pytest.approx([1, 3, 1])


def test_finish_odds_match_title_race_rows_and_are_normalized(spark, unruly_dir):
    odds_df = season_finish_odds(spark, unruly_dir, endings=200)
    shared_columns = odds_df.columns[:5]
    assert collect_sorted_rows(odds_df, *shared_columns) == collect_sorted_rows(
        title_race(spark, unruly_dir), *shared_columns
    )
    for _, league_pdf in odds_df.toArrow().to_pandas().groupby(["league_id", "season"]):
        assert list(league_pdf[list(ODDS_COLUMNS)].sum()) == pytest.approx(
            [1, min(3, len(league_pdf)), 1]
        )


def test_simulations_of_small_leagues_are_not_shuffled_or_stored(spark, deliver):
    rows = [
        fixture_archive_row(n, 2 * n, 2 * n + 1, status="NS", league_id=str(n // 2))
        for n in range(80)
    ]
    data_dir = deliver(fixture_rows=rows)
    with task_metrics(spark) as stages:
        assert len(season_finish_odds(spark, data_dir).collect()) == 160
    assert 0 < sum(task.written for tasks in stages for task in tasks) < 1_000_000


@pytest.mark.parametrize("games_per_shard", [2, 1000])
def test_completed_season_odds_are_deterministic_except_for_ties(
    spark, deliver, monkeypatch, games_per_shard
):
    monkeypatch.setattr(finish, "_GAMES_PER_SHARD", games_per_shard)
    untied = [fixture_archive_row(n, n, 9 - n, (5 - n, 0)) for n in range(1, 5)]
    tied = [
        fixture_archive_row(n, n, 29 - n, (max(14 - n, 1), 0), league_id="8")
        for n in range(11, 15)
    ]
    odds_df = season_finish_odds(spark, deliver(fixture_rows=untied + tied))
    simulated = np.array(
        sorted(collect_sorted_rows(odds_df, "team_id", *ODDS_COLUMNS))
    )[:, 1:]
    exact = np.array(
        [[1, 1, 0], [0, 1, 0], [0, 1, 0], *[[0, 0, 0]] * 4, [0, 0, 1]] * 2, float
    )
    exact[10:12, 1] = 0.5
    assert (
        np.abs(simulated - exact).max() < 0.02
        and (simulated == exact)[exact != 0.5].all()
    )


def random_matches(count):
    """Yield one in-play and one final row per match; each side scores with probability 1/65 per minute."""
    rng = Random(0)
    for fixture_id in range(count):
        day = "2023-05-01" if fixture_id % 2 else "2024-05-01"
        goal_minutes = [
            [m for m in range(90) if rng.random() < 1 / 65] for _ in range(2)
        ]
        minute = rng.randrange(90)
        elapsed_minutes = minute + 15 * (minute >= 45)
        polled_at = f"{day} {12 + elapsed_minutes // 60}:{elapsed_minutes % 60:02}"
        live_score = tuple(sum(m < minute for m in side) for side in goal_minutes)
        yield fixture_archive_row(
            fixture_id,
            1,
            2,
            live_score,
            f"{day} 12:00",
            polled_at,
            f"{1 + minute // 45}H",
        )
        yield fixture_archive_row(
            fixture_id,
            1,
            2,
            tuple(map(len, goal_minutes)),
            f"{day} 12:00",
            f"{day} 18:00",
        )


def test_in_play_probabilities_beat_leader_baseline_without_label_leakage(
    spark, deliver
):
    rows = list(random_matches(4000))
    predictions_df = in_play_win_chances(spark, deliver(fixture_rows=rows))
    pdf = predictions_df.toArrow().to_pandas()
    probabilities = pdf[list(PROBABILITY_COLUMNS)].to_numpy()
    assert (
        len(pdf) == 2000
        and (probabilities > 0).all()
        and np.allclose(probabilities.sum(axis=1), 1)
    )
    leader = np.sign(pdf.home_goals - pdf.away_goals)
    outcome_rates = pdf.groupby(leader).outcome.value_counts(normalize=True)
    outcome_mask = pdf.outcome.to_numpy()[:, None] == np.array(["HOME", "DRAW", "AWAY"])
    baseline_log_loss = -np.log(outcome_rates[list(zip(leader, pdf.outcome))]).mean()
    assert -np.log(probabilities[outcome_mask]).mean() < 0.98 * baseline_log_loss

    abandoned = [
        fixture_archive_row(n, 1, 2, polled="2024-06-01", status="ABD")
        for n in range(0, 4000, 2)
    ]
    expected = np.array(
        collect_sorted_rows(predictions_df, "fixture_id", *PROBABILITY_COLUMNS)
    )
    unlabeled_df = in_play_win_chances(spark, deliver(fixture_rows=abandoned))
    assert collect_sorted_rows(unlabeled_df.select("outcome").distinct()) == [(None,)]
    assert np.allclose(
        collect_sorted_rows(unlabeled_df, "fixture_id", *PROBABILITY_COLUMNS),
        expected,
        atol=1e-4,
    )


@pytest.mark.parametrize(
    "job", [elo_match_forecasts, season_finish_odds, in_play_win_chances]
)
def test_forecasts_handle_empty_and_dirty_input(spark, empty_dir, unruly_dir, job):
    assert job(spark, empty_dir).count() == 0
    assert job(spark, unruly_dir).count() > 0
