"""Test ratings against a sequential replay and against their defining equations."""

from collections import defaultdict
from statistics import fmean

import pytest

from pitchledger import crosscheck
from pitchledger.plans.archive import read_results
from pitchledger.plans.ratings import elo, jobs
from tests.builders import fixture_archive_row, collect_sorted_rows
from tests.comparison import run_query


@pytest.fixture(params=["sample_dir", "unruly_dir", "lopsided_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lopsided_dir(deliver):
    """Return a data directory where one team beats another 3,000 times and one league has no goals."""
    one_sided_rows = [
        fixture_archive_row(n, 1 + n % 2, 2 - n % 2, (0, 9) if n % 2 else (9, 0))
        for n in range(3000)
    ]
    other_rows = [
        fixture_archive_row(-1, 2, 3, (1, 0)),
        fixture_archive_row(-2, 4, 5, (0, 0), league_id="8"),
    ]
    return deliver(fixture_rows=one_sided_rows + other_rows)


def load_team_games(data_dir):
    return run_query(data_dir, crosscheck.statement("team_games")).to_pylist()


def assert_matches_sequential_replay(ratings_df, data_dir):
    history = defaultdict(lambda: [1500.0])
    home_games = (game for game in load_team_games(data_dir) if game["venue"] == "home")
    for game in sorted(
        home_games, key=lambda game: (game["fixture_date"], game["fixture_id"])
    ):
        home_ratings = history[game["team_id"]]
        away_ratings = history[game["opponent_id"]]
        expected_score = 1 / (
            1 + 10 ** ((away_ratings[-1] - home_ratings[-1] - 60) / 400)
        )
        delta = 20 * ({3: 1, 1: 0.5, 0: 0}[game["points"]] - expected_score)
        home_ratings.append(home_ratings[-1] + delta)
        away_ratings.append(away_ratings[-1] - delta)
    assert {row[0]: row[1:] for row in collect_sorted_rows(ratings_df)} == {
        team: pytest.approx((len(ratings) - 1, ratings[-1], max(ratings)), rel=1e-12)
        for team, ratings in history.items()
    }


def test_elo_matches_sequential_replay(spark, data_dir):
    assert_matches_sequential_replay(jobs.elo_ratings(spark, data_dir), data_dir)


def test_elo_matches_sequential_replay_when_component_exceeds_task_limit(
    spark, deliver
):
    pairs = [(1, 2), (2, 3), (3, 1), (1, 4), (4, 2), (3, 4), (8, 9)]
    kickoffs = ["2024-05-01"] * 4 + ["2024-05-08", "2024-05-09", "2024-05-09"]
    matches = [
        fixture_archive_row(-n, *pairs[n], (n % 3, 1), kickoffs[n])
        for n in range(len(pairs))
    ]
    data_dir = deliver(fixture_rows=matches)
    ratings_df = elo.compute_elo_ratings(
        read_results(spark, data_dir), matches_per_task=2
    )
    assert_matches_sequential_replay(ratings_df, data_dir)


def test_bradley_terry_strengths_satisfy_model_equations(spark, data_dir):
    fitted = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(jobs.bradley_terry_strengths(spark, data_dir))
    }
    games_by_team = defaultdict(list)
    for game in load_team_games(data_dir):
        games_by_team[game["season"], game["team_id"]].append(game)
    assert fitted.keys() == games_by_team.keys()
    for (season, team), (game_count, score, strength) in fitted.items():
        games = games_by_team[season, team]
        opponent_strengths = [fitted[season, game["opponent_id"]][2] for game in games]
        assert (game_count, score) == (
            len(games),
            sum(min(g["points"], 2) / 2 for g in games),
        )
        expected = 4 * strength / (strength + 1) + sum(
            strength / (strength + other) for other in opponent_strengths
        )
        assert score + 2 == pytest.approx(expected, abs=1e-7)


def test_attack_defence_ratings_satisfy_model_equations(spark, data_dir):
    fitted = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(jobs.attack_defence_ratings(spark, data_dir))
    }
    games = load_team_games(data_dir)
    goals = defaultdict(list)
    for game in games:
        goals[game["league_id"], game["season"], game["venue"]].append(
            game["goals_for"]
        )
    mean_goals = {key: fmean(values) for key, values in goals.items()}
    scored, conceded, expected_scored, expected_conceded = (
        defaultdict(float) for _ in range(4)
    )
    for game in games:
        league_season = game["league_id"], game["season"]
        attacker = (*league_season, game["team_id"])
        defender = (*league_season, game["opponent_id"])
        scored[attacker] += game["goals_for"]
        conceded[defender] += game["goals_for"]
        expected_scored[attacker] += (
            mean_goals[*league_season, game["venue"]] * fitted[defender][3]
        )
        expected_conceded[defender] += (
            mean_goals[*league_season, game["venue"]] * fitted[attacker][2]
        )
    assert fitted.keys() == scored.keys()
    for team, row in fitted.items():
        attack = (scored[team] + 3) / (3 + expected_scored[team])
        defence = (conceded[team] + 3) / (3 + expected_conceded[team])
        assert row == pytest.approx(
            (scored[team], conceded[team], attack, defence), rel=1e-8
        )


def test_empty_input_returns_no_ratings(spark, empty_dir):
    for job in (
        jobs.elo_ratings,
        jobs.bradley_terry_strengths,
        jobs.attack_defence_ratings,
    ):
        assert job(spark, empty_dir).collect() == []
