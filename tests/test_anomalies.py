"""Test that anomaly scores flag deliberately corrupted snapshots. All injected faults are synthetic."""

from collections import defaultdict
from random import Random
from statistics import fmean

from pitchledger.crosscheck import statement
from pitchledger.operators.skew import HOT_KEY_ROWS_SETTING
from pitchledger.plans.quality.jobs import (
    screen_incoming_standings,
    snapshot_anomaly_scores,
)
from pitchledger.session import temporary_settings
from tests.builders import fixture_archive_row, archive_row, collect_sorted_rows
from tests.comparison import assert_same_rows, run_query

POLL_KEY = ("league_id", "season", "snapshot_at")

# Each injector takes the rows of one snapshot, sorted by rank.
FAULT_INJECTORS = (
    lambda rows: [rows[0] | {"points": 99}, *rows[1:]],
    lambda rows: [rows[0] | {"goals_for": 250}, *rows[1:]],
    lambda rows: [row | {"played": 0, "goals_for": 0} for row in rows],
    lambda rows: rows[-2:],
    lambda rows: rows[:2],
    lambda rows: [rows[0] | {"goals_against": 250}, *rows[1:]],
)


def test_detects_faults_injected_into_sample_snapshots(spark, sample_dir, deliver):
    snapshots = defaultdict(list)
    for row in (
        run_query(sample_dir, statement("polled_standings")).sort_by("rank").to_pylist()
    ):
        snapshots[tuple(row[name] for name in POLL_KEY)].append(row)
    eligible_keys = [
        key
        for key in snapshots
        if key[2].year == 2024 and (snapshots[key][0]["played"] or 0) > 7
    ]
    corrupted_keys = Random(6).sample(sorted(eligible_keys), 10 * len(FAULT_INJECTORS))
    for i, key in enumerate(corrupted_keys):
        snapshots[key] = FAULT_INJECTORS[i % len(FAULT_INJECTORS)](snapshots[key])
    data_dir = deliver(
        standing_rows=[row for rows in snapshots.values() for row in rows],
        fixture_rows=run_query(sample_dir, statement("newest_fixtures")).to_pylist(),
    )

    def get_suspicious_flags(input_dir):
        scores_df = snapshot_anomaly_scores(spark, input_dir)
        return {
            row[:-1]: row[-1]
            for row in collect_sorted_rows(scores_df, *POLL_KEY, "suspicious")
        }

    flags_by_key = get_suspicious_flags(data_dir)
    for fault_index in range(len(FAULT_INJECTORS)):
        assert (
            fmean(
                map(
                    flags_by_key.get,
                    corrupted_keys[fault_index :: len(FAULT_INJECTORS)],
                )
            )
            >= 0.9
        )
    assert fmean(get_suspicious_flags(sample_dir).values()) <= 0.05


def test_flags_incoming_snapshots_that_required_repair(spark, sample_dir):
    def load_snapshots(table):
        stats_expr = "list_sort(list(DISTINCT [team_id, points, played, goals_for, goals_against]))"
        rows = run_query(
            sample_dir,
            f"SELECT {', '.join(POLL_KEY)}, {stats_expr} FROM {table} GROUP BY ALL",
        )
        return {
            tuple(key): team_stats
            for *key, team_stats in map(dict.values, rows.to_pylist())
        }

    incoming = load_snapshots("incoming_standings")
    accepted = load_snapshots("standing_rows")
    flags_by_unchanged = defaultdict(list)
    for row in collect_sorted_rows(
        screen_incoming_standings(spark, sample_dir), *POLL_KEY, "suspicious"
    ):
        flags_by_unchanged[incoming[row[:-1]] == accepted[row[:-1]]].append(row[-1])
    assert (
        fmean(flags_by_unchanged[False]) >= 0.9
        and fmean(flags_by_unchanged[True]) <= 0.05
    )


def test_anomaly_scores_are_independent_of_hot_key_threshold(spark, unruly_dir):
    baseline = snapshot_anomaly_scores(spark, unruly_dir).toArrow()
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: "14"}):
        assert_same_rows(snapshot_anomaly_scores(spark, unruly_dir), baseline)


def test_corrupted_snapshots_are_flagged_with_expected_reason(spark, deliver):
    # In each league, two teams play to a draw once a month. Only the last snapshot is corrupted.
    faults_by_league = {
        "sound": {},
        "inflated": {"points": 60},
        "ahead": {"played": 30},
    }
    months = [f"2023-{month:02}" for month in range(1, 13)] + ["2024-01"]
    counter_columns = ("played", "points", "draws", "goals_for", "goals_against")
    standings, fixtures = [], []
    for league, fault in faults_by_league.items():
        for games_played, month in enumerate(months, start=1):
            fixtures.append(
                fixture_archive_row(
                    len(fixtures), 1, 2, (1, 1), f"{month}-05", league_id=league
                )
            )
            totals = dict.fromkeys(counter_columns, games_played)
            fields = {
                "league_id": league,
                "wins": 0,
                **totals,
                **(fault if games_played == 13 else {}),
            }
            standings += [
                archive_row(f"{month}-09", team_id=n, rank=n, **fields) for n in (1, 2)
            ]
    scores_df = snapshot_anomaly_scores(
        spark, deliver(standing_rows=standings, fixture_rows=fixtures)
    )
    assert collect_sorted_rows(scores_df, "league_id", "reason", "suspicious") == [
        ("ahead", "unexplained_games", True),
        ("inflated", "unearned_points", True),
        ("sound", None, False),
    ]
