"""Small, hand-verifiable test cases that document the business rules."""

from datetime import date
from decimal import Decimal

from pitchledger.plans.history import jobs as history
from pitchledger.plans.ingestion import jobs as ingestion
from pitchledger.plans.leagues import jobs as leagues
from pitchledger.plans.predictions import jobs as predictions
from pitchledger.plans.quality import jobs as quality
from pitchledger.plans.warehouse import jobs as warehouse
from tests.builders import (
    parse_utc,
    api_envelope,
    fixture_archive_row,
    archive_row,
    raw_row,
    response_row,
    collect_sorted_rows,
    standings_document,
    standings_entry,
)

MAY = "2024-05-01"
JUNE = "2024-06-01"
JULY = "2024-07-01"

# Two points and +1 goal difference per game, with a 100% home and 0% away win rate.
STRONG_TEAM_STATS = {
    "played": 3,
    "points": 6,
    "goals_diff": 3,
    "home_wins": 2,
    "away_losses": 1,
}
STRONG_TEAM_STATS |= dict.fromkeys(
    ["home_draws", "home_losses", "away_wins", "away_draws"], 0
)
# One point per game, all from draws.
ALL_DRAWS_TEAM_STATS = dict.fromkeys(STRONG_TEAM_STATS, 0) | {
    "played": 2,
    "points": 2,
    "home_draws": 1,
    "away_draws": 1,
}


def test_match_results_use_latest_row_per_fixture(spark, deliver):
    rows = [
        fixture_archive_row(1, 1, 2, (1, 0), polled="2024-05-02"),
        fixture_archive_row(
            1, 1, 2, (1, 1), polled="2024-05-03", status="PEN", home_goals=2
        ),
        fixture_archive_row(2, 1, 2, (1, 0), polled="2024-05-02"),
        fixture_archive_row(2, 1, 2, (1, 0), polled="2024-05-03", status="ABD"),
        fixture_archive_row(3, 1, 1, (1, 0)),
    ]
    results_df = leagues.match_results(spark, deliver(fixture_rows=rows))
    assert collect_sorted_rows(results_df, "fixture_id", "outcome", "home_points") == [
        (1, "DRAW", 1)
    ]


def test_head_to_head_tiebreaker_takes_precedence_over_goal_difference(spark, deliver):
    data_dir = deliver(
        fixture_rows=[
            fixture_archive_row(1, 1, 2, (1, 0)),
            fixture_archive_row(2, 2, 3, (9, 0)),
        ]
    )
    goal_diff_ranks_df = leagues.table_from_results(spark, data_dir)
    assert collect_sorted_rows(goal_diff_ranks_df, "rank", "team_id") == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    head_to_head_ranks_df = leagues.table_head_to_head_ranks(spark, data_dir)
    assert collect_sorted_rows(head_to_head_ranks_df, "rank", "team_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_title_race_stays_open_while_rival_can_tie_on_points(spark, deliver):
    data_dir = deliver(
        fixture_rows=[
            fixture_archive_row(1, 1, 2, (1, 0)),
            fixture_archive_row(2, 2, 1, status="NS"),
        ]
    )
    assert collect_sorted_rows(leagues.title_race(spark, data_dir), "state") == [
        ("open",),
        ("open",),
    ]
    deliver(fixture_rows=[fixture_archive_row(3, 1, 3, (0, 0))])
    states = collect_sorted_rows(
        leagues.title_race(spark, data_dir), "team_id", "state"
    )
    assert states == [(1, "sure"), (2, "out"), (3, "out")]


def test_form_and_streaks_are_ordered_by_kickoff(spark, deliver):
    scores = {"W": (1, 0), "D": (0, 0), "L": (0, 1)}
    daily_outcomes = enumerate("WWDWLLD", start=1)
    rows = [
        fixture_archive_row(-day, 1, 2, scores[outcome], f"2024-05-0{day}")
        for day, outcome in daily_outcomes
    ]
    data_dir = deliver(fixture_rows=rows)
    assert collect_sorted_rows(leagues.team_streaks(spark, data_dir))[0] == (
        1,
        7,
        2,
        4,
        2,
        "D",
        1,
    )
    form_before_last_match = collect_sorted_rows(leagues.rolling_form(spark, data_dir))[
        0
    ]
    assert form_before_last_match == (-7, 1, "home", 5, "LLWDW", 7, 2, 2, 1)


def test_reverting_to_earlier_values_creates_new_version(spark, deliver):
    daily_points = enumerate([3, 3, None, 3], start=1)
    snapshots = [
        archive_row(f"2024-05-0{day}", team_id=1, points=points)
        for day, points in daily_points
    ]
    versions_df = history.standings_change_history(
        spark, deliver(standing_rows=snapshots)
    )
    assert collect_sorted_rows(versions_df, "valid_from", "valid_to", "points") == [
        (parse_utc("2024-05-01"), parse_utc("2024-05-03"), 3),
        (parse_utc("2024-05-03"), parse_utc("2024-05-04"), None),
        (parse_utc("2024-05-04"), None, 3),
    ]


def test_backtest_excludes_snapshot_taken_at_kickoff(spark, deliver):
    pre_kickoff_row = archive_row("2024-05-01 14:59:59.999999", team_id=1)
    kickoff_rows = [archive_row("2024-05-01 15:00", team_id=team) for team in (1, 2)]
    data_dir = deliver(
        standing_rows=[pre_kickoff_row, *kickoff_rows],
        fixture_rows=[fixture_archive_row(1, 1, 2, (2, 0), kickoff="2024-05-01 15:00")],
    )
    backtest_df = predictions.prediction_backtest(spark, data_dir)
    assert collect_sorted_rows(backtest_df, "home_row_id", "away_row_id") == [
        (pre_kickoff_row["row_id"], None)
    ]


def test_overflowing_values_fail_consistency_checks_without_raising(spark, deliver):
    row = archive_row(
        "2024-05-01", played=1, points=1, wins=2**63 - 1, draws=2**63 - 1, losses=3
    )
    checks_df = quality.standings_consistency_checks(
        spark, deliver(standing_rows=[row, row])
    )
    assert collect_sorted_rows(checks_df.filter("checked > 0"), "rule", "failed") == [
        ("played", 1),
        ("points", 1),
    ]


def test_unanswered_requests_are_retryable_unless_rejected(spark, deliver):
    league_entries = [{"league": {"id": 10 + n, "name": f"League {n}"}} for n in (1, 2)]
    leagues_doc = api_envelope(league_entries) | {
        "parameters": {"country": "Norrland", "season": "2024"}
    }
    target = {"country": "Norrland", "season": 2024}
    data_dir = deliver(
        raw_leagues=[raw_row(leagues_doc)],
        ingest_targets=[
            target | {"target_id": n, "league_name": f"League {n}"} for n in (1, 2, 3)
        ],
        api_responses=[
            response_row(1, None, MAY, http_status=500),
            response_row(2, api_envelope([]), JUNE),
            response_row(3, None, MAY, target_id=2, http_status=403),
            response_row(4, None, JUNE, target_id=2, http_status=429),
            response_row(
                5, api_envelope([], errors=["plan"]), target_id=2, endpoint="fixtures"
            ),
        ],
    )
    assert collect_sorted_rows(ingestion.unanswered_requests(spark, data_dir)) == [
        (1, "fixtures", 11, 2024, 0, None, None, True),
        (2, "fixtures", 12, 2024, 1, "api_error", 200, False),
        (2, "standings", 12, 2024, 2, "http_error", 429, True),
    ]


def test_ingest_gap_includes_day_with_only_api_errors(spark, deliver):
    errors_by_day = {1: [], 3: ["limit"], 5: [], 6: []}
    raw_rows = [
        raw_row(api_envelope([], errors=errors), f"2024-09-0{day}")
        for day, errors in errors_by_day.items()
    ]
    assert collect_sorted_rows(
        ingestion.ingest_gaps(spark, deliver(raw_fixtures=raw_rows))
    ) == [("fixtures", "7", "2024", date(2024, 9, 2), date(2024, 9, 4), 3)]


def test_group_tables_use_latest_non_empty_document(spark, deliver):
    older_doc = standings_document(
        [standings_entry(1, 1, group="A"), standings_entry(9, group="A")]
    )
    newer_doc = standings_document(
        [standings_entry(1, 4, group="A")], [standings_entry(2, 3, group="B")]
    )
    raw_rows = [
        raw_row(newer_doc, JUNE),
        raw_row(older_doc, MAY),
        raw_row(standings_document(), JULY),
    ]
    mart_df = warehouse.mart_group_tables(spark, deliver(raw_standings=raw_rows))
    assert collect_sorted_rows(mart_df, "group_name", "team_id", "points") == [
        ("A", 1, 4),
        ("B", 2, 3),
    ]


def test_latest_standing_sorts_null_timestamps_first_and_breaks_ties_by_points(
    spark, deliver
):
    standings = [
        (1, None, 0),
        (1, parse_utc(JULY), 9),
        (2, parse_utc(JUNE), 5),
        (2, parse_utc(JUNE), 4),
        (2, parse_utc(MAY), 8),
    ]
    rows = [
        archive_row(JULY, team_id=team, updated_at=day, points=points)
        for team, day, points in standings
    ]
    latest_df = leagues.latest_standing_per_team(spark, deliver(standing_rows=rows))
    assert collect_sorted_rows(latest_df, "team_id", "points") == [(1, 0), (2, 5)]


def test_features_outlook_and_projection_for_strong_vs_all_draws_team(spark, deliver):
    data_dir = deliver(
        standing_rows=[
            archive_row(MAY, team_id=1, **STRONG_TEAM_STATS),
            archive_row(MAY, team_id=2, **ALL_DRAWS_TEAM_STATS),
        ],
        fixture_rows=[
            fixture_archive_row(1, 2, 1, (1, 0)),
            fixture_archive_row(2, 1, 2, status="NS"),
        ],
    )
    # The bias is 50 + 10 * (2 - 1) + 6 * (1 - 0) + 8 * (1 - 0).
    [features] = collect_sorted_rows(predictions.fixture_pair_features(spark, data_dir))
    assert features[4:] == (2, 1, 1, 0, 1, 0, 74, 26)
    # Draw % is 30 - 0.15 * 48; home win % is 74% of the remainder. With home and away swapped, the bias is 34.
    assert [
        row[2:]
        for row in collect_sorted_rows(predictions.team_outlook(spark, data_dir))
    ] == [
        (1, "away", 49, 25, 26),
        (1, "home", 57, 23, 20),
        (2, "away", 20, 23, 57),
        (2, "home", 26, 25, 49),
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(predictions.projected_tables(spark, data_dir))
    ] == [
        (1, 0, 1, Decimal("1.94"), 2),
        (2, 3, 1, Decimal("3.83"), 1),
    ]


def test_duplicate_prediction_fixtures_report_causes(spark, deliver):
    rows = [fixture_archive_row(n, 1, 2, status="NS") for n in (1, 2, 3, 3)]
    rows += [
        fixture_archive_row(1, 1, 2, kickoff=JUNE, status="PST"),
        fixture_archive_row(3, 1, 9, kickoff=JUNE),
    ]
    rows += [fixture_archive_row(2, 1, None, status="NS", home_team_name="Renamed")]
    duplicates_df = quality.duplicate_prediction_fixtures(
        spark, deliver(fixture_rows=rows)
    )
    assert collect_sorted_rows(duplicates_df) == [
        (1, 2, True, False, False),
        (2, 2, False, True, True),
    ]


def test_league_is_stale_when_at_least_24_hours_behind(spark, deliver):
    polled_at_by_league = {
        "1": "2024-05-01",
        "2": "2024-05-01 00:00:01",
        None: "2024-05-02",
    }
    rows = [
        archive_row(polled_at, league_id=league)
        for league, polled_at in polled_at_by_league.items()
    ]
    freshness_df = quality.league_freshness(spark, deliver(standing_rows=rows))
    assert collect_sorted_rows(freshness_df, "hours_behind", "stale") == [
        (23, False),
        (24, True),
    ]


def test_missing_team_flags_snapshot_as_unbalanced_and_team_as_stale(spark, deliver):
    winner = {"team_id": 1, "wins": 1}
    loser = {"team_id": 2, "losses": 1}
    snapshots = [(MAY, winner), (MAY, loser), (JUNE, winner)]
    data_dir = deliver(
        standing_rows=[
            archive_row(day, updated_at=parse_utc(day), **stats)
            for day, stats in snapshots
        ]
    )
    assert collect_sorted_rows(quality.unbalanced_snapshots(spark, data_dir)) == [
        ("7", "2024", parse_utc(JUNE), 1, 2, 1, 0)
    ]
    assert collect_sorted_rows(quality.teams_behind_latest_update(spark, data_dir)) == [
        ("7", "2024", 2, parse_utc(JUNE), parse_utc(MAY))
    ]


def test_standings_are_reconciled_with_results_before_snapshot(spark, deliver):
    standings = [(1, 1, 3), (2, 1, 1), (3, 1, 0), (4, None, 0)]
    data_dir = deliver(
        standing_rows=[
            archive_row(JUNE, team_id=team, played=played, points=points)
            for team, played, points in standings
        ],
        fixture_rows=[
            fixture_archive_row(1, 1, 2, (1, 0)),
            fixture_archive_row(2, 5, 3, (1, 0), kickoff=JUNE),
        ],
    )
    verdicts = collect_sorted_rows(
        quality.standings_vs_results(spark, data_dir), "team_id", "verdict"
    )
    assert verdicts == [
        (1, "agrees"),
        (2, "points_differ"),
        (3, "games_differ"),
        (4, "unknown"),
    ]
    assert [
        row[:3]
        for row in collect_sorted_rows(quality.teams_without_standings(spark, data_dir))
    ] == [(5, 1, 0)]


def test_detects_fixture_changes_score_corrections_and_stale_fixtures(spark, deliver):
    rows = [fixture_archive_row(n, 1, 2, polled=MAY, status="NS") for n in (1, 2)]
    rows += [
        fixture_archive_row(1, 1, 2, (1, 0), polled=JUNE),
        fixture_archive_row(1, 1, 2, (1, 1), polled=JULY),
    ]
    data_dir = deliver(fixture_rows=rows)
    changes_df = history.fixture_change_feed(spark, data_dir)
    assert collect_sorted_rows(
        changes_df, "changed_at", "old_status", "old_away_goals", "new_away_goals"
    ) == [
        (parse_utc(JUNE), "NS", None, 0),
        (parse_utc(JULY), "FT", 0, 1),
    ]
    corrections_df = quality.score_corrections(spark, data_dir)
    assert collect_sorted_rows(corrections_df) == [
        (1, 2, 1, 0, 1, 1, parse_utc(JULY), True)
    ]
    stale_df = quality.stale_unplayed_fixtures(spark, data_dir)
    assert collect_sorted_rows(stale_df, "fixture_id", "reason") == [
        (1, "finished"),
        (2, "overdue"),
    ]


def test_team_id_is_recovered_only_for_unambiguous_name_match(spark, deliver):
    teams = [
        (1, "Åby"),
        (2, "Twin"),
        (3, "Twin"),
        (None, " a\u030aBY "),
        (None, "twin"),
    ]
    rows = [
        archive_row(MAY, team_id=team, team_name=name)
        for team, name in [*teams, (None, "Aby")]
    ]
    recovered_df = quality.recover_missing_team_ids(spark, deliver(standing_rows=rows))
    assert [row[1:] for row in collect_sorted_rows(recovered_df)] == [
        (1, 1),
        (2, None),
        (0, None),
    ]


def test_history_tracks_rank_and_team_name_changes(spark, deliver):
    snapshots = [(MAY, 5, "Old"), (JUNE, 1, "Old"), (JULY, 2, "New")]
    rows = [
        archive_row(day, team_id=1, played=1, rank=rank, team_name=name)
        for day, rank, name in snapshots
    ]
    data_dir = deliver(standing_rows=rows)
    [trend] = collect_sorted_rows(history.rank_trends(spark, data_dir))
    assert trend[3:] == (5, 2, 1, 5, 2, 4, 30 * 24 * 3600)
    assert collect_sorted_rows(history.team_name_history(spark, data_dir)) == [
        (1, "New", parse_utc(JULY), parse_utc(JULY), True),
        (1, "Old", parse_utc(MAY), parse_utc(JUNE), False),
    ]


def test_form_is_parsed_leniently_and_goals_are_summed_across_competitions(
    spark, deliver
):
    standings = [
        (1, "7", 9, "LL-w"),
        (2, "7", 5, "wwD"),
        (3, "7", 5, None),
        (4, "7", 4, ""),
    ]
    rows = [
        archive_row(
            MAY,
            team_id=team,
            rank=team,
            league_id=league,
            country="N",
            goals_for=goals,
            form=form,
        )
        for team, league, goals, form in [*standings, (4, "8", 1, ""), (5, "8", 4, "")]
    ]
    data_dir = deliver(standing_rows=rows)
    form_rows = [
        row[2:] for row in collect_sorted_rows(leagues.form_table(spark, data_dir))
    ]
    assert form_rows[:3] == [
        (1, 3, 3, 2, 2, -1),
        (2, 3, 7, 2, 1, 1),
        (3, 0, 0, 0, 3, 0),
    ]
    top_teams = [
        row[2:]
        for row in collect_sorted_rows(leagues.top_scoring_teams(spark, data_dir))
    ]
    assert top_teams == [(1, 9, 1, 1), (2, 5, 1, 2), (3, 5, 1, 2), (4, 5, 2, 2)]


def test_head_to_head_and_scoreline_distribution(spark, deliver):
    rows = [
        fixture_archive_row(1, 1, 2, (2, 1)),
        fixture_archive_row(2, 1, 2, (0, 0)),
        fixture_archive_row(3, 2, 1, (2, 1)),
    ]
    data_dir = deliver(fixture_rows=rows)
    assert collect_sorted_rows(leagues.head_to_head(spark, data_dir)) == [
        (1, 2, 3, 1, 1, 1, 3, 3, parse_utc("2024-05-01 15:00"), 2)
    ]
    assert collect_sorted_rows(leagues.scoreline_distribution(spark, data_dir)) == [
        ("7", 0, 0, 1, 1 / 3, 2),
        ("7", 2, 1, 2, 2 / 3, 1),
    ]


def test_season_transitions_ignore_cups_and_require_consecutive_seasons(spark, deliver):
    seasons = [
        (2020, "7", 9),
        (2021, "7", 9),
        (2021, "cup", 2),
        (2022, "8", 9),
        (2024, "8", 9),
    ]
    rows = [
        archive_row(MAY, team_id=1, league_id=league, played=played, points=0)
        | {"season": str(year), "competition_season": year}
        for year, league, played in seasons
    ]
    transitions_df = leagues.season_transitions(spark, deliver(standing_rows=rows))
    assert [row[-1] for row in collect_sorted_rows(transitions_df)] == [
        "stayed",
        "moved",
        "absent",
        "absent",
    ]


def test_schedule_strength_counts_unknown_opponents_but_excludes_them_from_average(
    spark, deliver
):
    played_fixtures = [
        fixture_archive_row(n, 1, opponent) for n, opponent in enumerate((2, 2, 3, 9))
    ]
    data_dir = deliver(
        standing_rows=[
            archive_row(MAY, team_id=team, played=2, points=3 * team - 3)
            for team in (1, 2, 3)
        ],
        fixture_rows=[*played_fixtures, fixture_archive_row(7, 9, 1, status="NS")],
    )
    assert collect_sorted_rows(leagues.schedule_strength(spark, data_dir))[0][2:] == (
        1,
        4,
        1,
        2.0,
        None,
    )
