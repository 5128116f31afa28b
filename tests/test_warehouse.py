from contextlib import nullcontext
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from pitchledger.config import FIXTURES_FEED, STANDINGS_FEED
from pitchledger.crosscheck import statement
from pitchledger.plans.warehouse import extracts, jobs
from pitchledger.plans.warehouse.build import DataTestError, Warehouse
from pitchledger.plans.warehouse.daily import DailyPipeline
from pitchledger.sources.catalog import FIXTURE_ROWS, STANDING_ROWS
from tests.builders import (
    parse_utc,
    api_envelope,
    fixture_entry,
    fixture_archive_row,
    archive_row,
    raw_row,
    response_row,
    collect_sorted_rows,
    standings_document,
    standings_entry,
)
from tests.comparison import assert_same_rows, run_query
from tests.plans import get_executed_plan

NEWER_TIMESTAMP = "2024-09-08T00:00:00+00:00"


def test_staging_reads_first_group_and_keeps_invalid_rows(spark, deliver):
    document = standings_document(
        [standings_entry("1", "n/a"), None], [standings_entry(2)]
    )
    data_dir = deliver(
        raw_standings=[raw_row(document), raw_row(api_envelope([])), raw_row("{")]
    )
    staged_df = jobs.stg_standings(spark, data_dir)
    assert collect_sorted_rows(staged_df, "team_id", "points", "goals_diff") == [
        (1, None, 0),
        (None, None, None),
    ]
    assert jobs.stg_standings_all_groups(spark, data_dir).count() == 3
    with pytest.raises(PySparkException, match="Cannot read points as bigint: n/a"):
        jobs.stg_standings(spark, data_dir, strict=True).collect()


def test_cast_failures_distinguish_json_numbers_from_strings(spark, deliver):
    points = [2.5, "2.5", "12", 2**63, True, {"a": [1]}, None]
    document = standings_document([standings_entry(1, value) for value in points])
    data_dir = deliver(raw_standings=[raw_row(document)])
    assert collect_sorted_rows(
        jobs.staging_cast_failures(spark, data_dir), "position", "raw_value"
    ) == [
        (1, "2.5"),
        (3, str(2**63)),
        (4, "true"),
        (5, '{"a":[1]}'),
    ]


@pytest.mark.parametrize("points", [2.5, 1e3, "12", "2.5", "1.0E3", "", True, None])
def test_strict_staging_raises_only_for_reported_cast_failures(spark, deliver, points):
    data_dir = deliver(
        raw_standings=[raw_row(standings_document([standings_entry(1, points)]))]
    )
    expected = {2.5: 3, 1e3: 1000, "12": 12}.get(points)
    is_cast_failure = expected is None and points is not None
    assert collect_sorted_rows(jobs.stg_standings(spark, data_dir), "points") == [
        (expected,)
    ]
    assert jobs.staging_cast_failures(spark, data_dir).count() == is_cast_failure
    jobs.stg_standings(spark, data_dir, strict=True)
    with (
        pytest.raises(PySparkException, match="Cannot read")
        if is_cast_failure
        else nullcontext()
    ):
        spark.table("stg_standings").count()


def test_season_cast_failure_is_reported_once_per_non_empty_document(spark, deliver):
    documents = [
        standings_document([standings_entry(1), standings_entry(2)]),
        standings_document([]),
    ]
    for document in documents:
        document["response"][0]["league"]["season"] = "2024/25"
    data_dir = deliver(raw_standings=list(map(raw_row, documents)))
    failures_df = jobs.staging_cast_failures(spark, data_dir)
    assert collect_sorted_rows(failures_df, "position", "column_name", "raw_value") == [
        (None, "competition_season", "2024/25")
    ]


def test_staging_parses_document_with_duplicate_json_keys(spark, deliver):
    raw_json = '{"note": 1, "note": 2, "response": [{"fixture": {"id": 4}}]}'
    staged_df = jobs.stg_fixtures(spark, deliver(raw_fixtures=[raw_row(raw_json)]))
    assert collect_sorted_rows(staged_df, "fixture_id") == [(4,)]


def test_staging_view_reflects_new_raw_rows(spark, deliver):
    data_dir = deliver(raw_fixtures=[raw_row(api_envelope([fixture_entry(1)]))])
    jobs.stg_fixtures(spark, data_dir, strict=True)
    deliver(raw_fixtures=[raw_row(api_envelope([fixture_entry(2)]))])
    assert collect_sorted_rows(
        spark.sql("SELECT fixture_id, home_goals FROM stg_fixtures")
    ) == [
        (1, None),
        (2, None),
    ]


def test_filtered_staging_view_parses_json_once(spark, unruly_dir):
    staged_df = jobs.stg_standings(spark, unruly_dir).filter(
        "country = 'N' or league_id = '1'"
    )
    assert get_executed_plan(staged_df).count("parseJson") == 1


def test_performance_mart_keeps_only_latest_update(spark, deliver):
    older_doc = standings_document(
        [standings_entry(1, 3, home=(1, 0, 0)), standings_entry(2)]
    )
    newer_doc = standings_document(
        [
            standings_entry(1, 9, home=(3, 0, 5), update=NEWER_TIMESTAMP),
            standings_entry(3, update=NEWER_TIMESTAMP),
        ]
    )
    escaped_row = raw_row(newer_doc)
    escaped_row["raw_data"] = escaped_row["raw_data"].replace(
        "Allsvenskan", "\\u0041llsvenskan"
    )
    uppercase_doc = standings_document(
        [standings_entry(4, update="2025-01-01T00:00:00Z")], name="ALLSVENSKAN"
    )
    data_dir = deliver(
        raw_standings=[escaped_row, raw_row(older_doc), raw_row(uppercase_doc)]
    )

    mart_df = jobs.mart_team_performance(spark, data_dir)
    assert collect_sorted_rows(mart_df, "team_id", "points_per_game") == [
        (1, Decimal("1.13")),
        (3, None),
    ]
    [(built_at,)] = set(collect_sorted_rows(mart_df, "loaded_at"))
    assert abs(datetime.now(UTC) - built_at) < timedelta(minutes=10)
    uppercase_mart_df = jobs.mart_team_performance(
        spark, data_dir, competition="ALLSVENSKAN"
    )
    assert collect_sorted_rows(uppercase_mart_df, "team_id") == [(4,)]


def test_prediction_mart_status_filter_is_configurable(spark, deliver):
    fixtures = [
        fixture_entry(n, status=status) for n, status in enumerate(("NS", "FT", "AET"))
    ]
    data_dir = deliver(
        raw_fixtures=[raw_row(api_envelope([fixture])) for fixture in fixtures]
    )
    mart_df = jobs.mart_match_prediction(spark, data_dir, status_filter="FT-AET")
    assert collect_sorted_rows(mart_df, "fixture_id") == [(1,), (2,)]


def test_failed_build_leaves_previous_marts_readable(spark, deliver, out_dir):
    data_dir = deliver(
        raw_standings=[raw_row(standings_document([standings_entry(1, rank=1)]))]
    )
    spark.sql("CREATE DATABASE published")
    jobs.build_warehouse(spark, data_dir, out_dir, strict=True, database="published")
    deliver(
        raw_standings=[
            raw_row(
                standings_document([standings_entry(2, "-", update=NEWER_TIMESTAMP)])
            )
        ]
    )
    with pytest.raises(PySparkException, match="Cannot read points"):
        jobs.build_warehouse(spark, data_dir, out_dir, strict=True)
    assert collect_sorted_rows(
        jobs.dashboard_league_table(spark, data_dir, out_dir), "team"
    ) == [("Team 1",)]

    jobs.build_warehouse(spark, data_dir, out_dir, database="published")
    for table_name in ("mart_team_performance", "published.mart_team_performance"):
        assert collect_sorted_rows(spark.table(table_name), "team_id") == [(2,)]


def test_all_data_tests_run_before_failure_is_raised(spark, deliver, out_dir):
    rescheduled_fixture = fixture_entry(1, date="2024-10-06T15:00:00+00:00")
    fixtures = [
        fixture_entry(1),
        fixture_entry(1),
        rescheduled_fixture,
        fixture_entry(None),
    ]
    data_dir = deliver(raw_fixtures=[raw_row(api_envelope(fixtures))])
    with pytest.raises(
        DataTestError, match=r"unique\(mart_match_prediction.fixture_id\): 1"
    ):
        jobs.model_tests(spark, data_dir, out_dir, must_pass=True)
    results_df = Warehouse(spark, out_dir).table("test_results").read()
    assert [passed for (passed,) in collect_sorted_rows(results_df, "passed")] == [
        False
    ] * 3 + [True] * 9


def test_upcoming_predictions_start_today_by_default(spark, deliver):
    now = datetime.now(UTC)
    fixtures = [
        fixture_entry(n, n, date=(now + timedelta(days=n)).isoformat())
        for n in (9, -2, 2)
    ]
    data_dir = deliver(raw_fixtures=[raw_row(api_envelope(fixtures))])
    dashboard_rows = jobs.dashboard_upcoming_predictions(spark, data_dir).collect()
    assert [(row.position, row.home_team) for row in dashboard_rows] == [
        (1, "Team 2"),
        (2, "Team 9"),
    ]


def test_daily_run_is_restartable_after_any_stage(spark, deliver, out_dir):
    fetched_at = "2024-10-01 05:07:09"
    existing_doc = standings_document([standings_entry(1, 3, form="L")])
    data_dir = deliver(
        ingest_targets=[{"target_id": 1, "league_name": "Élite / A+", "season": 2024}],
        raw_standings=[raw_row(existing_doc, fetched_at, load_id=10**15)],
        api_responses=[
            response_row(
                1, standings_document([standings_entry(1, 3, form="W")]), fetched_at
            ),
            response_row(2, api_envelope([fixture_entry(5)]), endpoint="fixtures"),
            response_row(
                3, api_envelope([fixture_entry(6)], errors=[1]), endpoint="fixtures"
            ),
        ],
    )
    DailyPipeline(spark, data_dir, out_dir).land()
    interrupted_pipeline = DailyPipeline(spark, data_dir, out_dir)
    interrupted_pipeline.land()
    interrupted_pipeline.load()
    first_run_rows = collect_sorted_rows(jobs.daily_run(spark, data_dir, out_dir))
    assert [(row[0], row[4]) for row in first_run_rows] == [(5, 3)]
    assert collect_sorted_rows(spark.table("mart_match_prediction"), "home_form") == [
        ("W",)
    ]

    next_day_response = response_row(
        2, api_envelope([fixture_entry(7)]), "2024-10-02", endpoint="fixtures"
    )
    deliver(api_responses=[next_day_response])
    second_run_rows = collect_sorted_rows(jobs.daily_run(spark, data_dir, out_dir))
    assert second_run_rows[:1] == first_run_rows and [
        row[0] for row in second_run_rows
    ] == [5, 7]
    pipeline = DailyPipeline(spark, data_dir, out_dir)
    assert [
        pipeline.documents(feed).count() for feed in (STANDINGS_FEED, FIXTURES_FEED)
    ] == [2, 2]


def test_upsert_does_not_overwrite_newer_fixture_state(spark, deliver, out_dir):
    archive_rows = [
        fixture_archive_row(n, 1, 2, (1, 0), polled=f"2024-09-{day}")
        for n, day in ((1, 19), (2, 20))
    ]
    document = api_envelope([fixture_entry(n) for n in (1, 2, 3)])
    data_dir = deliver(
        fixture_rows=archive_rows, raw_fixtures=[raw_row(document, "2024-09-20")]
    )
    merged_df = jobs.upsert_fixture_state(spark, data_dir, out_dir)
    assert collect_sorted_rows(merged_df, "fixture_id", "home_goals", "action") == [
        (1, None, "updated"),
        (2, 1, "kept"),
        (3, None, "inserted"),
    ]
    assert collect_sorted_rows(
        jobs.upsert_fixture_state(spark, data_dir, out_dir)
    ) == collect_sorted_rows(merged_df)


def test_newer_snapshot_overwrites_entire_league_season(spark, deliver, out_dir):
    archive_rows = [
        archive_row("2024-09-01", league_id=league, team_id=team)
        for league in "78"
        for team in (1, 2)
    ]
    raw_rows = [
        raw_row(standings_document([standings_entry(1)], league="7"), "2024-09-20"),
        raw_row(standings_document([], league="7"), "2024-09-21"),
        raw_row(standings_document([standings_entry(9)], league="8"), "2024-08-01"),
    ]
    data_dir = deliver(standing_rows=archive_rows, raw_standings=raw_rows)
    standings_df = jobs.replace_league_tables(spark, data_dir, out_dir)
    assert collect_sorted_rows(standings_df, "league_id", "team_id", "as_of") == [
        ("7", 1, parse_utc("2024-09-20")),
        ("8", 1, parse_utc("2024-09-01")),
        ("8", 2, parse_utc("2024-09-01")),
    ]
    assert collect_sorted_rows(
        jobs.replace_league_tables(spark, data_dir, out_dir)
    ) == collect_sorted_rows(standings_df)


def test_backfill_is_idempotent_and_preserves_other_league_seasons(
    spark, deliver, out_dir
):
    keys = [("7", "2023"), ("7", "2024"), ("8", "2023"), (None, "2023")]
    archive_rows = [
        fixture_archive_row(1, 1, 2, league_id=league, season=season)
        for league, season in keys
    ]
    raw_rows = [
        raw_row(api_envelope([fixture_entry(4)] * 2, season=season))
        for season in ("2023", "2024")
    ]
    data_dir = deliver(fixture_rows=archive_rows * 2, raw_fixtures=raw_rows)
    expected = [("7", "2023", 2, 1, True), *((*key, 1, 1, False) for key in keys[1:])]
    for _ in range(2):
        assert (
            collect_sorted_rows(jobs.backfill_season(spark, data_dir, out_dir))
            == expected
        )


@pytest.mark.parametrize(
    ("job", "archive", "expected"),
    [
        (jobs.archive_standings, STANDING_ROWS, "accepted_standings"),
        (jobs.archive_fixtures, FIXTURE_ROWS, "accepted_fixtures"),
    ],
)
def test_archive_job_output_matches_schema_and_reference_query(
    spark, unruly_dir, job, archive, expected
):
    result_df = job(spark, unruly_dir)
    assert result_df.dtypes == archive.read(spark, unruly_dir).dtypes
    arrow_table = result_df.toArrow()
    assert len(arrow_table["row_id"].unique()) == arrow_table.num_rows
    assert_same_rows(
        arrow_table.drop_columns("row_id"), run_query(unruly_dir, statement(expected))
    )


def test_extract_pushes_down_filters_to_scan(spark, unruly_dir):
    filtered_df = extracts.filter_fixtures_by_status(
        FIXTURE_ROWS.read(spark, unruly_dir), "2024"
    )
    pushed_filters = get_executed_plan(filtered_df).partition("PushedFilters")[2]
    assert (
        "EqualTo(season,2024)" in pushed_filters and "In(status_short" in pushed_filters
    )
    assert "team_name" not in pushed_filters
