"""Test that jobs sharing a warehouse read the same raw data and keep its catalog entries current."""

from uuid import uuid4

import pytest

from pitchledger.plans.ingestion.jobs import gate_envelopes, scan_raw_sources
from pitchledger.plans.leagues.jobs import match_results, team_performance_all_leagues
from pitchledger.plans.warehouse import archiving, jobs
from pitchledger.plans.warehouse.summaries import StagingSummary
from pitchledger.sources.catalog import API_RESPONSES
from pitchledger.streaming.jobs import stream_final_scores, stream_stage_fixtures
from tests.builders import (
    api_envelope,
    fixture_entry,
    fixture_archive_row,
    raw_row,
    response_row,
    collect_sorted_rows,
    standings_document,
    standings_entry,
)

TARGET = {"target_id": 1, "league_name": "Serien", "season": 2024}


def fixtures_response(response_id, fixture_id, fetched_at="2024-10-01"):
    body = api_envelope([fixture_entry(fixture_id)])
    return response_row(response_id, body, fetched_at, endpoint="fixtures")


@pytest.fixture
def data_dir(deliver):
    return deliver(
        ingest_targets=[TARGET],
        raw_standings=[raw_row(standings_document([standings_entry(1, 3)]))],
        raw_fixtures=[raw_row(api_envelope([fixture_entry(1, goals=(2, 0))]))],
        api_responses=[
            fixtures_response(1, 5),
            response_row(2, standings_document([standings_entry(1, 4)])),
        ],
    )


def test_readers_see_expected_table_state_after_each_stage(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(jobs.shared_warehouse(spark, data_dir))
    }
    # Teams with no games are rated equally: a draw gets 30% and a home win half of the remainder.
    marts_before = {"mart_team_performance": (1, 3), "mart_match_prediction": (1, 35)}
    marts_after = {"mart_team_performance": (1, 4), "mart_match_prediction": (2, 70)}
    inputs_before = {"raw_standings": (1, 0), "raw_fixtures": (1, 0)}
    inputs_before |= {"stg_standings": (1, 3), "stg_fixtures": (1, 2)}
    inputs_after = {"raw_standings": (2, 0), "raw_fixtures": (2, 0)}
    inputs_after |= {"stg_standings": (2, 7), "stg_fixtures": (2, 2)}
    stages = {
        "built": inputs_before | marts_before,
        "loaded": inputs_after | marts_before,
    }
    stages |= {
        "rebuilt": inputs_after | marts_after,
        "repeated": inputs_after | marts_after,
    }
    assert actual == {
        (stage, name): stats
        for stage, tables in stages.items()
        for name, stats in tables.items()
    }


def test_later_jobs_preserve_daily_load(spark, data_dir, out_dir):
    database = f"shared_{uuid4().hex}"
    assert collect_sorted_rows(
        stream_stage_fixtures(spark, data_dir, out_dir), "fixture_id"
    ) == [(1,)]
    jobs.daily_run(spark, data_dir, out_dir, database=database)
    for job in (jobs.model_tests, jobs.build_warehouse, jobs.mart_match_prediction):
        job(spark, data_dir, out_dir)
        published_df = spark.newSession().table(f"{database}.mart_match_prediction")
        assert collect_sorted_rows(published_df, "fixture_id") == [(1,), (5,)]
    for job in (
        jobs.archive_fixtures,
        jobs.upsert_fixture_state,
        stream_stage_fixtures,
    ):
        assert collect_sorted_rows(job(spark, data_dir, out_dir), "fixture_id") == [
            (1,),
            (5,),
        ]
    assert collect_sorted_rows(
        jobs.mart_team_performance(spark, data_dir, out_dir), "points"
    ) == [(4,)]
    assert gate_envelopes(spark, data_dir, out_dir).count() == 4
    assert (
        scan_raw_sources(spark, out_dir).select("dataset", "load_id").distinct().count()
        == 4
    )


def test_published_view_parses_documents_consistently_with_jobs(spark, deliver):
    database = f"shared_{uuid4().hex}"
    jobs.stg_fixtures(spark, deliver(), database=database)
    reader_session = spark.newSession()
    assert reader_session.table(f"{database}.stg_fixtures").count() == 0
    deliver(
        raw_fixtures=[raw_row('{"a": 1, "a": 2, "response": [{"fixture": {"id": 4}}]}')]
    )
    assert collect_sorted_rows(
        reader_session.table(f"{database}.stg_fixtures"), "fixture_id"
    ) == [(4,)]


def test_daily_run_parses_only_new_documents(
    spark, data_dir, deliver, out_dir, monkeypatch
):
    def run_daily_with_parse_count():
        counts = []
        with monkeypatch.context() as patch:
            patch.setattr(
                StagingSummary,
                "of",
                lambda *args: counts.append(args[1].count()) or original_of(*args),
            )
            predictions = collect_sorted_rows(
                jobs.daily_run(spark, data_dir, out_dir), "fixture_id"
            )
        return sum(counts), [fixture_id for (fixture_id,) in predictions]

    original_of = StagingSummary.of
    assert run_daily_with_parse_count() == (4, [1, 5])
    deliver(api_responses=[fixtures_response(1, None, "2024-10-02")])
    assert run_daily_with_parse_count() == (1, [1, 5, None])
    assert run_daily_with_parse_count() == (0, [1, 5, None])
    # A document backfilled among those already processed must still be picked up.
    deliver(raw_fixtures=[raw_row(api_envelope([fixture_entry(2)]))])
    assert run_daily_with_parse_count()[1] == [1, 2, 5, None]


def test_corrected_reload_takes_precedence_in_archive_and_mart(spark, deliver, out_dir):
    def reload(value):
        standings = standings_document(
            [standings_entry(team, value) for team in range(10)]
        )
        fixtures = api_envelope(
            [fixture_entry(n, status="FT", goals=(value, 0)) for n in range(10)]
        )
        standings["response"][0]["league"]["standings"][0].append(
            standings_entry(0, -1)
        )
        return deliver(
            raw_standings=[raw_row(standings)], raw_fixtures=[raw_row(fixtures)]
        )

    def archive_and_check(data_dir, expected_value):
        added_count = jobs.archive_fixtures(spark, data_dir, out_dir).count()
        jobs.archive_standings(spark, data_dir, out_dir)
        expected = [(n, expected_value) for n in range(10)]
        results_df = match_results(spark, out_dir)
        assert (
            collect_sorted_rows(results_df, "fixture_id", "fulltime_home_goals")
            == expected
        )
        for job in (team_performance_all_leagues, jobs.mart_team_performance):
            assert (
                collect_sorted_rows(job(spark, out_dir), "team_id", "points")
                == expected
            )
        return added_count

    reload(1)
    assert archive_and_check(reload(2), 2) == 20
    assert archive_and_check(reload(3), 3) == 10
    assert archive_and_check(deliver(), 3) == 0


def test_interrupted_archiving_resumes_on_next_run(
    spark, deliver, out_dir, monkeypatch
):
    def make_finished_fixture_rows(fixture_id):
        return [
            raw_row(
                api_envelope([fixture_entry(fixture_id, status="FT", goals=(1, 0))])
            )
        ]

    data_dir = deliver(
        fixture_rows=[fixture_archive_row(1, 1, 2, (0, 0))],
        raw_fixtures=make_finished_fixture_rows(2),
    )
    assert stream_final_scores(spark, data_dir, out_dir).count() == 1
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(archiving, "archive_rows", None)
        jobs.archive_fixtures(spark, data_dir, out_dir)
    added_df = jobs.archive_fixtures(
        spark, deliver(raw_fixtures=make_finished_fixture_rows(3)), out_dir
    )
    assert [
        row[1] for row in collect_sorted_rows(added_df, "row_id", "fixture_id")
    ] == [2, 3]
    assert added_df.select("row_id").distinct().count() == 2
    assert stream_final_scores(spark, data_dir, out_dir).count() == 3


def test_materialized_latest_fixtures_are_reused_until_archive_changes(
    spark, deliver, out_dir
):
    jobs.store_newest_fixtures(
        spark, deliver(fixture_rows=[fixture_archive_row(1, 1, 2, (1, 0))]), out_dir
    )
    results_df = match_results(spark, out_dir)
    assert collect_sorted_rows(results_df, "outcome") == [("HOME",)]
    assert all("/newest_fixtures/" in file for file in results_df.inputFiles())
    deliver(fixture_rows=[fixture_archive_row(1, 1, 2, (1, 1), polled="2024-09-02")])
    assert collect_sorted_rows(match_results(spark, out_dir), "outcome") == [("DRAW",)]


def test_models_can_be_published_to_source_database(spark, data_dir):
    database = f"shared_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    for name in ("raw_standings", "raw_fixtures"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.saveAsTable(
            f"{database}.{name}"
        )
    jobs.build_warehouse(spark, f"catalog:{database}", database=database)
    assert collect_sorted_rows(
        spark.newSession().table(f"{database}.stg_standings"), "points"
    ) == [(3,)]


def test_input_with_only_new_responses_preserves_history(spark, data_dir, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    next_day_dir = str(tmp_path / "next_day")
    jobs.load_responses(spark, data_dir, warehouse_dir)
    responses_df = spark.createDataFrame(
        [fixtures_response(1, 6, "2024-10-02")], API_RESPONSES.schema
    )
    responses_df.write.parquet(API_RESPONSES.path(next_day_dir))
    assert collect_sorted_rows(
        jobs.daily_run(spark, next_day_dir, warehouse_dir), "fixture_id"
    ) == [(1,), (5,), (6,)]
