"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pitchledger.crosscheck import statement
from pitchledger.plans.warehouse.jobs import stg_fixtures
from pitchledger.sources.tables import Table
from pitchledger.streaming import jobs
from pitchledger.streaming.runner import StreamRunner
from tests.builders import (
    parse_utc,
    api_envelope,
    fixture_entry,
    fixture_archive_row,
    archive_row,
    raw_row,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_query
from tests.unruly import generate_fuzzed_tables

STREAMED_SOURCES = {
    "stream_stage_fixtures": ["raw_fixtures"],
    "stream_latest_standings": ["raw_standings"],
    "stream_prediction_refresh": ["raw_fixtures"],
    "stream_ingest_health": ["raw_standings", "raw_fixtures"],
    "stream_final_scores": ["fixture_rows"],
    "stream_live_table": ["fixture_rows"],
    "stream_feed_runs": ["fixture_rows"],
    "stream_standings_lag": ["fixture_rows", "standing_rows"],
}


@pytest.mark.parametrize("name", STREAMED_SOURCES)
def test_stream_recovers_from_failure_between_batch_write_and_commit(
    spark, deliver, out_dir, monkeypatch, name
):
    job = getattr(jobs, name)
    tables = generate_fuzzed_tables(seed=2)
    original_run = StreamRunner.run
    first_half, second_half = (
        {s: tables[s][offset::2] for s in STREAMED_SOURCES[name]} for offset in (0, 1)
    )

    def run_with_failure(runner, stream, store):
        def store_then_fail(batch_df, batch_id):
            store(batch_df, batch_id)
            raise InterruptedError("stopped before the commit")

        original_run(runner, stream, store_then_fail)

    data_dir = deliver(**tables | first_half)
    job(spark, data_dir, out_dir)
    deliver(**second_half)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StreamRunner, "run", run_with_failure)
        job(spark, data_dir, out_dir)
    assert_same_rows(
        job(spark, data_dir, out_dir), run_query(data_dir, statement(name))
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, deliver, out_dir):
    data_dir = deliver(fixture_rows=[fixture_archive_row(1, 1, 2, (1, 0))])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_final_scores, spark, data_dir, out_dir, "1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            deliver(fixture_rows=[fixture_archive_row(2, 1, 2, (0, 0))])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "fixture_id") == [(1,), (2,)]


def test_rejected_documents_are_quarantined(spark, deliver, out_dir):
    error_body = json.dumps(api_envelope([fixture_entry(2)], errors=["limit"]))
    raw_rows = [
        raw_row(body)
        for body in (api_envelope([fixture_entry(1)]), error_body, "<html>")
    ]
    staged_df = jobs.stream_stage_fixtures(
        spark, deliver(raw_fixtures=raw_rows), out_dir
    )
    assert collect_sorted_rows(staged_df, "fixture_id") == [(1,)]
    quarantine_df = Table(spark, f"{out_dir}/stage_fixtures/quarantine").read()
    assert collect_sorted_rows(quarantine_df, "verdict", "raw_data") == [
        ("api_error", error_body),
        ("unreadable", "<html>"),
    ]


def test_retracted_result_is_removed_from_live_table(spark, deliver, out_dir):
    def ingest_and_get_totals(*rows):
        live_table_df = jobs.stream_live_table(
            spark, deliver(fixture_rows=list(rows)), out_dir
        )
        return collect_sorted_rows(live_table_df, "team_id", "played", "points")

    played_rows = fixture_archive_row(1, 1, 2, (1, 0)), fixture_archive_row(
        2, 1, 3, (0, 0)
    )
    assert ingest_and_get_totals(*played_rows) == [(1, 2, 4), (2, 1, 0), (3, 1, 1)]
    abandoned_row = fixture_archive_row(1, 1, 2, status="ABD", polled="2024-09-02")
    stale_row = fixture_archive_row(2, 1, 3, (5, 0), polled="2024-08-01")
    assert ingest_and_get_totals(abandoned_row, stale_row) == [(1, 1, 1), (3, 1, 1)]


def test_stale_document_does_not_restore_deleted_prediction(spark, deliver, out_dir):
    def ingest_and_count_predictions(status, landed_at):
        raw_rows = [raw_row(api_envelope([fixture_entry(1, status=status)]), landed_at)]
        return jobs.stream_prediction_refresh(
            spark, deliver(raw_fixtures=raw_rows), out_dir
        ).count()

    assert ingest_and_count_predictions("NS", "2024-09-20") == 1
    assert ingest_and_count_predictions("1H", "2024-09-22") == 0
    assert ingest_and_count_predictions("NS", "2024-09-21") == 0


def test_late_poll_merges_two_feed_runs(spark, deliver, out_dir):
    def ingest_and_get_runs(*days):
        rows = [
            fixture_archive_row(1, 1, 2, polled=f"2024-09-{day:02}") for day in days
        ]
        return collect_sorted_rows(
            jobs.stream_feed_runs(spark, deliver(fixture_rows=rows), out_dir), "polls"
        )

    assert ingest_and_get_runs(1, 17) == [(1,), (1,)]
    assert ingest_and_get_runs(9) == [(3,)]


def test_standings_lag_handles_late_fixtures_and_late_standings(
    spark, deliver, out_dir
):
    def ingest_and_get_lags(**tables):
        lags_df = jobs.stream_standings_lag(spark, deliver(**tables), out_dir)
        return dict(collect_sorted_rows(lags_df, "fixture_id", "lag_hours"))

    def make_standing(day):
        return archive_row(day, team_id=1, updated_at=parse_utc(day))

    may_row = fixture_archive_row(1, 1, 2, kickoff="2024-05-01")
    july_row = fixture_archive_row(2, 1, 2, kickoff="2024-07-01")
    assert ingest_and_get_lags(
        fixture_rows=[may_row], standing_rows=[make_standing("2024-07-22")]
    ) == {1: None}
    assert ingest_and_get_lags(standing_rows=[make_standing("2024-05-22")]) == {1: 504}
    assert ingest_and_get_lags(fixture_rows=[july_row]) == {1: 504, 2: 504}
    assert ingest_and_get_lags(standing_rows=[make_standing("2024-05-02")]) == {
        1: 24,
        2: 504,
    }


def test_snapshot_files_and_loaded_tables_yield_same_rows(spark, tmp_path, out_dir):
    root = tmp_path / "files"
    for fixture_id, folder in enumerate(("fixtures", "fixtures_completed")):
        path = root / "raw" / folder / "a.json"
        path.parent.mkdir(parents=True)
        path.write_text(json.dumps(api_envelope([fixture_entry(fixture_id)]), indent=2))
    counts_df = jobs.load_snapshot_files(spark, str(root), out_dir)
    assert collect_sorted_rows(counts_df, "dataset", "documents") == [("fixtures", 2)]
    for job in (stg_fixtures, jobs.stream_stage_fixtures):
        for data_dir in (str(root), out_dir):
            assert collect_sorted_rows(job(spark, data_dir), "fixture_id") == [
                (0,),
                (1,),
            ]
