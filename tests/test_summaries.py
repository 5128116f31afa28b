"""Test that warehouse builds share one compact staging summary and match a full parse."""

import pytest

from pitchledger.crosscheck import statement
from pitchledger.operators.assertions import NOT_NULL, UNIQUE, run_column_tests
from pitchledger.plans.warehouse import jobs
from pitchledger.plans.warehouse.summaries import (
    FIXTURES_SUMMARY,
    STANDINGS_SUMMARY,
    StagingSummary,
    is_current,
)
from pitchledger.sources.catalog import RAW_FIXTURES, RAW_STANDINGS
from pitchledger.sources.tables import Table
from tests.builders import (
    api_envelope,
    fixture_entry,
    raw_row,
    response_row,
    collect_sorted_rows,
    standings_document,
    standings_entry,
)

FIXTURE_ID_NOT_NULL_RULES = {"fixture_id": [NOT_NULL]}


def raw_fixture_row(fixture_id, load_id):
    return raw_row(
        api_envelope([fixture_entry(fixture_id)]), load_id=load_id, file_path="a.json"
    )


def test_played_fixtures_are_aggregated_to_grain_required_by_column_tests(
    spark, deliver
):
    played_entries = [
        fixture_entry(n, status="FT") for n in (*range(20), 3, None, None)
    ]
    entries = [*played_entries, fixture_entry(0), fixture_entry(30, status=None), None]
    documents = [api_envelope(entries), api_envelope([]), None]
    raw_df = RAW_FIXTURES.read(
        spark, deliver(raw_fixtures=list(map(raw_row, documents)))
    )
    summary_df = FIXTURES_SUMMARY.of(raw_df, FIXTURE_ID_NOT_NULL_RULES)
    assert collect_sorted_rows(summary_df, "fixture_id", "status_short", "copies") == [
        (0, "NS", 1),
        (0, None, 22),
        (None, None, 3),
    ]
    rules = {"fixture_id": [NOT_NULL, UNIQUE]}
    results_df = run_column_tests(FIXTURES_SUMMARY.of(raw_df, rules), rules)
    assert collect_sorted_rows(results_df, "test", "failures") == [
        (NOT_NULL, 3),
        (UNIQUE, 2),
    ]


def test_summary_keeps_second_team_row_only_when_marts_select_different_rows(
    spark, deliver
):
    entries = [
        standings_entry(1, 3),
        standings_entry(1, 3),
        standings_entry(2, 4),
        standings_entry(2, 5, update=None),
    ]
    raw_df = RAW_STANDINGS.read(
        spark, deliver(raw_standings=[raw_row(standings_document(entries))])
    )
    summary_df = STANDINGS_SUMMARY.of(raw_df, {"team_id": [NOT_NULL]})
    assert collect_sorted_rows(summary_df, "team_id", "points", "copies") == [
        (1, 3, 2),
        (2, 4, 2),
        (2, 5, 0),
    ]


def test_successive_builds_summarise_each_document_once(
    spark, deliver, out_dir, monkeypatch
):
    data_dir = deliver(
        ingest_targets=[{"target_id": 1, "league_name": "Serien", "season": 2024}],
        raw_standings=[raw_row(standings_document([standings_entry(1, 3)]))],
        raw_fixtures=[raw_fixture_row(1, 1)],
        api_responses=[
            response_row(1, api_envelope([fixture_entry(5)]), endpoint="fixtures")
        ],
    )
    counts, original_of = [], StagingSummary.of
    monkeypatch.setattr(
        StagingSummary,
        "of",
        lambda *args: counts.append(args[1].count()) or original_of(*args),
    )
    for job in (jobs.build_warehouse, jobs.daily_run, jobs.model_tests):
        job(spark, data_dir, out_dir)
    assert sum(counts) == 3
    assert collect_sorted_rows(spark.table("mart_match_prediction"), "fixture_id") == [
        (1,),
        (5,),
    ]


@pytest.mark.parametrize("load_ids", [[None], [5, 5], [1, 1], [6, 6], [6, None]])
def test_summary_update_includes_loads_with_duplicate_or_null_ids(
    spark, deliver, out_dir, load_ids
):
    def append_and_read_raw(*ids):
        return RAW_FIXTURES.read(
            spark, deliver(raw_fixtures=[raw_fixture_row(1, n) for n in ids])
        )

    table = Table(spark, out_dir)
    FIXTURES_SUMMARY.rebuild(
        table, append_and_read_raw(5, None), FIXTURE_ID_NOT_NULL_RULES, strict=False
    )
    raw_df = append_and_read_raw(*load_ids)
    assert not is_current(table, raw_df, FIXTURE_ID_NOT_NULL_RULES)
    assert collect_sorted_rows(
        FIXTURES_SUMMARY.update(table, raw_df, FIXTURE_ID_NOT_NULL_RULES), "copies"
    ) == [(2 + len(load_ids),)]
