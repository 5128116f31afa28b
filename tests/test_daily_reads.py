"""Tests that the steps of the daily run avoid redundant scans."""

from pitchledger.operators.assertions import NOT_NULL, UNIQUE, run_column_tests
from pitchledger.plans.ingestion.landing import LandingZone
from pitchledger.plans.warehouse.build import Warehouse
from pitchledger.sources.tables import Table
from tests.builders import (
    api_envelope,
    fixture_entry,
    raw_row,
    response_row,
    collect_sorted_rows,
)
from tests.plans import get_executed_plan


def test_model_row_counts_need_no_extra_scan(spark, deliver, out_dir, monkeypatch):
    entries = [
        fixture_entry(1),
        fixture_entry(None),
        fixture_entry(2, status="FT"),
        None,
    ]
    data_dir = deliver(raw_fixtures=[raw_row(api_envelope(entries)), raw_row(None)] * 2)
    files_read, original_replace = {}, Table.replace

    def replace_spy(table, df, **options):
        files_read[table.path] = df.inputFiles()
        return original_replace(table, df, **options)

    monkeypatch.setattr(Table, "replace", replace_spy)
    assert collect_sorted_rows(
        Warehouse.over(spark, data_dir, out_dir).update().summary
    ) == [
        ("mart_match_prediction", "marts", "table", 2, 22),
        ("mart_team_performance", "marts", "table", 0, 24),
        ("stg_fixtures", "staging", "view", 8, 14),
        ("stg_standings", "staging", "view", 0, 24),
    ]
    assert files_read[f"{out_dir}/build_summary"] == []


def test_not_null_and_unique_row_counts_include_nulls_and_duplicates(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (None, 3)], "id bigint, copies bigint")

    def collect_test_results(input_df):
        results_df = run_column_tests(
            input_df, {"id": [NOT_NULL, UNIQUE]}, with_row_count=True
        )
        return collect_sorted_rows(results_df, "test", "failures", "row_count")

    assert collect_test_results(df) == [(NOT_NULL, 3, 6), (UNIQUE, 1, 6)]
    assert collect_test_results(df.limit(0)) == [(NOT_NULL, 0, 0), (UNIQUE, 0, 0)]


def test_landing_scans_response_bodies_once(spark, deliver, out_dir, monkeypatch):
    def land_and_collect_outcomes(*responses):
        data_dir = deliver(api_responses=list(responses))
        table_names = "api_responses", "ingest_targets"
        zone.land(
            *(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in table_names)
        )
        assert get_executed_plan(captured_dfs[-1]).count("api_responses.parquet") == 1
        return collect_sorted_rows(captured_dfs[-1], "response_id", "outcome")

    deliver(ingest_targets=[{"target_id": 1, "league_name": "Serien", "season": 2024}])
    zone = LandingZone(spark, out_dir)
    captured_dfs = []
    monkeypatch.setattr(zone, "_store", lambda df, _: captured_dfs.append(df))
    first_batch = response_row(1, api_envelope([])), response_row(2, None)
    assert land_and_collect_outcomes(*first_batch) == [(1, "landed"), (2, "unreadable")]
    assert land_and_collect_outcomes(
        response_row(3, api_envelope([]), target_id=None)
    ) == [(3, "no_request")]
