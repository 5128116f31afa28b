import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from pitchledger.config import Feed
from pitchledger.plans.ingestion import jobs, landing, targets
from pitchledger.plans.ingestion.landing import LandingZone
from pitchledger.session import temporary_settings
from pitchledger.sources.tables import Table
from tests.builders import (
    parse_utc,
    api_envelope,
    raw_row,
    response_row,
    collect_sorted_rows,
)
from tests.plans import get_shuffled_columns

TARGET = {
    "target_id": 1,
    "country": "Norrland",
    "league_name": "Övre Serien",
    "season": 2024,
}
FIRST_PATH = "raw/standings/20241001T050709Z_standings_övre_serien_season_2024.json"


def leagues_document(*leagues, **envelope_fields):
    entries = [
        {"league": {"id": league_id, "name": name}} for league_id, name in leagues
    ]
    return api_envelope(entries, **envelope_fields) | {
        "parameters": {"country": "Norrland", "season": 2024}
    }


def test_targets_resolve_to_first_match_in_latest_valid_league_list(
    spark, deliver, out_dir, caplog
):
    data_dir = deliver(
        ingest_targets=[
            TARGET,
            TARGET | {"target_id": 2, "league_name": "Old League"},
            TARGET | {"target_id": 3, "season": 1999},
        ],
        raw_leagues=[
            raw_row(
                leagues_document((1, "Övre Serien"), (2, "Old League")), "2024-09-01"
            ),
            raw_row(
                leagues_document(
                    ("n/a", "övre serien"), (4, "ÖVRE SERIEN"), (3, "Övre Serien")
                )
            ),
            raw_row(
                leagues_document((5, "Övre Serien"), errors=["limit"]), "2024-09-30"
            ),
        ],
    )
    resolved_df = jobs.resolve_league_ids(spark, data_dir, out_dir)
    assert collect_sorted_rows(resolved_df, "target_id", "outcome", "league_id") == [
        (1, "resolved", 4),
        (2, "not_found", None),
        (3, "no_list", None),
    ]
    stored_df = Table(spark, f"{out_dir}/target_resolution").read()
    failures = dict(collect_sorted_rows(stored_df, "target_id", "failure"))
    assert (
        failures[2] == "No id for league 'Old League' (country 'Norrland', season 2024)"
    )
    assert "2 unresolved targets" in caplog.text
    with pytest.raises(LookupError, match="Old League"):
        jobs.plan_ingest_requests(spark, data_dir, must_resolve=True)

    requests_df = targets.plan_requests(
        stored_df, [Feed("fixtures", "upcoming", "NS-TBD")]
    )
    expected_name = "upcoming_övre_serien_season_2024"
    assert collect_sorted_rows(requests_df) == [
        (1, "fixtures", 4, 2024, "NS-TBD", "upcoming", expected_name)
    ]


def test_landing_stores_valid_responses_and_quarantines_rejects(
    spark, deliver, out_dir
):
    valid_body = api_envelope(["å"])
    responses = [
        response_row(1, api_envelope(["later"]), "2024-10-01 05:07:09.9"),
        response_row(2, valid_body),
        response_row(3, valid_body, http_status=429),
        response_row(4, "<html>"),
        response_row(5, api_envelope([], errors={"plan": "ended"})),
        response_row(6, valid_body, target_id=9),
    ]
    data_dir = deliver(ingest_targets=[TARGET], api_responses=responses)
    outcomes = [
        "name_taken",
        "landed",
        "http_error",
        "unreadable",
        "api_error",
        "no_request",
    ]
    assert [
        row[1]
        for row in collect_sorted_rows(jobs.land_snapshots(spark, data_dir, out_dir))
    ] == outcomes

    root = Path(out_dir, "landing")
    assert list(root.glob("raw/*/*")) == [root / FIRST_PATH]
    assert json.loads((root / FIRST_PATH).read_bytes()) == valid_body

    # A late-arriving response must not overwrite the stored snapshot, even if it was fetched earlier.
    deliver(api_responses=[response_row(0, api_envelope(["earlier"]))])
    rerun_rows = collect_sorted_rows(jobs.land_snapshots(spark, data_dir, out_dir))
    assert [row[1] for row in rerun_rows] == ["name_taken", *outcomes]
    assert json.loads((root / FIRST_PATH).read_bytes()) == valid_body
    zone = LandingZone(spark, str(root))
    rejected = collect_sorted_rows(
        zone.rejected.read(), "response_id", "outcome", "body"
    )
    assert [row[0] for row in rejected] == [0, 1, 3, 4, 5, 6]
    assert (4, "unreadable", "<html>") in rejected


def test_landing_retry_after_partial_write_stores_only_missing_snapshots(
    spark, deliver, out_dir, monkeypatch
):
    responses = [
        response_row(1, api_envelope([])),
        response_row(2, api_envelope([]), endpoint="fixtures"),
    ]
    data_dir = deliver(ingest_targets=[TARGET], api_responses=responses)
    write_snapshots = landing.write_snapshots

    def write_one_then_fail(files_df, root):
        write_snapshots(files_df.filter(files_df.file_path == FIRST_PATH), root)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(landing, "write_snapshots", write_one_then_fail)
        jobs.land_snapshots(spark, data_dir, out_dir)
    first_file = Path(out_dir, "landing", FIRST_PATH)
    original_mtime = first_file.stat().st_mtime_ns

    assert (
        collect_sorted_rows(jobs.land_snapshots(spark, data_dir, out_dir), "outcome")
        == [("landed",)] * 2
    )
    assert len(list(Path(out_dir).glob("landing/raw/*/*"))) == 2
    assert first_file.stat().st_mtime_ns == original_mtime


def test_landing_shuffles_body_once_and_is_idempotent(
    spark, deliver, out_dir, monkeypatch
):
    responses = [response_row(1, api_envelope([])), response_row(2, "<html>")]
    data_dir = deliver(ingest_targets=[TARGET], api_responses=responses)
    table_names = "api_responses", "ingest_targets"
    input_dfs = [
        spark.read.parquet(f"{data_dir}/{name}.parquet") for name in table_names
    ]
    shuffled_columns = []

    def with_shuffle_spy(func):
        return lambda df: shuffled_columns.extend(get_shuffled_columns(df)) or func(df)

    for name in ("checkpoint", "cached"):
        monkeypatch.setattr(landing, name, with_shuffle_spy(getattr(landing, name)))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        receipts = collect_sorted_rows(LandingZone(spark, out_dir).land(*input_dfs))
    assert shuffled_columns.count("body") == 1

    written_paths = set(Path(out_dir).rglob("*"))
    assert collect_sorted_rows(LandingZone(spark, out_dir).land(*input_dfs)) == receipts
    assert set(Path(out_dir).rglob("*")) == written_paths


def test_landing_retry_after_late_failure_does_not_duplicate_rejects(
    spark, deliver, out_dir, monkeypatch
):
    data_dir = deliver(
        ingest_targets=[TARGET], api_responses=[response_row(1, "<html>")]
    )
    original_store = LandingZone._store

    def store_then_fail(*args):
        original_store(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LandingZone, "_store", store_then_fail)
        jobs.land_snapshots(spark, data_dir, out_dir)
    jobs.land_snapshots(spark, data_dir, out_dir)
    assert LandingZone(spark, f"{out_dir}/landing").rejected.read().count() == 1


def test_pagination_completeness_is_checked_per_request(spark, deliver):
    def page_row(page_number, **filters):
        document = api_envelope([], paging={"current": page_number, "total": 2})
        return raw_row(document | {"parameters": document["parameters"] | filters})

    date_range = {"from": "2024-09-01", "to": "2024-09-09"}
    raw_rows = [
        page_row(1, status="FT"),
        page_row(1, status="FT"),
        page_row(2, **date_range),
        page_row(1),
        page_row(2),
    ]
    incomplete_df = jobs.incomplete_pages(spark, deliver(raw_fixtures=raw_rows))
    assert collect_sorted_rows(
        incomplete_df, "status_filter", "from_day", "pages_announced", "pages_stored"
    ) == [
        ("FT", None, 2, 1),
        (None, "2024-09-01", 2, 1),
    ]


def test_schema_drift_and_envelope_validation_parse_the_same_documents(spark, deliver):
    # Synthetic edge cases: an unpaired surrogate, huge numbers, deep nesting and a duplicate key.
    deeply_nested = '{"d":' + "[" * 990 + "]" * 990 + "}"
    parseable = [
        r'{"x\ud83d": 1}',
        f'{{"n": [1e999, {"9" * 900}]}}',
        deeply_nested,
        ' {"r": 1, "r": ""} ',
    ]
    data_dir = deliver(
        raw_fixtures=list(map(raw_row, [*parseable, '{"u": NaN}', '{"u": 1} x']))
    )
    assert (
        jobs.gate_envelopes(spark, data_dir).filter("verdict = 'accepted'").count() == 4
    )
    drift_rows = collect_sorted_rows(
        jobs.envelope_schema_drift(spark, data_dir), "path", "json_type", "value_count"
    )
    assert drift_rows[990:] == [
        ("n", "array", 1),
        ("n[]", "number", 2),
        ("r", "string", 1),
        ("x?", "number", 1),
    ]


def test_envelope_validation_stores_each_raw_payload_with_its_verdict(
    spark, deliver, out_dir
):
    payloads = {
        "accepted": '{ "b": 1,\n"a": 2 }',
        "api_error": '{"errors": "x"}',
        "unreadable": "{",
    }
    data_dir = deliver(raw_fixtures=[raw_row(payload) for payload in payloads.values()])
    with pytest.raises(PySparkException, match="is rejected"):
        jobs.gate_envelopes(spark, data_dir, out_dir, fail_on_reject=True)
    table = Table(spark, f"{out_dir}/gated_documents")
    assert not table.exists()

    jobs.gate_envelopes(spark, data_dir, out_dir)
    assert dict(collect_sorted_rows(table.read(), "verdict", "raw_data")) == payloads


def test_compaction_compares_json_values_and_ignores_formatting(
    spark, deliver, out_dir
):
    original = api_envelope([1, 2])
    different_type = api_envelope([1, "2"])
    reformatted = json.dumps(original, indent=2, sort_keys=True)
    documents = [
        original,
        reformatted,
        different_type,
        original,
        api_envelope([2, 1]),
        api_envelope([2, 1]),
    ]
    raw_rows = [
        raw_row(document, f"2024-09-2{day}") for day, document in enumerate(documents)
    ]
    compacted_df = jobs.compact_raw_snapshots(
        spark, deliver(raw_standings=raw_rows), out_dir
    )
    assert collect_sorted_rows(
        compacted_df, "first_landed_at", "last_landed_at", "copies"
    ) == [
        (parse_utc("2024-09-20"), parse_utc("2024-09-21"), 2),
        (parse_utc("2024-09-22"), parse_utc("2024-09-22"), 1),
        (parse_utc("2024-09-23"), parse_utc("2024-09-23"), 1),
        (parse_utc("2024-09-24"), parse_utc("2024-09-25"), 2),
    ]
    stored_df = Table(spark, f"{out_dir}/raw_standings_compact").read()
    assert collect_sorted_rows(stored_df, *raw_rows[0]) == [
        tuple(raw_rows[n].values()) for n in (0, 2, 3, 4)
    ]
