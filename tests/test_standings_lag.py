"""Test that standings lags use one merge per team and match a brute-force search of all pairs."""

from datetime import timedelta
from random import Random

import pytest

from pitchledger.crosscheck import statement
from pitchledger.operators.skew import HOT_KEY_ROWS_SETTING
from pitchledger.session import temporary_settings
from pitchledger.sources.tables import BUCKET_BYTES_CONF_KEY, KeyedTable
from pitchledger.streaming.jobs import stream_standings_lag
from tests.builders import (
    parse_utc,
    fixture_archive_row,
    archive_row,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_query
from tests.plans import get_shuffled_columns


def test_standings_lag_shuffles_events_once(spark, deliver, monkeypatch):
    shuffled_columns = []
    original_upsert = KeyedTable.upsert

    def upsert_spy(table, rows, version):
        shuffled_columns.extend(get_shuffled_columns(rows))
        return original_upsert(table, rows, version)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    standing = archive_row(
        "2024-05-03 15:00", team_id=1, updated_at=parse_utc("2024-05-01")
    )
    data_dir = deliver(
        fixture_rows=[fixture_archive_row(1, 1, 2)], standing_rows=[standing]
    )
    assert collect_sorted_rows(stream_standings_lag(spark, data_dir), "lag_hours") == [
        (48,)
    ]
    assert shuffled_columns.count("season") == 1


@pytest.mark.parametrize(
    "settings", [{}, {HOT_KEY_ROWS_SETTING: "30", BUCKET_BYTES_CONF_KEY: "1000"}]
)
def test_handles_late_duplicate_and_incomplete_rows_at_day_boundaries(
    spark, deliver, out_dir, settings
):
    rng = Random(1)
    teams = [1, 1, 1, 1, 2, 2, 3, 4, None]

    def random_timestamp(day):
        hours = rng.choice([0, 15])
        microseconds = rng.choice([-1, 0, 0, 1])
        return parse_utc("2024-05-01") + timedelta(
            days=day, hours=hours, microseconds=microseconds
        )

    def make_match(day):
        fixture_id = rng.choice([1, 2, 3, None])
        return fixture_archive_row(
            fixture_id, rng.choice(teams), 9, fixture_date=random_timestamp(day)
        )

    def make_standing(day):
        age_days = rng.choice([-1, 0, 0, 1, 5, 21, 22, None])
        updated_at = None if age_days is None else random_timestamp(day - age_days)
        return archive_row(
            random_timestamp(day).isoformat(),
            team_id=rng.choice(teams),
            updated_at=updated_at,
        )

    matches, standings = [], []
    with temporary_settings(spark, settings):
        for days in (
            [],
            [0, 1, 21, 22, 40, 60] * 10,
            [0, 1, 2, 20, 21] * 10,
            [22, 43, 61] * 5,
        ):
            matches = [*matches[:2], *map(make_match, days)]
            standings = [*standings[:2], *map(make_standing, days)]
            data_dir = deliver(fixture_rows=matches * 2, standing_rows=standings * 2)
            expected = run_query(data_dir, statement("stream_standings_lag"))
            assert_same_rows(stream_standings_lag(spark, data_dir, out_dir), expected)
