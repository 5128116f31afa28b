"""Test data builders. All leagues, teams, matches and error messages are synthetic."""

import json
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pitchledger.sources.catalog import SOURCES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = count(1)


def parse_utc(text: str) -> datetime:
    """The UTC instant written as ``2024-09-17`` or ``2024-09-17 05:07:09``."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each named source, and create other missing sources as empty."""
    for source in SOURCES:
        table_dir = data_dir / f"{source.name}.parquet"
        if source.name in tables or not table_dir.exists():
            columns = (column.split() for column in source.schema.split(","))
            schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(tables.get(source.name, []), schema)
            # Write to a hidden file and rename it so a running stream never reads a partial file.
            pq.write_table(table, table_dir / ".draft")
            (table_dir / ".draft").rename(table_dir / f"part-{next(_ids)}.parquet")
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def api_envelope(
    response: object, league: object = "7", season: object = "2024", **more
) -> dict:
    parameters = {"league": league, "season": season}
    return {"parameters": parameters, "errors": [], "response": response, **more}


def standings_entry(
    team_id: object,
    points: object = 0,
    goals_diff: object = 0,
    home: tuple = (0, 0, 0),
    away: tuple = (0, 0, 0),
    update: object = "2024-09-01T00:00:00+00:00",
    **more,
) -> dict:
    """Build a standings list entry. ``home`` and ``away`` are (wins, draws, losses) tuples."""

    def build_record(wins: int, draws: int, losses: int) -> dict:
        return {
            "played": wins + draws + losses,
            "win": wins,
            "draw": draws,
            "lose": losses,
        }

    return {
        "team": {"id": team_id, "name": f"Team {team_id}"},
        "points": points,
        "goalsDiff": goals_diff,
        "all": build_record(*map(sum, zip(home, away, strict=True))),
        "home": build_record(*home),
        "away": build_record(*away),
        "update": update,
        **more,
    }


def standings_document(*groups: list, name: str = "Allsvenskan", **more) -> dict:
    league = {
        "name": name,
        "country": "Norrland",
        "season": 2024,
        "standings": list(groups),
    }
    return api_envelope([{"league": league}], **more)


def fixture_entry(
    fixture_id: object,
    home: object = 1,
    away: object = 2,
    status: object = "NS",
    date: object = "2024-10-05T15:00:00+00:00",
    goals: tuple = (None, None),
) -> dict:
    """Build a fixtures list entry."""
    score = dict(zip(("home", "away"), goals, strict=True))
    return {
        "fixture": {"id": fixture_id, "date": date, "status": {"short": status}},
        "league": {"name": "Allsvenskan"},
        "teams": {
            "home": {"id": home, "name": f"Team {home}"},
            "away": {"id": away, "name": f"Team {away}"},
        },
        "goals": score,
        "score": {"fulltime": dict(score)},
    }


def serialize_document(document: object) -> str | None:
    """Serialize a document to JSON, passing strings and None through unchanged."""
    return (
        document
        if document is None or isinstance(document, str)
        else json.dumps(document)
    )


def raw_row(document: object, landed: str = "2024-09-20", **more) -> dict:
    load_id = next(_ids)
    return {
        "load_id": load_id,
        "file_path": f"raw/test/{load_id}.json",
        "landed_at": parse_utc(landed),
        "loaded_at": parse_utc(landed),
        "raw_data": serialize_document(document),
        **more,
    }


def response_row(
    response_id: int, body: object, fetched: str = "2024-10-01 05:07:09", **more
) -> dict:
    return {
        "response_id": response_id,
        "target_id": 1,
        "endpoint": "standings",
        "fetched_at": parse_utc(fetched),
        "http_status": 200,
        "body": serialize_document(body),
        **more,
    }


def archive_row(polled: str, **columns) -> dict:
    """Build a row for either archive table."""
    timestamps = {"snapshot_at": parse_utc(polled), "loaded_at": parse_utc(polled)}
    return {
        "row_id": next(_ids),
        **timestamps,
        "league_id": "7",
        "season": "2024",
        **columns,
    }


def fixture_archive_row(
    fixture_id: int | None,
    home: int | None,
    away: int | None,
    goals: tuple = (None, None),
    kickoff: str = "2024-05-01 15:00",
    polled: str = "2024-09-01",
    status: str | None = "FT",
    **more,
) -> dict:
    """Build a row for the fixtures archive table."""
    return (
        archive_row(
            polled,
            fixture_id=fixture_id,
            fixture_date=parse_utc(kickoff),
            status_short=status,
            home_team_id=home,
            away_team_id=away,
            home_goals=goals[0],
            away_goals=goals[1],
            fulltime_home_goals=goals[0],
            fulltime_away_goals=goals[1],
        )
        | more
    )
