"""Generate randomized source tables for fuzz testing. All data is synthetic.

Values are sampled from very small pools so that ties and boundary cases are common, and JSON
documents are deliberately corrupted at any nesting level.
"""

import json
from datetime import datetime, timedelta, timezone
from random import Random

from tests.builders import parse_utc, api_envelope, fixture_entry, standings_entry

_LEAGUES = ["1", "1", "1", "2", "02", ""]
_SEASONS = ["2023", "2023", "2024", "2024", "2022"]
_TEAMS = [1, 2, 3, 4, 5, -6, 2**53 + 1, 2**53 + 2]
_TEAM_NAMES = [
    "Örn",
    "Örn",
    " ÖRN ",
    "Orn",
    'A "b", c',
    "",
    "Zeta",
    "\U0001f3df",
    "～",
]
_STATUSES = ["FT"] * 8 + [
    "AET",
    "PEN",
    "NS",
    "NS",
    "TBD",
    "PST",
    "CANC",
    "1H",
    "ft",
    "NS ",
]
_COMPETITIONS = ["Allsvenskan"] * 3 + [
    "ALLSVENSKAN",
    "Allsvenskan ",
    "Övre Serien",
    "A/B: 50% +",
]
_DAYS = [
    parse_utc("2023-09-01") + timedelta(days=n)
    for n in (-8, 0, 1, 7, 9, 21, 22, 122, 396, 397)
]
_TIMES_OF_DAY = [
    timedelta(seconds=s) for s in (0, 0, 1e-6, 59.5, 1800, 3599.999999, 3600, 86399)
]
_INVALID_VALUES = [
    None,
    "",
    "-",
    "n/a",
    "12",
    "-3",
    " 4",
    "+5",
    "7\n",
    2**63,
    True,
    [],
    {},
    [1],
    {"a": 1},
]
_ERROR_PAYLOADS = [
    None,
    False,
    0,
    "",
    {},
    "0",
    [""],
    {"limit": "reached", "plan": "ended"},
    True,
    3,
]
_MALFORMED_JSON = [
    None,
    "",
    "<html>",
    "[{}]",
    '{"response": [',
    "{} x",
    "{}{}",
    "null",
    '{}], "x',
]


def generate_fuzzed_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, deterministically for a given ``seed``."""
    generator = _FuzzDataGenerator(seed)
    return {
        "ingest_targets": [generator.target(target_id) for target_id in range(40)],
        "api_responses": [
            generator.response(response_id) for response_id in generator.ids(90)
        ],
        "raw_standings": generator.raw_table("standings", generator.standings),
        "raw_fixtures": generator.raw_table("fixtures", generator.fixtures),
        "raw_leagues": generator.raw_table("leagues", generator.leagues),
        "standing_rows": generator.archive(generator.standing_row),
        "fixture_rows": generator.archive(generator.fixture_row),
    }


class _FuzzDataGenerator(Random):
    def ids(self, count: int) -> list[int]:
        return self.sample(range(-count, 10 * count), count)

    def instant(self) -> datetime:
        return self.choice(_DAYS) + self.choice(_TIMES_OF_DAY)

    def written_instant(self) -> str:
        tz = timezone(timedelta(minutes=self.choice([0, 120, -330])))
        return self.choice(_DAYS).astimezone(tz).isoformat()

    def with_nulls(self, row: dict, null_rate: float = 0.04) -> dict:
        return {
            column: None if self.random() < null_rate else value
            for column, value in row.items()
        }

    def damaged(self, value: object) -> object:
        if self.random() < 0.02:
            return self.choice(_INVALID_VALUES)
        if isinstance(value, list):
            return [self.damaged(item) for item in value]
        if isinstance(value, dict):
            keys = (key.upper() if self.random() < 0.01 else key for key in value)
            return dict(zip(keys, map(self.damaged, value.values()), strict=True))
        return value

    def text(self, document: dict) -> str | None:
        if self.random() < 0.1:
            return self.choice(_MALFORMED_JSON)
        if self.random() < 0.25:
            document["errors"] = self.choice(_ERROR_PAYLOADS)
        return self.laid_out(self.damaged(document))

    def laid_out(self, document: object) -> str:
        ensure_ascii = self.random() < 0.5
        sort_keys = self.random() < 0.5
        indent = self.choice([None, 2])
        return json.dumps(
            document, ensure_ascii=ensure_ascii, sort_keys=sort_keys, indent=indent
        )

    def wrapped(self, endpoint: str, response: list) -> dict:
        paging = {"current": self.randint(1, 2), "total": self.choice([1, 1, 2, 3])}
        league = self.choice([*_LEAGUES, 1])
        season = self.choice([*_SEASONS, 2023])
        metadata = {"get": endpoint, "results": len(response), "paging": paging}
        return api_envelope(response, league, season, **metadata)

    def line(self) -> dict:
        home, away = (tuple(self.choices(range(3), k=3)) for _ in range(2))
        points = self.randint(-2, 9)
        goals_diff = self.randint(-9, 9)
        team_id = self.choice(_TEAMS)
        updated_at = self.written_instant()
        entry = standings_entry(team_id, points, goals_diff, home, away, updated_at)
        for venue in ("all", "home", "away"):
            entry[venue]["goals"] = {
                "for": self.randrange(4),
                "against": self.randrange(4),
            }
        return entry | {
            "rank": self.randint(1, 4),
            "form": "WDL",
            "group": "A",
            "description": None,
        }

    def standings(self) -> dict:
        def make_league_entry() -> dict:
            groups = [[self.line() for _ in range(self.randrange(9))] for _ in range(2)]
            name = self.choice(_COMPETITIONS)
            return {
                "league": {
                    "name": name,
                    "country": "N",
                    "season": 2024,
                    "standings": groups,
                }
            }

        return self.wrapped(
            "standings",
            [make_league_entry() for _ in range(self.choice([0, 1, 1, 1, 2]))],
        )

    def fixtures(self) -> dict:
        def make_fixture_entry() -> dict:
            teams = self.choices([*_TEAMS, 99], k=2)
            status = self.choice(_STATUSES)
            goals = tuple(self.choices([None, 0, 1], k=2))
            fixture_id = self.randrange(450)
            date = self.written_instant()
            return fixture_entry(fixture_id, *teams, status, date, goals)

        return self.wrapped(
            "fixtures", [make_fixture_entry() for _ in range(self.randrange(12))]
        )

    def leagues(self) -> dict:
        names = self.choices(_COMPETITIONS, k=self.randrange(6))
        league_entries = [
            {"league": {"id": self.randrange(25), "name": name}} for name in names
        ]
        parameters = {
            "country": self.choice(["N", "S"]),
            "season": self.choice([*_SEASONS, 2023]),
        }
        return self.wrapped("leagues", league_entries) | {"parameters": parameters}

    def target(self, target_id: int) -> dict:
        name = self.choice([str, str.lower, str.upper])(self.choice(_COMPETITIONS))
        fields = {
            "country": self.choice("NNSn"),
            "league_name": name,
            "season": 2023 + target_id % 2,
        }
        return {"target_id": target_id, **self.with_nulls(fields)}

    def response(self, response_id: int) -> dict:
        endpoint = self.choice(["standings", "fixtures"] * 5 + ["Standings"])
        return {
            "response_id": response_id,
            "target_id": self.choice([*range(12), 77, None]),
            "endpoint": endpoint,
            "fetched_at": _DAYS[-1] + self.choice(_TIMES_OF_DAY),
            "http_status": self.choice([200] * 9 + [399, 400, None]),
            "body": self.text(
                self.fixtures() if endpoint == "fixtures" else self.standings()
            ),
        }

    def file_path(self, folder: str) -> str:
        timestamp = self.choice(
            [f"{self.instant():%Y%m%dT%H%M%SZ}"] * 6 + ["20240230T000000Z", "x"]
        )
        subject = self.choice(
            ["league_1", "övre serien", "a_season_2020", "", "a/_b", "1:1+%41"]
        )
        endpoint = self.choice([folder] * 9 + ["other"])
        season = self.choice([*_SEASONS, "23"])
        return f"raw/{folder}/{timestamp}_{endpoint}_{subject}_season_{season}.json"

    def raw_table(self, folder: str, make_document) -> list[dict]:
        rows = []
        for load_id in self.ids(150):
            landed_at = self.instant()
            raw_json = self.text(make_document())
            if (
                rows
                and rows[-1]["raw_data"] not in _MALFORMED_JSON
                and self.random() < 0.25
            ):
                landed_at = rows[-1]["landed_at"]
                raw_json = self.laid_out(json.loads(rows[-1]["raw_data"]))
            loaded_at = landed_at + timedelta(hours=2) + self.choice(_TIMES_OF_DAY)
            load_metadata = {
                "load_id": load_id,
                "landed_at": landed_at,
                "loaded_at": loaded_at,
            }
            rows.append(
                load_metadata
                | {"file_path": self.file_path(folder), "raw_data": raw_json}
            )
        return rows

    def archive(self, make_row) -> list[dict]:
        rows = []
        for row_id in self.ids(1500):
            snapshot_at = self.instant()
            load_delay = self.choice([-1, 1, 30]) * self.choice(_TIMES_OF_DAY)
            request_params = {
                "league_id": self.choice(_LEAGUES),
                "season": self.choice(_SEASONS),
            }
            row = {
                "row_id": row_id,
                "snapshot_at": snapshot_at,
                "loaded_at": snapshot_at + load_delay,
            }
            rows += [row | self.with_nulls(request_params | make_row())] * self.choice(
                [1] * 9 + [3]
            )
        self.shuffle(rows)
        return rows

    def standing_row(self) -> dict:
        count_columns = (
            prefix + outcome
            for prefix in ("", "home_", "away_")
            for outcome in ("wins", "draws", "losses")
        )
        return {
            column: self.randrange(3)
            for column in (*count_columns, "goals_for", "goals_against")
        } | {
            "country": self.choice("NS"),
            "competition_name": self.choice(_COMPETITIONS),
            "competition_season": self.choice([2020, 2022, 2023, 2024]),
            "rank": self.randint(1, 2),
            "team_id": self.choice(_TEAMS),
            "team_name": self.choice(_TEAM_NAMES),
            "points": self.choice([-1, 3, 3, 3, 7]),
            "goals_diff": self.choice([-2, 1, 1, 1]),
            "played": self.choice([-1, 0, 3, 3, 3, 3, 8, 16]),
            "form": self.choice(["", "WDL", "WWW", "wwl", "W-W?D", "DDLLW", "WD\n"]),
            "updated_at": self.choice(_DAYS),
        }

    def fixture_row(self) -> dict:
        score_columns = (
            "home_goals",
            "away_goals",
            "fulltime_home_goals",
            "fulltime_away_goals",
        )
        return {
            column: self.choice([0, 1] * 6 + [2, 2, -1]) for column in score_columns
        } | {
            "fixture_id": self.choice([0, self.randrange(400), self.randrange(400)]),
            "fixture_date": self.instant(),
            "status_short": self.choice(_STATUSES),
            "home_team_id": self.choice([*_TEAMS, 98]),
            "home_team_name": self.choice(_TEAM_NAMES),
            "away_team_id": self.choice([*_TEAMS, 98, 99]),
            "away_team_name": "Zeta",
            "competition_name": "Cup",
        }
