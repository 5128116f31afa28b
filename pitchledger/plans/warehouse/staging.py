"""Flatten raw documents into typed rows, with one parse per document and no shuffle.

Staging does not clean the data. Duplicates are kept, a null element produces a row of nulls, and
documents that report errors are processed like any other.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, isnotnull, posexplode, struct, when

from pitchledger.config import LEAGUE_SEASON_KEY
from pitchledger.functions import envelope
from pitchledger.functions.fields import Field, build_struct_ddl
from pitchledger.operators.joins import union_with_label

_LINEAGE_COLUMNS = ("load_id", "landed_at", "loaded_at")


@dataclass(frozen=True)
class StagingModel:
    """A staging model definition: the JSON array to explode and the path of each column."""

    name: str
    list_path: str
    element_fields: tuple[Field, ...]
    document_fields: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names of the published view."""
        return [
            *LEAGUE_SEASON_KEY,
            *(f.name for f in self.document_fields + self.element_fields),
        ]

    def only(self, *columns: str) -> Self:
        """Return a copy of the model with only the given fields, to avoid decoding the others.

        Catalyst cannot prune them itself, because an array is decoded by a single expression.
        """
        return replace(
            self,
            element_fields=tuple(f for f in self.element_fields if f.name in columns),
            document_fields=tuple(f for f in self.document_fields if f.name in columns),
        )

    def flatten(self, raw_df: DataFrame, strict: bool = False) -> DataFrame:
        """Flatten ``raw_df`` into staged rows with lineage columns and their array ``position``.

        A value that cannot be cast becomes null. With ``strict``, it instead fails any query that
        reads its row.
        """
        return self.flatten_parsed(
            raw_df.select(*_LINEAGE_COLUMNS, envelope.parse_document("raw_data")),
            strict,
        )

    def flatten_parsed(self, parsed_df: DataFrame, strict: bool = False) -> DataFrame:
        """Like ``flatten``, but for rows that already have a parsed ``document`` column."""
        exploded_df = self._untyped(parsed_df, _LINEAGE_COLUMNS).filter(
            self._check(strict)
        )
        return exploded_df.selectExpr(*_LINEAGE_COLUMNS, "position", *self._typed())

    def sql(self, raw_query: str, strict: bool = False) -> str:
        """Build the staging SQL over ``raw_query``. A view of it reflects changes to the raw table."""
        query = f"SELECT {envelope.parse_document_sql('raw_data')} FROM ({raw_query})"
        for columns in self._steps(carried=()):
            query = f"SELECT {', '.join(columns)} FROM ({query})"
        return f"SELECT {', '.join(self._typed())} FROM ({query}) WHERE {self._check(strict)}"

    def unreadable_values(self, raw_df: DataFrame) -> DataFrame:
        """Return the values that fail strict staging. Document-level ones have a null ``position``."""
        document_columns = [field.name for field in self.document_fields]
        failure_exprs = (
            f"{field.unreadable(leaf)} as {field.name}"
            for field, leaf in self._fallible()
        )
        is_element_field = ~col("column_name").isin(document_columns)
        return (
            self._untyped(
                raw_df.select("load_id", envelope.parse_document("raw_data")),
                ["load_id"],
            )
            .selectExpr("load_id", "position", *failure_exprs)
            .unpivot(["load_id", "position"], None, "column_name", "raw_value")
            .filter(
                isnotnull("raw_value") & (is_element_field | (col("position") == 0))
            )
            .withColumn(
                "position", when(is_element_field, col("position").cast("bigint"))
            )
        )

    def _steps(self, carried: Sequence[str]) -> list[list[str]]:
        """Return two projections: one extracts document-level fields, the next explodes the array."""
        document_exprs = {
            f.name: envelope.value_sql(f.path, f.leaf_type)
            for f in self.document_fields
        }
        aliased_exprs = (f"{expr} as {name}" for name, expr in document_exprs.items())
        array_expr = envelope.value_sql(
            self.list_path, f"array<{build_struct_ddl(self.element_fields)}>"
        )
        return [
            [
                *carried,
                envelope.DOCUMENT_COLUMN,
                *envelope.league_season_sql(),
                *aliased_exprs,
            ],
            [
                *carried,
                *LEAGUE_SEASON_KEY,
                *document_exprs,
                f"posexplode({array_expr}) as (position, element)",
            ],
        ]

    def _untyped(self, parsed_df: DataFrame, carried: Sequence[str]) -> DataFrame:
        document_exprs, element_exprs = self._steps(carried)
        return parsed_df.selectExpr(*document_exprs).selectExpr(*element_exprs)

    def _leaves(self) -> list[tuple[Field, str]]:
        document_leaves = [(field, field.name) for field in self.document_fields]
        return document_leaves + [
            (field, field.leaf("element")) for field in self.element_fields
        ]

    def _fallible(self) -> list[tuple[Field, str]]:
        return [
            (field, leaf) for field, leaf in self._leaves() if field.type != "string"
        ]

    def _typed(self) -> list[str]:
        return [
            *LEAGUE_SEASON_KEY,
            *(f"{f.typed(leaf)} as {f.name}" for f, leaf in self._leaves()),
        ]

    def _check(self, strict: bool) -> str:
        """Build a SQL predicate that keeps every row, but raises on a cast failure if ``strict``."""
        if not strict or not self._fallible():
            return "true"
        error_messages = ", ".join(
            f"'Cannot read {field.name} as {field.type}: ' || {field.unreadable(leaf)}"
            for field, leaf in self._fallible()
        )
        return f"forall(array({error_messages}), text -> text is null or raise_error(text))"


# Staging columns and their JSON paths in the feed.
STANDINGS = StagingModel(
    name="stg_standings",
    list_path="response[0].league.standings[0]",
    document_fields=(
        Field("country", "response[0].league.country", "string"),
        Field("competition_name", "response[0].league.name", "string"),
        Field("competition_season", "response[0].league.season", "bigint"),
    ),
    element_fields=(
        Field("rank", "rank", "bigint"),
        Field("team_id", "team.id", "bigint"),
        Field("team_name", "team.name", "string"),
        Field("points", "points", "bigint"),
        Field("goals_diff", "goalsDiff", "bigint"),
        Field("played", "all.played", "bigint"),
        Field("wins", "all.win", "bigint"),
        Field("draws", "all.draw", "bigint"),
        Field("losses", "all.lose", "bigint"),
        Field("goals_for", "all.goals.for", "bigint"),
        Field("goals_against", "all.goals.against", "bigint"),
        Field("home_wins", "home.win", "bigint"),
        Field("home_draws", "home.draw", "bigint"),
        Field("home_losses", "home.lose", "bigint"),
        Field("away_wins", "away.win", "bigint"),
        Field("away_draws", "away.draw", "bigint"),
        Field("away_losses", "away.lose", "bigint"),
        Field("form", "form", "string"),
        Field("updated_at", "update", "timestamp"),
    ),
)

FIXTURES = StagingModel(
    name="stg_fixtures",
    list_path="response",
    element_fields=(
        Field("fixture_id", "fixture.id", "bigint"),
        Field("fixture_date", "fixture.date", "timestamp"),
        Field("status_short", "fixture.status.short", "string"),
        Field("home_team_id", "teams.home.id", "bigint"),
        Field("home_team_name", "teams.home.name", "string"),
        Field("away_team_id", "teams.away.id", "bigint"),
        Field("away_team_name", "teams.away.name", "string"),
        Field("home_goals", "goals.home", "bigint"),
        Field("away_goals", "goals.away", "bigint"),
        Field("fulltime_home_goals", "score.fulltime.home", "bigint"),
        Field("fulltime_away_goals", "score.fulltime.away", "bigint"),
        Field("competition_name", "league.name", "string"),
    ),
)

GROUP_NAME = Field("group_name", "group", "string")
GROUP_FIELDS = (
    GROUP_NAME,
    Field("team_id", "team.id", "bigint"),
    Field("rank", "rank", "bigint"),
    Field("points", "points", "bigint"),
    Field("played", "all.played", "bigint"),
    Field("home_goals_for", "home.goals.for", "bigint"),
    Field("away_goals_for", "away.goals.for", "bigint"),
    Field("description", "description", "string"),
)


def latest_document_order() -> list[Column]:
    """Return the tie-break order for staged rows: latest document, then lowest array position."""
    return [desc("landed_at"), desc("load_id"), asc("position")]


def recency(*leading_columns: Column | str) -> Column:
    """Build a sort key that is greatest for the first row of the latest document.

    Any ``leading_columns`` take precedence in the comparison.
    """
    return struct(
        *leading_columns, "landed_at", "load_id", (-col("position")).alias("earliness")
    )


def flatten_all_groups(
    raw_standings: DataFrame, fields: Sequence[Field] = GROUP_FIELDS
) -> DataFrame:
    """Flatten every group of every response. ``STANDINGS`` reads only the first of each."""
    groups_ddl = f"array<array<{build_struct_ddl(fields)}>>"
    responses = envelope.value(
        "response",
        f"array<struct<league: struct<name: string, standings: {groups_ddl}>>>",
    )
    return (
        raw_standings.select(
            "load_id", "landed_at", envelope.parse_document("raw_data")
        )
        .select("*", *envelope.league_season())
        .select("*", posexplode(responses).alias("response_index", "answer"))
        .withColumn("competition_name", col("answer.league.name"))
        .select(
            "*", posexplode("answer.league.standings").alias("group_index", "members")
        )
        .select("*", posexplode("members").alias("position", "element"))
        .select(
            "load_id",
            "landed_at",
            *(
                col(name).cast("bigint")
                for name in ("response_index", "group_index", "position")
            ),
            *LEAGUE_SEASON_KEY,
            "competition_name",
            *(field.read("element") for field in fields),
        )
    )


def find_cast_failures(raw_standings: DataFrame, raw_fixtures: DataFrame) -> DataFrame:
    """Return the values that cannot be cast in either staging model, labelled by ``model``."""
    return union_with_label(
        "model",
        {
            STANDINGS.name: STANDINGS.unreadable_values(raw_standings),
            FIXTURES.name: FIXTURES.unreadable_values(raw_fixtures),
        },
    )
