"""Build change histories from snapshots. Late-arriving rows are ordered by snapshot time."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    max_by,
    min_by,
    row_number,
    stack,
    struct,
    when,
)

from pitchledger.config import LEAGUE_SEASON_KEY, TEAM_SEASON_KEY
from pitchledger.functions.predicates import all_not_null
from pitchledger.functions.times import SECOND, to_micros, micros_between
from pitchledger.operators.selection import filter_to_group_max
from pitchledger.operators.timeline import Timeline
from pitchledger.plans.archive import (
    FIXTURE_SNAPSHOT_TIMELINE,
    TEAM_SNAPSHOT_TIMELINE,
    identified_standings,
)

_TRACKED_STANDING_COLUMNS = ("rank", "points", "played", "goals_diff")

# Fixture columns tracked for changes, mapped to their names in the change feed.
_TRACKED_FIXTURE_COLUMNS = {
    "fixture_date": "date",
    "status_short": "status",
    "home_goals": "home_goals",
    "away_goals": "away_goals",
}


def build_standing_versions(standing_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of unchanged snapshots of a standing."""

    def build_versions(timeline: Timeline, df: DataFrame) -> DataFrame:
        states = timeline.last_per_instant(df).withColumn(
            "line", struct(*_TRACKED_STANDING_COLUMNS)
        )
        version_starts = timeline.with_previous(states, "previous", "line").filter(
            "not line <=> previous"
        )
        return timeline.with_next(version_starts, "valid_to", "snapshot_at")

    return TEAM_SNAPSHOT_TIMELINE.run(
        build_versions, identified_standings(standing_rows)
    ).selectExpr(
        *TEAM_SEASON_KEY,
        "snapshot_at as valid_from",
        "valid_to",
        "valid_to is null as is_current",
        "line.*",
    )


def detect_fixture_changes(fixture_rows: DataFrame) -> DataFrame:
    """Return one row per snapshot in which a fixture's date, status or score changed."""

    def add_previous_state(timeline: Timeline, df: DataFrame) -> DataFrame:
        states = timeline.last_per_instant(df).withColumn(
            "state", struct(*_TRACKED_FIXTURE_COLUMNS)
        )
        return timeline.with_previous(
            states, "previous", struct("snapshot_at", "state")
        )

    change_cols = (
        col(f"{state_col}.{column}").alias(f"{prefix}_{name}")
        for column, name in _TRACKED_FIXTURE_COLUMNS.items()
        for prefix, state_col in (("old", "previous.state"), ("new", "state"))
    )
    return (
        FIXTURE_SNAPSHOT_TIMELINE.run(
            add_previous_state, fixture_rows.filter("fixture_id is not null")
        )
        .filter("state != previous.state")
        .select(
            "fixture_id",
            col("snapshot_at").alias("changed_at"),
            col("previous.snapshot_at").alias("previous_at"),
            *change_cols,
        )
    )


def summarize_rank_history(standing_rows: DataFrame) -> DataFrame:
    """Aggregate each team's rank history per league season, starting from its first game."""

    def add_previous_rank(timeline: Timeline, df: DataFrame) -> DataFrame:
        snapshot = struct("snapshot_at", "rank")
        return timeline.with_previous(
            timeline.last_per_instant(df), "previous", snapshot
        )

    ranked = identified_standings(standing_rows).filter(
        "rank is not null and played > 0"
    )
    elapsed_micros = micros_between("previous.snapshot_at", "snapshot_at")
    first_place_micros = when(col("previous.rank") == 1, elapsed_micros).otherwise(0)
    return (
        TEAM_SNAPSHOT_TIMELINE.run(add_previous_rank, ranked)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            min_by("rank", "snapshot_at").alias("first_rank"),
            max_by("rank", "snapshot_at").alias("last_rank"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
            expr("count_if(rank != previous.rank) as rank_changes"),
            expr("greatest(max(previous.rank - rank), 0) as biggest_climb"),
            floor(F.sum(first_place_micros) / to_micros(SECOND)).alias(
                "seconds_on_top"
            ),
        )
    )


def build_team_name_history(
    standing_rows: DataFrame, fixture_rows: DataFrame
) -> DataFrame:
    """Return each team's distinct names, with first and last seen times and a current flag."""
    stacked_teams = stack(
        lit(2), "home_team_id", "home_team_name", "away_team_id", "away_team_name"
    )
    fixture_names = fixture_rows.select(
        stacked_teams.alias("team_id", "team_name"), "snapshot_at"
    )
    names = (
        fixture_names.unionByName(standing_rows.select(*fixture_names.columns))
        .filter(all_not_null("team_id", "team_name"))
        .groupBy("team_id", "team_name")
        .agg(
            F.min("snapshot_at").alias("first_seen"),
            F.max("snapshot_at").alias("last_seen"),
        )
    )
    recency_window = Window.partitionBy("team_id").orderBy(
        desc("last_seen"), desc("first_seen"), "team_name"
    )
    return names.withColumn("is_current", row_number().over(recency_window) == 1)


def get_standings_as_of(standing_rows: DataFrame, as_of: datetime) -> DataFrame:
    """Return each league season's latest snapshot that was both taken and loaded by ``as_of``."""
    available_df = identified_standings(standing_rows).filter(
        (col("snapshot_at") <= as_of) & (col("loaded_at") <= as_of)
    )
    latest_df = filter_to_group_max(
        available_df, LEAGUE_SEASON_KEY, "team_id", "snapshot_at", desc("row_id")
    )
    return latest_df.select(
        *TEAM_SEASON_KEY, "team_name", *_TRACKED_STANDING_COLUMNS, "snapshot_at"
    )
