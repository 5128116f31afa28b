"""Incremental tables that are seeded from the archive once and then upserted from raw documents.

Each upsert writes only the changed keys in a single commit, so it is safe to interrupt and retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from pitchledger.config import LEAGUE_SEASON_KEY, TEAM_SEASON_KEY
from pitchledger.operators.joins import join_dimension
from pitchledger.operators.selection import filter_to_group_max, first_per_key
from pitchledger.operators.skew import hot_key_condition, estimate_num_partitions
from pitchledger.plans.archive import identified_standings, newest_fixtures
from pitchledger.plans.warehouse.staging import (
    FIXTURES,
    STANDINGS,
    latest_document_order,
)
from pitchledger.sources.tables import KeyedTable

_FIXTURE_STATE_COLUMNS = (
    "fixture_id",
    *LEAGUE_SEASON_KEY,
    "fixture_date",
    "status_short",
    "home_team_id",
    "away_team_id",
    "home_goals",
    "away_goals",
    "fulltime_home_goals",
    "fulltime_away_goals",
)
_LEAGUE_TABLE_COLUMNS = (
    *TEAM_SEASON_KEY,
    "team_name",
    "rank",
    "points",
    "played",
    "goals_diff",
)


def seed_fixture_state(table: KeyedTable, fixture_rows: DataFrame) -> None:
    """Seed ``table``, keyed by fixture, with each fixture's latest archived row."""
    latest_df = newest_fixtures(fixture_rows)
    table.replace(
        latest_df.selectExpr(
            *_FIXTURE_STATE_COLUMNS, "snapshot_at as seen_at", "'kept' as action"
        )
    )


def merge_fixture_state(table: KeyedTable, raw_fixtures: DataFrame) -> None:
    """Upsert fixtures that are new or have a document newer than the stored row.

    ``action`` records how each row was last written: ``kept`` from the seed, ``inserted`` or
    ``updated``.
    """
    staged_df = FIXTURES.only(*_FIXTURE_STATE_COLUMNS).flatten(raw_fixtures)
    valid_df = staged_df.filter("fixture_id is not null")
    latest_df = first_per_key(valid_df, ["fixture_id"], *latest_document_order())
    stored_df = table.read().selectExpr("fixture_id", "seen_at as stored_at")
    table.upsert(
        latest_df.join(stored_df, "fixture_id", "left")
        .filter("stored_at is null or landed_at > stored_at")
        .selectExpr(
            *_FIXTURE_STATE_COLUMNS,
            "landed_at as seen_at",
            "if(stored_at is null, 'inserted', 'updated') as action",
        )
    )


def seed_league_tables(table: KeyedTable, standing_rows: DataFrame) -> None:
    """Seed ``table``, keyed by league season, with the latest archived snapshot for each key."""
    valid_df = identified_standings(standing_rows)
    latest_df = filter_to_group_max(
        valid_df, LEAGUE_SEASON_KEY, "team_id", "snapshot_at", desc("row_id")
    )
    table.replace(
        latest_df.selectExpr(
            *_LEAGUE_TABLE_COLUMNS, "'archive' as source", "snapshot_at as as_of"
        )
    )


def refresh_league_tables(table: KeyedTable, raw_standings: DataFrame) -> None:
    """Fully overwrite each league season that has a document newer than its stored standings."""
    staged_df = identified_standings(
        STANDINGS.only(*_LEAGUE_TABLE_COLUMNS).flatten(raw_standings)
    )
    staged_df = staged_df.withColumn("recency", struct("landed_at", "load_id"))
    latest_df = filter_to_group_max(
        staged_df, LEAGUE_SEASON_KEY, "team_id", "recency", "position"
    )
    stored_df = (
        table.read().groupBy(*LEAGUE_SEASON_KEY).agg(F.max("as_of").alias("stored_at"))
    )
    table.upsert(
        join_dimension(latest_df, stored_df, LEAGUE_SEASON_KEY)
        .filter("stored_at is null or landed_at > stored_at")
        .selectExpr(*_LEAGUE_TABLE_COLUMNS, "'raw' as source", "landed_at as as_of")
    )


def seed_staged_fixtures(table: KeyedTable, fixture_rows: DataFrame) -> None:
    """Seed ``table``, keyed by league season, with the deduplicated archive rows."""
    snapshots_df = fixture_rows.select("row_id", *FIXTURES.columns)
    if num_partitions := estimate_num_partitions(snapshots_df):
        # Keep consecutive row IDs in the same partition, because such rows compress far better.
        snapshots_df = snapshots_df.withColumn(
            "_run", shiftright("row_id", 10)
        ).repartition(num_partitions, "_run")
    table.replace(
        snapshots_df.distinct()
        .drop("row_id", "_run")
        .withColumn("backfilled", lit(False))
    )


def backfill(table: KeyedTable, raw_fixtures: DataFrame, season: str) -> None:
    """Overwrite ``season`` for every league that has rows for it in the raw documents."""
    staged_df = FIXTURES.flatten(raw_fixtures)
    season_df = staged_df.filter(isnotnull("league_id") & (col("season") == season))
    table.upsert(
        season_df.select(*FIXTURES.columns).withColumn("backfilled", lit(True))
    )


def compute_league_season_counts(stored_fixtures: DataFrame) -> DataFrame:
    """Count rows and distinct fixtures per league season, and flag backfilled league seasons."""
    partition_cols = [*LEAGUE_SEASON_KEY, "fixture_id"]
    snapshots_df = stored_fixtures.select(*partition_cols, "backfilled")
    if num_partitions := estimate_num_partitions(snapshots_df):
        if (is_hot_key := hot_key_condition(snapshots_df, partition_cols)) is not None:
            snapshots_df = snapshots_df.withColumn(
                "_salt", when(is_hot_key, spark_partition_id())
            )
            partition_cols.append("_salt")
        snapshots_df = snapshots_df.repartition(num_partitions, *partition_cols)
    return snapshots_df.groupBy(*LEAGUE_SEASON_KEY).agg(
        count("*").alias("row_count"),
        count_distinct("fixture_id").alias("fixture_count"),
        bool_or("backfilled").alias("backfilled"),
    )
