"""Resolve configured league names to ids and plan the API requests for an ingestion run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from pitchledger.config import FEEDS, Feed
from pitchledger.functions import envelope
from pitchledger.functions.fields import to_integer
from pitchledger.functions.names import snapshot_name
from pitchledger.functions.predicates import all_not_null
from pitchledger.operators.joins import join_dimension
from pitchledger.operators.selection import first_per_key
from pitchledger.sources.workspace import checkpoint

_LEAGUE_LIST_SCHEMA = "array<struct<league: struct<id: string, name: string>>>"


def parse_league_lists(raw_leagues_df: DataFrame) -> DataFrame:
    """Return one row per accepted league list, keeping only the ``leagues`` that have an id."""
    entry_sql = f"struct({to_integer('one.league.id')} as id, one.league.name as name)"
    entries = expr(
        f"transform({envelope.value_sql('response', _LEAGUE_LIST_SCHEMA)}, one -> {entry_sql})"
    )
    return (
        raw_leagues_df.select(
            "load_id", "landed_at", envelope.parse_document("raw_data")
        )
        .filter(envelope.verdict() == envelope.ACCEPTED)
        .select(
            "load_id",
            "landed_at",
            envelope.value("parameters.country").alias("country"),
            envelope.value("parameters.season").alias("season"),
            F.filter(entries, lambda league: league["id"].isNotNull()).alias("leagues"),
        )
    )


def resolve_targets(targets_df: DataFrame, raw_leagues_df: DataFrame) -> DataFrame:
    """Look up each target's league name in the latest list for its country and season.

    The first case-insensitive match provides ``league_id``. An unmatched target gets an ``outcome``
    of ``not_found`` or ``no_list`` and a ``failure`` message, and does not block other targets.
    """
    lists_df = parse_league_lists(raw_leagues_df).filter(
        all_not_null("country", "season")
    )
    latest_df = first_per_key(
        lists_df, ["country", "season"], desc("landed_at"), desc("load_id")
    )
    joined_df = join_dimension(
        targets_df.withColumn("season_text", col("season").cast("string")),
        latest_df.selectExpr("country", "season", "load_id as list_load_id", "leagues"),
        {"country": "country", "season_text": "season"},
    )
    matches = F.filter(
        "leagues", lambda league: lower(league["name"]) == lower("league_name")
    )
    outcome = (
        when(isnotnull("league_id"), "resolved")
        .when(isnotnull("list_load_id"), "not_found")
        .otherwise("no_list")
    )
    message = format_string(
        "No id for league '%s' (country '%s', season %s)",
        "league_name",
        "country",
        "season",
    )
    return (
        joined_df.withColumn("league_id", get(matches, 0)["id"])
        .withColumns(
            {"outcome": outcome, "failure": when(isnull("league_id"), message)}
        )
        .drop("season_text", "leagues")
    )


def plan_requests(
    resolved_targets_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return one request per resolved target and feed, including its output snapshot name."""
    feed_structs = (
        struct(
            lit(feed.endpoint).alias("endpoint"),
            lit(feed.status_filter).cast("string").alias("status_filter"),
            lit(feed.folder).alias("folder"),
        )
        for feed in feeds
    )
    name = snapshot_name(col("folder"), col("league_name"), col("season"))
    return (
        resolved_targets_df.filter("league_id is not null")
        .select("*", inline(array(*feed_structs)))
        .select(
            "target_id",
            "endpoint",
            "league_id",
            "season",
            "status_filter",
            "folder",
            name.alias("snapshot_name"),
        )
    )


def build_league_catalog(raw_leagues_df: DataFrame) -> DataFrame:
    """Return one row per league with its latest name and the number of other leagues sharing it."""
    entries_df = parse_league_lists(raw_leagues_df).select(
        "load_id",
        "landed_at",
        "country",
        expr(to_integer("season")).alias("season"),
        posexplode_outer("leagues").alias("position", "league"),
    )
    recency = struct("landed_at", "load_id", -col("position"))
    leagues_df = checkpoint(
        entries_df.filter("league is not null")
        .groupBy(col("league.id").alias("league_id"))
        .agg(
            max_by("league.name", recency).alias("league_name"),
            max_by("country", recency).alias("country"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.max("landed_at").alias("last_listed_at"),
        )
        .withColumn("lower_name", lower("league_name"))
    )
    name_counts_df = (
        leagues_df.filter("lower_name is not null")
        .groupBy("lower_name")
        .agg((count("*") - 1).alias("namesakes"))
    )
    return (
        join_dimension(leagues_df, name_counts_df, ["lower_name"])
        .drop("lower_name")
        .fillna(0, "namesakes")
    )
