"""Shared readers and base transformations for the snapshot archive.

The archive holds a snapshot of every poll, so a team or a fixture appears in it many times. These
functions deduplicate it to the current state before any downstream join or window.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    desc,
    desc_nulls_first,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from pitchledger.config import (
    FINISHED_STATUSES,
    LEAGUE_SEASON_KEY,
    PENDING_STATUSES,
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    TEAM_SEASON_KEY,
    UNPLAYED_STATUSES,
)
from pitchledger.functions.predicates import all_not_null
from pitchledger.operators.selection import first_per_key, first_per_key_repartitioned
from pitchledger.operators.skew import estimate_num_partitions
from pitchledger.operators.timeline import Timeline
from pitchledger.sources.catalog import (
    FIXTURE_ROWS,
    STANDING_ROWS,
    read_warehouse_settings,
)
from pitchledger.sources.tables import Table

TEAM_SNAPSHOT_TIMELINE = Timeline(TEAM_SEASON_KEY, "snapshot_at", ties=["row_id"])
FIXTURE_SNAPSHOT_TIMELINE = Timeline(["fixture_id"], "snapshot_at", ties=["row_id"])

LATEST_STANDING_ORDER = ("updated_at", "points", "goals_diff")

MATCH_COLUMNS = (
    *LEAGUE_SEASON_KEY,
    "fixture_date",
    "status_short",
    "home_team_id",
    "away_team_id",
    "fulltime_home_goals",
    "fulltime_away_goals",
)


def latest_snapshot_order() -> list[Column]:
    """Return the sort order for latest snapshot first, breaking ties by highest ``row_id``."""
    return [desc("snapshot_at"), desc("row_id")]


def is_finished() -> Column:
    """Whether the match has finished."""
    return col("status_short").isin(*FINISHED_STATUSES)


def is_pending() -> Column:
    """Whether the match is still to be played."""
    return col("status_short").isin(*PENDING_STATUSES)


def is_unplayed() -> Column:
    """Whether the match is pending or cancelled."""
    return col("status_short").isin(*UNPLAYED_STATUSES)


def is_league_match() -> Column:
    """Whether the fixture has a non-null league season key and two different teams."""
    return all_not_null(*LEAGUE_SEASON_KEY) & expr("home_team_id != away_team_id")


def is_result() -> Column:
    """Whether the fixture is a finished league match with a date and a full-time score."""
    has_score = expr("fulltime_home_goals >= 0 and fulltime_away_goals >= 0")
    return is_finished() & is_league_match() & isnotnull("fixture_date") & has_score


def match_outcome(home_goals_col: str, away_goals_col: str) -> Column:
    """Return ``HOME``, ``DRAW`` or ``AWAY`` from the goal columns, or null without a score."""
    return (
        when(expr(f"{home_goals_col} > {away_goals_col}"), "HOME")
        .when(expr(f"{home_goals_col} = {away_goals_col}"), "DRAW")
        .when(expr(f"{home_goals_col} < {away_goals_col}"), "AWAY")
    )


def points_earned(scored_col: str, conceded_col: str) -> Column:
    """Return the points a team earns from its goals scored and conceded."""
    return (
        when(expr(f"{scored_col} > {conceded_col}"), POINTS_FOR_WIN)
        .when(expr(f"{scored_col} = {conceded_col}"), POINTS_FOR_DRAW)
        .otherwise(0)
        .cast("bigint")
    )


def identified_standings(standing_rows: DataFrame) -> DataFrame:
    """Filter to rows with a non-null league, season and team."""
    return standing_rows.filter(all_not_null(*TEAM_SEASON_KEY))


def polled_standings(standing_rows: DataFrame) -> DataFrame:
    """Deduplicate on league season, team and snapshot, keeping the highest ``row_id``."""
    keys = [*TEAM_SEASON_KEY, "snapshot_at"]
    return first_per_key(identified_standings(standing_rows), keys, desc("row_id"))


def get_current_standings(standing_rows: DataFrame) -> DataFrame:
    """Return the latest row for each team in each league season."""
    return first_per_key(
        identified_standings(standing_rows), TEAM_SEASON_KEY, *latest_snapshot_order()
    )


def get_standings_by_games_played(standing_rows: DataFrame) -> DataFrame:
    """Return the latest row with non-null points per team season and number of games played."""
    valid_df = identified_standings(standing_rows).filter(
        "points is not null and played > 0"
    )
    return first_per_key(
        valid_df, [*TEAM_SEASON_KEY, "played"], *latest_snapshot_order()
    )


def get_latest_standing_per_team(
    standings: DataFrame, *tiebreakers: Column
) -> DataFrame:
    """Return each team's last updated standing across competitions, as the prediction mart does.

    Points and then goal difference break ties. Nulls sort first, so a row with a null
    ``updated_at`` takes precedence.
    """
    order_by = map(desc_nulls_first, LATEST_STANDING_ORDER)
    return first_per_key(standings, ["team_id"], *order_by, *tiebreakers)


def newest_fixtures(fixture_rows: DataFrame) -> DataFrame:
    """Return the latest row for each fixture, regardless of its status or validity."""
    keyed_df = fixture_rows.filter("fixture_id is not null")
    keys = ["fixture_id"]
    order_by = latest_snapshot_order()
    if num_partitions := estimate_num_partitions(fixture_rows):
        return first_per_key_repartitioned(
            keyed_df, num_partitions, keys, "row_id", *order_by
        )
    return first_per_key(keyed_df, keys, *order_by)


def to_matches(fixtures: DataFrame) -> DataFrame:
    """Select the match columns and derive the ``outcome`` from the full-time score, if any."""
    outcome = match_outcome("fulltime_home_goals", "fulltime_away_goals")
    return fixtures.select("fixture_id", *MATCH_COLUMNS, outcome.alias("outcome"))


def results(fixture_rows: DataFrame) -> DataFrame:
    """Return one match per fixture whose latest row is a valid result.

    There is no fallback to older rows: a match that was later withdrawn has no result.
    """
    return to_matches(newest_fixtures(fixture_rows).filter(is_result()))


def team_games(fixtures: DataFrame) -> DataFrame:
    """Explode each fixture into one row per team, scanning the input only once.

    Adds ``venue``, ``team_id``, ``opponent_id``, ``goals_for``, ``goals_against`` and ``points``.
    """
    team_structs = (
        struct(
            lit(side).alias("venue"),
            expr(f"{side}_team_id as team_id"),
            expr(f"{opponent}_team_id as opponent_id"),
            expr(f"fulltime_{side}_goals as goals_for"),
            expr(f"fulltime_{opponent}_goals as goals_against"),
        )
        for side, opponent in (("home", "away"), ("away", "home"))
    )
    games = fixtures.select("*", inline(array(*team_structs)))
    return games.withColumn("points", points_earned("goals_for", "goals_against"))


def read_current_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current standings from the archive in ``data_dir``."""
    return get_current_standings(STANDING_ROWS.read(spark, data_dir))


def read_latest_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest row for each fixture from the archive in ``data_dir``.

    A warehouse's materialized table is used as long as the archive's file list is unchanged.
    """
    fixture_rows = FIXTURE_ROWS.read(spark, data_dir)
    if read_warehouse_settings(spark, data_dir):
        table = _get_latest_fixtures_table(spark, data_dir)
        if (stored_hash := table.note()) and stored_hash == _hash_input_files(
            fixture_rows
        ):
            return table.read()
    return newest_fixtures(fixture_rows)


def write_latest_fixtures(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Materialize the table that ``read_latest_fixtures`` uses as a cache, and return its rows."""
    fixture_rows = FIXTURE_ROWS.read(spark, warehouse_dir)
    table = _get_latest_fixtures_table(spark, warehouse_dir)
    return table.replace(
        newest_fixtures(fixture_rows), note=_hash_input_files(fixture_rows)
    )


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the match results from the archive in ``data_dir``."""
    return to_matches(read_latest_fixtures(spark, data_dir).filter(is_result()))


def _get_latest_fixtures_table(spark: SparkSession, warehouse_dir: str) -> Table:
    return Table(spark, f"{warehouse_dir}/newest_fixtures")


def _hash_input_files(df: DataFrame) -> str | None:
    files = sorted(df.inputFiles())
    return sha256("\n".join(files).encode()).hexdigest() if files else None
