"""Data quality checks for archived fixtures, mainly for issues affecting the prediction mart."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from pitchledger.functions.predicates import all_not_null
from pitchledger.functions.times import to_micros, micros_between
from pitchledger.operators.joins import join_dimension
from pitchledger.operators.timeline import Timeline
from pitchledger.plans.archive import (
    FIXTURE_SNAPSHOT_TIMELINE,
    is_finished,
    is_pending,
    is_unplayed,
    match_outcome,
)
from pitchledger.plans.warehouse.marts import unplayed_fixtures


def find_duplicate_mart_fixtures(fixture_rows: DataFrame) -> DataFrame:
    """Find fixtures with multiple rows in the prediction mart and flag which fields differ."""

    def has_multiple_values(*columns: str) -> Column:
        return F.min(struct(*columns)) != F.max(struct(*columns))

    return (
        unplayed_fixtures(fixture_rows.filter("fixture_id is not null"))
        .groupBy("fixture_id")
        .agg(
            count("*").alias("versions"),
            has_multiple_values("fixture_date").alias("date_differs"),
            has_multiple_values("home_team_id", "away_team_id").alias("teams_differ"),
            has_multiple_values(
                "home_team_name", "away_team_name", "competition_name"
            ).alias("names_differ"),
        )
        .filter("versions > 1")
    )


def find_stale_fixtures(
    fixture_rows: DataFrame, grace_period: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find fixtures once listed as unplayed that are now ``finished`` or ``overdue``.

    A fixture is overdue if it is still pending more than ``grace_period`` after kick-off, as of
    the archive's latest snapshot.
    """
    latest_state = max_by(
        struct("status_short", "fixture_date"), struct("snapshot_at", "row_id")
    )
    last_unplayed_at = F.max(when(is_unplayed(), col("snapshot_at")))
    as_of = fixture_rows.select(F.max("snapshot_at")).scalar()
    is_overdue = is_pending() & (
        micros_between("fixture_date", as_of) > to_micros(grace_period)
    )
    return (
        fixture_rows.filter("fixture_id is not null")
        .groupBy("fixture_id")
        .agg(latest_state.alias("newest"), last_unplayed_at.alias("last_unplayed_at"))
        .select("fixture_id", "newest.*", "last_unplayed_at")
        .withColumn(
            "reason", when(is_finished(), "finished").when(is_overdue, "overdue")
        )
        .filter(all_not_null("last_unplayed_at", "reason"))
        .selectExpr(
            "fixture_id",
            "reason",
            "status_short as latest_status",
            "fixture_date as latest_date",
            "last_unplayed_at",
        )
    )


def find_teams_without_standings(
    fixture_rows: DataFrame, standing_rows: DataFrame
) -> DataFrame:
    """Find teams that have fixtures but no standings, with counts and first and last seen times."""
    appearances = (
        fixture_rows.groupBy("fixture_id", "home_team_id", "away_team_id")
        .agg(
            bool_or(is_unplayed()).alias("unplayed"),
            F.min("snapshot_at").alias("first_seen"),
            F.max("snapshot_at").alias("last_seen"),
        )
        .withColumn("team_id", explode(array("home_team_id", "away_team_id")))
        .filter("team_id is not null")
    )
    teams_with_standings = standing_rows.select("team_id").distinct()
    return (
        join_dimension(appearances, teams_with_standings, ["team_id"], "left_anti")
        .groupBy("team_id")
        .agg(
            count_distinct("fixture_id").alias("fixtures"),
            expr("count(distinct if(unplayed, fixture_id, null)) as unplayed_fixtures"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_corrected_scores(fixture_rows: DataFrame) -> DataFrame:
    """Find finished matches that were reported with more than one distinct full-time score."""

    def find_score_changes(timeline: Timeline, df: DataFrame) -> DataFrame:
        with_previous_score = timeline.with_previous(
            timeline.without_copies(df), "previous", "score"
        )
        return with_previous_score.filter("score != previous")

    score = expr(
        "struct(fulltime_home_goals as home, fulltime_away_goals as away) as score"
    )
    score_snapshots = fixture_rows.filter(
        is_finished()
        & all_not_null("fixture_id", "fulltime_home_goals", "fulltime_away_goals")
    ).select("fixture_id", "snapshot_at", "row_id", score)
    sort_key = struct("snapshot_at", "row_id")
    # The sets hold only distinct scores, so they stay small however many snapshots a match has.
    distinct_scores = array_union(collect_set("previous"), collect_set("score"))
    return (
        FIXTURE_SNAPSHOT_TIMELINE.run(find_score_changes, score_snapshots)
        .groupBy("fixture_id")
        .agg(
            size(distinct_scores).alias("seen"),
            min_by("previous", sort_key).alias("first"),
            max_by("score", sort_key).alias("last"),
            F.max("snapshot_at").alias("last_changed_at"),
        )
        .selectExpr(
            "fixture_id",
            "bigint(seen) as scores_seen",
            "first.home as first_home",
            "first.away as first_away",
            "last.home as last_home",
            "last.away as last_away",
            "last_changed_at",
        )
        .withColumn(
            "outcome_changed",
            match_outcome("first_home", "first_away")
            != match_outcome("last_home", "last_away"),
        )
    )
