"""League tables computed from match results.

Matches are always aggregated per team before teams are compared, so a window partitioned by league
season has one row per team, regardless of the number of matches or snapshots.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    lead,
    nth_value,
    row_number,
    sort_array,
    when,
)

from pitchledger.config import LEAGUE_SEASON_KEY, POINTS_FOR_WIN, TEAM_SEASON_KEY
from pitchledger.functions.times import utc_date
from pitchledger.operators.joins import join_dimension
from pitchledger.operators.ranking import rank_within_group
from pitchledger.plans.archive import (
    is_league_match,
    is_pending,
    is_result,
    points_earned,
    team_games,
)
from pitchledger.sources.workspace import checkpoint

_RANKING_COLUMNS = ("points", "goals_diff", "goals_for")


def build_tables_from_results(results: DataFrame) -> DataFrame:
    """Build each league season's table, ranked by points, goal difference and goals scored."""
    totals = (
        team_games(results)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("played"),
            expr("count_if(goals_for > goals_against) as wins"),
            expr("count_if(goals_for = goals_against) as draws"),
            expr("count_if(goals_for < goals_against) as losses"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
            expr("sum(goals_for - goals_against) as goals_diff"),
            F.sum("points").alias("points"),
            expr("sum(if(venue = 'home', points, 0)) as home_points"),
            expr("sum(if(venue = 'away', points, 0)) as away_points"),
        )
    )
    rank = rank_within_group(LEAGUE_SEASON_KEY, *_RANKING_COLUMNS).alias("rank")
    return totals.select(*TEAM_SEASON_KEY, rank, *totals.drop(*TEAM_SEASON_KEY).columns)


def rank_with_head_to_head_tiebreak(results: DataFrame) -> DataFrame:
    """Rank teams by points, breaking ties on head-to-head results among the tied teams."""
    head_to_head = (
        team_games(results)
        .groupBy(*TEAM_SEASON_KEY, "opponent_id")
        .agg(
            F.sum("points").alias("won"),
            F.sum(points_earned("goals_against", "goals_for")).alias("given"),
            expr("sum(goals_for - goals_against) as margin"),
        )
    )
    # Summing the points conceded to an opponent gives that opponent's total, avoiding a self-join.
    team_total = F.sum("won").over(Window.partitionBy(*TEAM_SEASON_KEY))
    opponent_total = F.sum("given").over(
        Window.partitionBy(*LEAGUE_SEASON_KEY, "opponent_id")
    )
    totals = (
        head_to_head.withColumn("opponent_total", opponent_total)
        .withColumn("is_level", team_total == col("opponent_total"))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.sum("won").alias("points"),
            F.sum("margin").alias("goals_diff"),
            expr("sum(if(is_level, won, 0)) as tie_points"),
            expr("sum(if(is_level, margin, 0)) as tie_goals_diff"),
        )
    )
    rank = rank_within_group(
        LEAGUE_SEASON_KEY, "points", "tie_points", "tie_goals_diff", "goals_diff"
    )
    tied_teams = (
        count("*")
        .over(Window.partitionBy(*LEAGUE_SEASON_KEY, "points"))
        .alias("tied_teams")
    )
    return totals.withColumn("rank", rank).select(
        *TEAM_SEASON_KEY,
        "points",
        "goals_diff",
        tied_teams,
        "tie_points",
        "tie_goals_diff",
        "rank",
    )


def build_matchday_tables(results: DataFrame) -> DataFrame:
    """Build the full league table as of each UTC day on which the league had a match.

    A team's running totals are forward-filled until its next game, and matchdays before its first
    game are zero-filled. Each output row is generated exactly once.
    """
    stat_columns = ("played", "points", "goals_for", "goals_diff")
    daily_totals = checkpoint(
        team_games(results)
        .groupBy(*TEAM_SEASON_KEY, utc_date("fixture_date").alias("day"))
        .agg(
            count("*").alias("played"),
            F.sum("points").alias("points"),
            F.sum("goals_for").alias("goals_for"),
            expr("sum(goals_for - goals_against) as goals_diff"),
        )
    )
    # The collected array is bounded: at most one element per calendar day of the season.
    matchdays = sort_array(collect_set("day")).alias("matchdays")
    calendars = daily_totals.groupBy(*LEAGUE_SEASON_KEY).agg(matchdays)
    team_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("day")
    running_totals = daily_totals.withColumns(
        {
            **{name: F.sum(name).over(team_window) for name in stat_columns},
            "is_first": row_number().over(team_window) == 1,
            "next_day": lead("day").over(team_window),
        }
    )
    start = expr("if(is_first, 1, array_position(matchdays, day))")
    stop = expr("coalesce(array_position(matchdays, next_day), size(matchdays) + 1)")
    return (
        join_dimension(running_totals, calendars, LEAGUE_SEASON_KEY)
        .withColumn("matchday", explode(F.slice("matchdays", start, stop - start)))
        .selectExpr(
            *LEAGUE_SEASON_KEY,
            "matchday",
            "team_id",
            *(f"if(matchday >= day, {name}, 0) as {name}" for name in stat_columns),
        )
        .withColumn(
            "rank",
            rank_within_group([*LEAGUE_SEASON_KEY, "matchday"], *_RANKING_COLUMNS),
        )
    )


def compute_title_race_status(latest_fixtures: DataFrame) -> DataFrame:
    """Compute each team's maximum possible points and title status.

    ``state`` is ``out`` (eliminated), ``sure`` (clinched) or ``open``.
    """
    eligible_fixtures = latest_fixtures.filter(
        is_result() | (is_pending() & is_league_match())
    )
    teams = (
        team_games(eligible_fixtures.withColumn("is_pending", is_pending()))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            expr("sum(if(is_pending, 0, points)) as points"),
            count_if("is_pending").alias("remaining"),
        )
        .withColumn("max_points", col("points") + POINTS_FOR_WIN * col("remaining"))
    )
    league_window = (
        Window.partitionBy(*LEAGUE_SEASON_KEY)
        .orderBy(desc("max_points"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Only the team with the highest max_points can have clinched, so compare with the second highest.
    state = (
        when(F.max("points").over(league_window) > col("max_points"), "out")
        .when(col("points") > nth_value("max_points", 2).over(league_window), "sure")
        .otherwise("open")
    )
    return teams.withColumn("state", state)
