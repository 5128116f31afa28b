"""League analysis jobs that read from the source catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from pitchledger.plans.archive import (
    get_latest_standing_per_team,
    read_current_standings,
    read_latest_fixtures,
    read_results,
)
from pitchledger.plans.leagues import matches, standings, tables
from pitchledger.sources.catalog import STANDING_ROWS
from pitchledger.sources.tables import Table
from pitchledger.sources.workspace import resolve_output_dir


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fixture polls to one result per finished match.

    Only the latest row per fixture is used, so corrections apply and withdrawn results are dropped.
    Outcome and points use the score after normal time. All result analyses build on these rows.
    """
    return matches.with_points(read_results(spark, data_dir))


def latest_standing_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived standing that predictions would use for each team.

    This is the most recently updated standing across all competitions. A row with a null update
    time takes precedence over all others, which can explain unexpected predictions.
    """
    return get_latest_standing_per_team(
        STANDING_ROWS.read(spark, data_dir), desc("row_id")
    ).select(
        "team_id",
        "row_id",
        "league_id",
        "season",
        "team_name",
        "rank",
        "points",
        "goals_diff",
        "played",
        "form",
        "updated_at",
    )


def team_performance_all_leagues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``mart_all_leagues``, the performance mart covering every league and season.

    Leagues are keyed by id rather than by name, and each is reported as of its own latest update
    time.
    """
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/mart_all_leagues")
    return table.replace(
        standings.compute_all_league_performance(STANDING_ROWS.read(spark, data_dir))
    )


def table_from_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every league table from the match results alone.

    This is independent of the feed's standings and also covers competitions that have none. Teams
    are ranked by points, goal difference and goals scored; teams tied on all three share a rank.
    """
    return tables.build_tables_from_results(read_results(spark, data_dir))


def table_head_to_head_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every league table using head-to-head results to break ties on points.

    Many leagues use this tiebreaker. Head-to-head points, then head-to-head goal difference, take
    precedence over overall goal difference. The rule is applied once, not recursively to teams that
    remain tied.
    """
    return tables.rank_with_head_to_head_tiebreak(read_results(spark, data_dir))


def table_after_each_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league table as of every day on which the league played.

    Every team has a row for every matchday, with zeros before its first game, so the result can be
    charted without filling gaps.
    """
    return tables.build_matchday_tables(read_results(spark, data_dir))


def title_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the teams that are eliminated from the title race or have clinched the title.

    ``max_points`` assumes that a team wins all its listed pending fixtures. A tie on points is not
    decisive, so ``state`` stays ``open`` in that case.
    """
    return tables.compute_title_race_status(read_latest_fixtures(spark, data_dir))


def top_scoring_teams(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """List the highest-scoring teams per country and season.

    Goals are summed across league and cup competitions. All teams tied for a place are included.
    """
    return standings.rank_top_scoring_teams(
        read_current_standings(spark, data_dir), places
    )


def form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's teams by their recent form.

    ``places_gained`` is positive when a team ranks higher on form than in the league table.
    ``current_run`` is the length of its current streak of identical outcomes.
    """
    return standings.rank_by_form(read_current_standings(spark, data_dir))


def season_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's league, rank and points per game with those of its next season.

    A team's league is the competition in which it played the most games. ``move`` is ``moved``
    after a promotion or relegation, ``stayed`` if the league is unchanged, and ``absent`` if the
    team has no standing in the next season.
    """
    return standings.transitions(read_current_standings(spark, data_dir))


def schedule_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's past and remaining strength of schedule.

    An opponent's strength is its current points per game. A team with weak past opponents and
    strong remaining ones is likely to finish below its current position.
    """
    return standings.compute_opponent_strength(
        read_current_standings(spark, data_dir), read_latest_fixtures(spark, data_dir)
    )


def approx_points_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of points by number of games played.

    The percentiles cover all leagues and serve as benchmarks for individual teams.
    """
    return standings.compute_points_benchmarks(STANDING_ROWS.read(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str, games: int = 5) -> DataFrame:
    """Compute each team's rolling form, goals and rest days before every match.

    Returns two rows per result, across all competitions. The window excludes the current match, so
    the values can be used as prediction features without target leakage.
    """
    return matches.compute_pre_match_form(read_results(spark, data_dir), games)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest streaks and its current streak.

    Winning, unbeaten and losing streaks span competitions and seasons.
    """
    return matches.compute_streaks(read_results(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time head-to-head record for every pair of teams that have met.

    Returns one row per pair, with the smaller id as ``team_a``, including the date and winner of
    their latest match.
    """
    return matches.compute_head_to_head_records(read_results(spark, data_dir))


def home_advantage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure home advantage and scoring per league and season, with subtotals.

    ``level`` is the aggregation level: league season, league, season or grand total. Subtotals
    weight each match equally, rather than each league.
    """
    return matches.home_advantage(read_results(spark, data_dir))


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each full-time score occurs in each league.

    Counts cover all seasons and include each score's share of league matches and frequency rank.
    """
    return matches.count_scorelines(read_results(spark, data_dir))
