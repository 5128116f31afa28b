"""Statistics computed from match results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct

from pitchledger.config import LEAGUE_SEASON_KEY
from pitchledger.functions.times import utc_date
from pitchledger.operators.ranking import rank_within_group
from pitchledger.operators.timeline import Timeline
from pitchledger.plans.archive import points_earned, team_games
from pitchledger.sources.workspace import checkpoint

_TEAM_RESULTS_TIMELINE = Timeline(["team_id"], "fixture_date", ties=["fixture_id"])

# Each streak type is named by the outcome letters that extend it, e.g. "WD" for unbeaten.
_STREAK_TYPES = ("W", "D", "L", "WD")


def _get_team_game_outcomes(results_df: DataFrame) -> DataFrame:
    """Return ``team_games`` with a W/D/L ``letter`` column, checkpointing the input for reuse."""
    letter = F.expr(
        "if(goals_for > goals_against, 'W', if(goals_for = goals_against, 'D', 'L'))"
    )
    scores_df = checkpoint(
        results_df.drop(*LEAGUE_SEASON_KEY, "status_short", "outcome")
    )
    return team_games(scores_df).withColumn("letter", letter)


def with_points(results_df: DataFrame) -> DataFrame:
    """Add the points earned by the home and away teams to each result."""
    return results_df.withColumns(
        {
            "home_points": points_earned("fulltime_home_goals", "fulltime_away_goals"),
            "away_points": points_earned("fulltime_away_goals", "fulltime_home_goals"),
        }
    )


def compute_pre_match_form(results_df: DataFrame, games: int = 5) -> DataFrame:
    """Summarize each team's last ``games`` results before each match, across all competitions."""
    sum_cols = ("points", "goals_for", "goals_against")
    game_struct = struct("letter", *sum_cols, utc_date("fixture_date").alias("day"))
    games_df = _get_team_game_outcomes(results_df).withColumn("game", game_struct)

    def add_recent_games(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.with_recent(df, "recent", "game", games)

    return _TEAM_RESULTS_TIMELINE.run(add_recent_games, games_df).selectExpr(
        "fixture_id",
        "team_id",
        "venue",
        "bigint(size(recent)) as games",
        "array_join(recent.letter, '') as form",
        *(
            f"aggregate(recent.{name}, 0L, (sum, one) -> sum + one) as {name}"
            for name in sum_cols
        ),
        "bigint(datediff(game.day, get(recent, 0).day)) as rest_days",
    )


def compute_streaks(results_df: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its current streak.

    Uses the gaps-and-islands pattern: the running count of streak-breaking games is constant
    within a streak, so it serves as the streak id.
    """
    break_flags = {
        f"breaks_{k}": (~col("letter").isin(*k)).cast("int") for k in _STREAK_TYPES
    }
    streak_ids = array(
        *(
            struct(lit(k).alias("kind"), col(f"breaks_{k}").alias("run"))
            for k in _STREAK_TYPES
        )
    )

    def add_running_counts(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.with_running_totals(df, {**break_flags, "number": lit(1)})

    streaks_df = (
        _TEAM_RESULTS_TIMELINE.run(
            add_running_counts, _get_team_game_outcomes(results_df)
        )
        .select("team_id", "letter", "number", inline(streak_ids))
        .filter("contains(kind, letter)")
        .groupBy("team_id", "kind", "run")
        .agg(count("*").alias("length"), F.max("number").alias("last_game"))
    )
    recency = F.expr("if(length(kind) = 1, last_game, null)")
    return streaks_df.groupBy("team_id").agg(
        F.max("last_game").alias("games"),
        F.expr("max(if(kind = 'W', length, 0)) as longest_winning"),
        F.expr("max(if(kind = 'WD', length, 0)) as longest_unbeaten"),
        F.expr("max(if(kind = 'L', length, 0)) as longest_losing"),
        max_by("kind", recency).alias("current_outcome"),
        max_by("length", recency).alias("current_length"),
    )


def compute_head_to_head_records(results_df: DataFrame) -> DataFrame:
    """Compute the record of each pair of teams that have met, with the smaller id as ``team_a``."""
    winner = F.expr("""case when goals_for > goals_against then team_id
        when goals_for < goals_against then opponent_id end""")
    return (
        team_games(results_df)
        .filter("team_id < opponent_id")
        .groupBy("team_id", "opponent_id")
        .agg(
            count("*").alias("games"),
            F.expr("count_if(goals_for > goals_against) as a_wins"),
            F.expr("count_if(goals_for = goals_against) as draws"),
            F.expr("count_if(goals_for < goals_against) as b_wins"),
            F.sum("goals_for").alias("a_goals"),
            F.sum("goals_against").alias("b_goals"),
            F.max("fixture_date").alias("last_date"),
            max_by(winner, struct("fixture_date", "fixture_id")).alias("last_winner"),
        )
        .withColumnsRenamed({"team_id": "team_a", "opponent_id": "team_b"})
    )


def home_advantage(results_df: DataFrame) -> DataFrame:
    """Aggregate outcomes and goals per league season, with league, season and grand totals."""
    agg_exprs = {
        "matches": "count(*)",
        "home_wins": "count_if(outcome = 'HOME')",
        "draws": "count_if(outcome = 'DRAW')",
        "away_wins": "count_if(outcome = 'AWAY')",
        "home_goals": "sum(fulltime_home_goals)",
        "away_goals": "sum(fulltime_away_goals)",
    }
    # Pre-aggregate before the cube, which expands each input row into four.
    return (
        results_df.groupBy(*LEAGUE_SEASON_KEY)
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
        .cube(*LEAGUE_SEASON_KEY)
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .selectExpr(
            """if(league_id is null,
                if(season is null, 'all', 'season'),
                if(season is null, 'league', 'league_season')) as level""",
            *LEAGUE_SEASON_KEY,
            "matches",
            "home_wins",
            "draws",
            "away_wins",
            "home_wins / matches as home_win_share",
            "(home_goals + away_goals) / matches as goals_per_match",
            "(home_goals - away_goals) / matches as home_goal_edge",
        )
    )


def count_scorelines(results_df: DataFrame) -> DataFrame:
    """Count how often each full-time score occurs in each league."""
    counts_df = results_df.groupBy(
        "league_id",
        col("fulltime_home_goals").alias("home_goals"),
        col("fulltime_away_goals").alias("away_goals"),
    ).agg(count("*").alias("matches"))
    return counts_df.withColumns(
        {
            "share": col("matches")
            / F.sum("matches").over(Window.partitionBy("league_id")),
            "frequency_rank": rank_within_group(["league_id"], "matches"),
        }
    )
