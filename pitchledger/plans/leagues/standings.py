"""Analyses of the standings reported by the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    length,
    lit,
    percentile_approx,
    rank,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    upper,
)

from pitchledger.config import (
    LEAGUE_SEASON_KEY,
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    TEAM_SEASON_KEY,
)
from pitchledger.functions.numbers import points_per_game
from pitchledger.functions.predicates import all_not_null
from pitchledger.operators.joins import join_dimension
from pitchledger.operators.ranking import rank_within_group
from pitchledger.operators.selection import filter_to_group_max, first_per_key
from pitchledger.plans.archive import (
    identified_standings,
    is_finished,
    is_league_match,
    is_pending,
    latest_snapshot_order,
    get_standings_by_games_played,
    team_games,
)
from pitchledger.sources.workspace import checkpoint

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_all_league_performance(standings_df: DataFrame) -> DataFrame:
    """Return each league season's standings as of its latest update, with points per game."""
    identified_df = identified_standings(standings_df)
    latest_df = filter_to_group_max(
        identified_df,
        LEAGUE_SEASON_KEY,
        "team_id",
        "updated_at",
        *latest_snapshot_order(),
    )
    return latest_df.select(
        *TEAM_SEASON_KEY,
        "country",
        "competition_name",
        "team_name",
        "rank",
        "points",
        "played",
        "wins",
        "draws",
        "losses",
        "goals_for",
        "goals_against",
        "goals_diff",
        "form",
        points_per_game(),
        "updated_at",
    )


def rank_top_scoring_teams(
    current_standings_df: DataFrame, places: int = 3
) -> DataFrame:
    """Return the top-scoring teams per country and season across competitions, including ties."""
    totals_df = (
        current_standings_df.filter(all_not_null("country", "goals_for"))
        .groupBy("country", "season", "team_id")
        .agg(F.sum("goals_for").alias("goals"), count("*").alias("competitions"))
    )
    # Filter on the rank before casting it so Spark can drop lower-ranked teams before the shuffle.
    place = rank().over(Window.partitionBy("country", "season").orderBy(desc("goals")))
    top_teams_df = totals_df.withColumn("place", place).filter(col("place") <= places)
    return top_teams_df.withColumn("place", col("place").cast("bigint"))


def rank_by_form(current_standings_df: DataFrame) -> DataFrame:
    """Rank teams by form points within each league season and compare with their league rank."""
    letters = upper(regexp_replace(coalesce("form", lit("")), "[^WDLwdl]", ""))
    wins, draws = (regexp_count("letters", lit(letter)) for letter in "WD")
    current_streak = regexp_extract("letters", "^(W+|D+|L+)", 1)
    return (
        current_standings_df.withColumn("letters", letters)
        .select(
            *TEAM_SEASON_KEY,
            "rank",
            length("letters").cast("bigint").alias("games"),
            (POINTS_FOR_WIN * wins + POINTS_FOR_DRAW * draws)
            .cast("bigint")
            .alias("form_points"),
            length(current_streak).cast("bigint").alias("current_run"),
        )
        .withColumn("form_rank", rank_within_group(LEAGUE_SEASON_KEY, "form_points"))
        .withColumn("places_gained", col("rank") - col("form_rank"))
        .drop("rank")
    )


def transitions(current_standings_df: DataFrame) -> DataFrame:
    """Compare each team's main league (most games played) in a season with that in the next."""
    valid_df = current_standings_df.filter(
        all_not_null("competition_season", "points") & (col("played") > 0)
    )
    main_league_df = first_per_key(
        valid_df,
        ["team_id", "competition_season"],
        desc("played"),
        *latest_snapshot_order(),
    ).selectExpr(
        "team_id",
        "competition_season",
        "league_id",
        "rank",
        "points / played as points_per_game",
    )
    next_season_window = (
        Window.partitionBy("team_id").orderBy("competition_season").rangeBetween(1, 1)
    )
    return main_league_df.withColumn(
        "next", first(struct(*main_league_df.columns)).over(next_season_window)
    ).selectExpr(
        *main_league_df.columns,
        "next.league_id as next_league_id",
        "next.rank as next_rank",
        "next.points_per_game as next_points_per_game",
        "if(next is null, 'absent', if(next.league_id = league_id, 'stayed', 'moved')) as move",
    )


def compute_opponent_strength(
    current_standings_df: DataFrame, latest_fixtures_df: DataFrame
) -> DataFrame:
    """Compute the mean points per game of each team's past and remaining opponents."""
    strength = expr("if(played > 0, points / played, null) as strength")
    teams_df = checkpoint(current_standings_df.select(*TEAM_SEASON_KEY, strength))
    fixtures_df = latest_fixtures_df.filter(
        is_league_match() & (is_finished() | is_pending())
    )
    games_df = team_games(fixtures_df.withColumn("is_past", is_finished()))
    opponent_join_keys = {
        "league_id": "league_id",
        "season": "season",
        "opponent_id": "team_id",
    }
    schedules_df = (
        join_dimension(games_df, teams_df, opponent_join_keys)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            expr("count_if(is_past) as past_games"),
            expr("count_if(not is_past) as ahead_games"),
            expr("avg(strength) filter (where is_past) as past_strength"),
            expr("avg(strength) filter (where not is_past) as ahead_strength"),
        )
    )
    return (
        teams_df.drop("strength")
        .join(schedules_df, list(TEAM_SEASON_KEY), "left")
        .fillna(0, ["past_games", "ahead_games"])
    )


def compute_points_benchmarks(standings_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles of points by number of games played.

    Each team counts once per season and number of games, regardless of polling frequency.
    """
    quantiles = percentile_approx("points", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        get_standings_by_games_played(standings_df)
        .groupBy("played")
        .agg(
            count("*").alias("standings"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )
