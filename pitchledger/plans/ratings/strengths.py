"""Team strength ratings fitted jointly to all results of a season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pitchledger.config import LEAGUE_SEASON_KEY, TEAM_SEASON_KEY
from pitchledger.operators.balance import FixedPointSolver
from pitchledger.operators.joins import join_dimension
from pitchledger.plans.archive import team_games
from pitchledger.plans.ratings.networks import assign_network_ids
from pitchledger.sources.workspace import checkpoint


def fit_bradley_terry(results: DataFrame, prior_draws: float = 4.0) -> DataFrame:
    """Fit a Bradley-Terry strength for each team and season.

    A team of strength ``s`` has an expected score of ``s / (s + o)`` against one of strength ``o``.
    As a prior, every team is credited with ``prior_draws`` draws against a virtual opponent of
    strength 1. This fixes the scale and keeps the strength of an unbeaten team finite.
    """
    matchups = checkpoint(
        team_games(results)
        .groupBy("season", "team_id", "opponent_id")
        .agg(
            count("*").alias("weight"),
            expr("sum(sign(goals_for - goals_against) + 1) / 2 as observed"),
        )
    )
    networks = assign_network_ids(matchups, "team_id", "opponent_id")
    solver = FixedPointSolver(
        group=["season", "network_id"],
        node=["team_id"],
        partner=["opponent_id"],
        credit=prior_draws / 2,
        prior=lambda strength: prior_draws / (strength + 1),
        rate=lambda strength, opponent_strength: 1 / (strength + opponent_strength),
    )
    strengths = solver.solve(
        checkpoint(join_dimension(matchups, networks, ["team_id"]))
    )
    team_totals = matchups.groupBy("season", "team_id").agg(
        F.sum("weight").alias("games"), F.sum("observed").alias("score")
    )
    return team_totals.join(
        strengths.selectExpr("season", "team_id", "factor as strength"),
        ["season", "team_id"],
    )


def fit_attack_defence_factors(
    results: DataFrame, prior_goals: float = 3.0
) -> DataFrame:
    """Fit each team's attack and defence factors with a Poisson goal model per league season.

    A team's expected goals are the home or away mean, times its ``attack``, times the opponent's
    ``defence``. Both factors are shrunk towards 1 with a prior weight of ``prior_goals``.
    """
    matchups = checkpoint(
        results.groupBy(*LEAGUE_SEASON_KEY, "home_team_id", "away_team_id").agg(
            count("*").alias("games"),
            F.sum("fulltime_home_goals").alias("home_goals"),
            F.sum("fulltime_away_goals").alias("away_goals"),
        )
    )
    league_means = matchups.groupBy(*LEAGUE_SEASON_KEY).agg(
        expr("sum(home_goals) / sum(games) as home_mean"),
        expr("sum(away_goals) / sum(games) as away_mean"),
    )
    # Each team's goals contribute one term to its own attack and one to the opponent's defence.
    terms = checkpoint(
        join_dimension(matchups, league_means, LEAGUE_SEASON_KEY).selectExpr(
            *LEAGUE_SEASON_KEY,
            """stack(4,
                home_team_id, true,  away_team_id, false, games * home_mean, home_goals,
                away_team_id, false, home_team_id, true,  games * home_mean, home_goals,
                away_team_id, true,  home_team_id, false, games * away_mean, away_goals,
                home_team_id, false, away_team_id, true,  games * away_mean, away_goals
            ) as (team_id, attacks, opponent_id, opponent_attacks, weight, observed)""",
        )
    )
    solver = FixedPointSolver(
        group=LEAGUE_SEASON_KEY,
        node=["team_id", "attacks"],
        partner=["opponent_id", "opponent_attacks"],
        credit=prior_goals,
        prior=lambda factor: prior_goals,
        rate=lambda factor, opponent_factor: opponent_factor,
    )
    return (
        terms.unionByName(solver.solve(terms), allowMissingColumns=True)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            expr("sum(observed) filter (where attacks) as scored"),
            expr("sum(observed) filter (where not attacks) as conceded"),
            expr("max(factor) filter (where attacks) as attack"),
            expr("max(factor) filter (where not attacks) as defence"),
        )
    )
