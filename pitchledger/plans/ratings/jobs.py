"""Rating jobs that read from the source catalog."""

from pyspark.sql import DataFrame, SparkSession

from pitchledger.plans.archive import (
    MATCH_COLUMNS,
    is_pending,
    is_result,
    read_latest_fixtures,
    read_results,
)
from pitchledger.plans.ratings import elo, networks, strengths
from pitchledger.sources.workspace import checkpoint


def team_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into networks, the connected components of the match graph.

    Ratings are comparable only within a network. A network's id is its smallest team id.
    """
    return networks.with_network_sizes(
        networks.assign_network_ids(read_results(spark, data_dir))
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every team's Elo rating by processing all results in chronological order.

    Teams start at 1500 and keep their rating across competitions and seasons. Each match transfers
    rating points from the team that underperformed to its opponent; see ``elo.EloConfig``.
    """
    return elo.compute_elo_ratings(read_results(spark, data_dir))


def elo_match_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' expected scores for every pending fixture from their Elo ratings.

    A win scores 1 and a draw 0.5. This alternative forecast does not require standings; a team
    without results gets the initial rating.
    """
    latest_fixtures = read_latest_fixtures(spark, data_dir).filter(
        is_result() | is_pending()
    )
    fixtures = checkpoint(latest_fixtures.select("fixture_id", *MATCH_COLUMNS))
    return elo.forecast(
        fixtures.filter(is_pending()),
        elo.compute_elo_ratings(fixtures.filter(~is_pending())),
    )


def bradley_terry_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each team's Bradley-Terry strength per season, adjusting for opponent strength.

    A strength of 1 is average, and a team twice as strong as its opponent has an expected score of
    two thirds. Unlike Elo, the result does not depend on match order.
    """
    return strengths.fit_bradley_terry(read_results(spark, data_dir))


def attack_defence_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each team's attack and defence factors to the goals in its league season.

    Both are multipliers on the league's mean goals, so 1 is average. Higher is better for
    ``attack`` and lower is better for ``defence``.
    """
    return strengths.fit_attack_defence_factors(read_results(spark, data_dir))
