"""Elo ratings.

Each match depends on the earlier matches of both teams, so the work can only be parallelized
across networks (connected components of the match graph). A network with too many matches for one
task is split chronologically into two halves. Fewer teams are connected over a shorter period, so
each half breaks into smaller networks. The halves are processed in order, with ratings carried
forward in a table. The result always equals that of a single sequential pass over all matches.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, percentile_approx

from pitchledger.config import LEAGUE_SEASON_KEY
from pitchledger.operators.joins import join_dimension
from pitchledger.operators.skew import split_by_group_size
from pitchledger.plans.ratings.networks import assign_network_ids
from pitchledger.sources.workspace import checkpoint, materialize

_RATING_SCHEMA = "team_id bigint, games bigint, rating double, peak_rating double"


@dataclass(frozen=True)
class EloConfig:
    """Elo parameters: initial rating, K-factor (max change per match), home advantage and scale."""

    start: float = 1500.0
    k_factor: float = 20.0
    home_advantage: float = 60.0
    scale: float = 400.0


DEFAULT_ELO_CONFIG = EloConfig()


def compute_elo_ratings(
    results: DataFrame,
    config: EloConfig = DEFAULT_ELO_CONFIG,
    matches_per_task: int = 1_000_000,
) -> DataFrame:
    """Compute each team's ``games``, final ``rating`` and ``peak_rating`` from results in order."""
    matches = results.selectExpr(
        "unix_micros(fixture_date) as kickoff",
        "fixture_id",
        "home_team_id",
        "away_team_id",
        "(sign(fulltime_home_goals - fulltime_away_goals) + 1) / 2 as score",
    )
    ratings = None
    pending_batches = [matches]
    while pending_batches:
        batch = checkpoint(pending_batches.pop())
        network_matches = join_dimension(
            batch, assign_network_ids(batch), {"home_team_id": "team_id"}
        )
        small_networks, large_networks = split_by_group_size(
            network_matches, ["network_id"], matches_per_task
        )
        batch_ratings = _apply_elo_updates(small_networks, ratings, config)
        ratings = (
            batch_ratings
            if ratings is None
            else materialize(_merge_ratings(ratings, batch_ratings))
        )
        if large_networks is not None:
            earlier, later = _split_chronologically(
                materialize(large_networks.drop("network_id"))
            )
            pending_batches += [later, earlier]
    return ratings


def forecast(
    fixtures: DataFrame, ratings: DataFrame, config: EloConfig = DEFAULT_ELO_CONFIG
) -> DataFrame:
    """Return each fixture with both teams' ``games``, ``rating`` and ``expected`` score."""
    ratings = checkpoint(ratings.select("team_id", "games", "rating"))
    for side in ("home", "away"):
        fixtures = join_dimension(
            fixtures, ratings, {f"{side}_team_id": "team_id"}
        ).select(
            *fixtures.columns,
            coalesce("games", lit(0)).alias(f"{side}_games"),
            coalesce("rating", lit(config.start)).alias(f"{side}_rating"),
        )
    rating_diff = col("away_rating") - col("home_rating") - config.home_advantage
    home_expected = 1 / (1 + F.pow(10.0, rating_diff / config.scale))
    return fixtures.select(
        "fixture_id",
        *LEAGUE_SEASON_KEY,
        "fixture_date",
        *(
            f"{side}_{name}"
            for name in ("team_id", "games", "rating")
            for side in ("home", "away")
        ),
        home_expected.alias("home_expected"),
        (1 - home_expected).alias("away_expected"),
    )


def _split_chronologically(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split two or more matches near the median into non-empty earlier and later batches."""
    for column in ("kickoff", "fixture_id"):
        min_value, median, max_value = matches.select(
            F.min(column), percentile_approx(column, 0.5), F.max(column)
        ).first()
        if min_value < max_value:
            is_earlier = col(column) <= max(min_value, min(median, max_value - 1))
            return matches.filter(is_earlier), matches.filter(~is_earlier)
    raise ValueError("Results must have distinct fixture ids")


def _merge_ratings(previous_ratings: DataFrame, batch_ratings: DataFrame) -> DataFrame:
    combined = previous_ratings.withColumn("is_later", lit(False)).unionByName(
        batch_ratings.withColumn("is_later", lit(True))
    )
    return combined.groupBy("team_id").agg(
        F.sum("games").alias("games"),
        max_by("rating", "is_later").alias("rating"),
        F.max("peak_rating").alias("peak_rating"),
    )


def _apply_elo_updates(
    matches: DataFrame, ratings: DataFrame | None, config: EloConfig
) -> DataFrame:
    """Apply Elo updates in match order per network, starting from ``ratings`` where available."""
    for side in ("home", "away"):
        initial_rating = lit(float(config.start))
        if ratings is not None:
            previous_ratings = ratings.selectExpr("team_id", f"rating as {side}_rating")
            matches = join_dimension(
                matches, previous_ratings, {f"{side}_team_id": "team_id"}
            )
            initial_rating = coalesce(f"{side}_rating", initial_rating)
        matches = matches.withColumn(f"{side}_rating", initial_rating)
    k_factor = config.k_factor
    home_advantage = config.home_advantage
    scale = config.scale

    def compute_network_ratings(network_matches: pa.Table) -> pa.Table:
        sorted_matches = network_matches.sort_by(
            [("kickoff", "ascending"), ("fixture_id", "ascending")]
        )
        columns = (
            "home_team_id",
            "home_rating",
            "away_team_id",
            "away_rating",
            "score",
        )
        team_states: dict[int, dict] = {}

        def get_or_init_state(team_id: int, rating: float) -> dict:
            if team_id not in team_states:
                team_states[team_id] = dict(
                    team_id=team_id, games=0, rating=rating, peak_rating=rating
                )
            return team_states[team_id]

        for home_id, home_initial, away_id, away_initial, score in zip(
            *(sorted_matches[name].to_numpy().tolist() for name in columns), strict=True
        ):
            home = get_or_init_state(home_id, home_initial)
            away = get_or_init_state(away_id, away_initial)
            rating_diff = away["rating"] - home["rating"] - home_advantage
            home_delta = k_factor * (score - 1 / (1 + 10 ** (rating_diff / scale)))
            for team, delta in ((home, home_delta), (away, -home_delta)):
                team["games"] += 1
                team["rating"] += delta
                team["peak_rating"] = max(team["peak_rating"], team["rating"])
        return pa.Table.from_pylist(list(team_states.values()))

    return matches.groupBy("network_id").applyInArrow(
        compute_network_ratings, _RATING_SCHEMA
    )
