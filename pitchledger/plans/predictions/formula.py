"""The fixed formula that converts two teams' standings into home, draw and away indices.

Input rows have the struct columns ``home`` and ``away``, each a ``standing_stats_struct`` or null
for an unknown team. All arithmetic uses decimals, so results are platform-independent.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, when

from pitchledger.config import DEFAULT_PREDICTION_CONFIG, PredictionConfig
from pitchledger.functions.numbers import clamp, ratio
from pitchledger.functions.predicates import all_not_null
from pitchledger.operators.joins import join_dimension

SIDES = ("home", "away")
INDEX_COLUMN_BY_OUTCOME = {
    "HOME": "home_win_index",
    "DRAW": "draw_index",
    "AWAY": "away_win_index",
}
PREDICTION_COLUMNS = (*INDEX_COLUMN_BY_OUTCOME.values(), "suggested_pick")

_VENUE_RECORD_COLUMNS = [
    f"{side}_{stat}" for side in SIDES for stat in ("wins", "draws", "losses")
]
STANDING_STAT_COLUMNS = ("points", "goals_diff", "played", *_VENUE_RECORD_COLUMNS)

# Edge column -> (home feature, away feature). Each edge is the home value minus the away value.
_EDGE_FEATURE_PAIRS = {
    "ppg_edge": ("home_points_per_game", "away_points_per_game"),
    "goal_diff_edge": ("home_goal_diff_per_game", "away_goal_diff_per_game"),
    "win_rate_edge": ("home_home_win_rate", "away_away_win_rate"),
}
EDGE_COLUMNS = tuple(_EDGE_FEATURE_PAIRS)
FEATURE_COLUMNS = tuple(name for pair in _EDGE_FEATURE_PAIRS.values() for name in pair)

# Keeps the products below within 38 digits of precision, beyond which Spark reduces the scale.
_BIAS_TYPE = "decimal(28,10)"


def standing_stats_struct(*extra_columns: str) -> Column:
    """Return a struct of the standing columns used by the formula, plus any ``extra_columns``."""
    return struct(*STANDING_STAT_COLUMNS, *extra_columns)


def join_team_stats(
    fixtures: DataFrame, team_stats: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join the ``line`` struct of ``team_stats`` onto ``fixtures`` as ``home`` and ``away``.

    ``team_stats`` must be unique per ``team_id`` and ``within`` key; null join keys never match.
    It is read twice, so it should be materialized or checkpointed.
    """
    valid_stats = team_stats.filter(all_not_null(*within, "team_id")).select(
        *within, "team_id", "line"
    )
    for side in SIDES:
        join_keys = {**{name: name for name in within}, f"{side}_team_id": "team_id"}
        fixtures = join_dimension(
            fixtures, valid_stats.withColumnRenamed("line", side), join_keys
        )
    return fixtures


def with_features(matchups: DataFrame) -> DataFrame:
    """Add both teams' per-game rates (0 where undefined) and the home team's edge in each.

    Win rates are venue-specific: the home team's at home and the away team's away.
    """

    def per_game(stat_column: str, games_expr: str) -> Column:
        return coalesce(ratio(col(stat_column), expr(games_expr)), lit(0))

    features = {}
    for side in SIDES:
        prefix = f"{side}.{side}"
        venue_games = (
            f"try_add(try_add({prefix}_wins, {prefix}_draws), {prefix}_losses)"
        )
        features[f"{side}_points_per_game"] = per_game(
            f"{side}.points", f"{side}.played"
        )
        features[f"{side}_goal_diff_per_game"] = per_game(
            f"{side}.goals_diff", f"{side}.played"
        )
        features[f"{side}_{side}_win_rate"] = per_game(f"{prefix}_wins", venue_games)
    edges = {
        edge: expr(f"{home} - {away}")
        for edge, (home, away) in _EDGE_FEATURE_PAIRS.items()
    }
    return matchups.withColumns(features).withColumns(edges)


def home_bias(weights: Sequence[Column | int | Decimal]) -> Column:
    """Return the home share out of 100: 50 plus the weighted edges. The away share is the rest."""
    weighted_edges = (
        col(edge) * weight for edge, weight in zip(EDGE_COLUMNS, weights, strict=True)
    )
    return sum(weighted_edges, lit(50))


def with_indices(
    df: DataFrame, bias: Column, config: PredictionConfig = DEFAULT_PREDICTION_CONFIG
) -> DataFrame:
    """Add the three outcome indices and ``suggested_pick`` for the given home ``bias``.

    The draw index falls as the gap between the teams grows, and the remainder is split between
    home and away by the home share. Clamping can push the total slightly over 100.
    """
    home_share = col("home_bias")
    home, draw, away = map(col, INDEX_COLUMN_BY_OUTCOME.values())
    raw_draw = F.round(
        config.even_draw_index - F.abs(2 * home_share - 100) * config.draw_slope
    )
    raw_home = F.round((100 - draw).cast("decimal(3,0)") * home_share * Decimal("0.01"))
    max_index = greatest(home, draw, away)
    return (
        df.withColumn("home_bias", bias.cast(_BIAS_TYPE))
        .withColumn("draw_index", clamp(raw_draw.cast("bigint"), *config.draw_limits))
        .withColumn(
            "home_win_index", clamp(raw_home.cast("bigint"), *config.home_limits)
        )
        .withColumn(
            "away_win_index", greatest(100 - home - draw, lit(config.away_floor))
        )
        .withColumn(
            "suggested_pick",
            when(home == max_index, "HOME")
            .when(draw == max_index, "DRAW")
            .otherwise("AWAY"),
        )
    )


def predict(
    matchups: DataFrame, config: PredictionConfig = DEFAULT_PREDICTION_CONFIG
) -> DataFrame:
    """Add the features, ``home_bias``, the outcome indices and ``suggested_pick``."""
    return with_indices(with_features(matchups), home_bias(config.weights), config)


def index_sum() -> Column:
    """Return the sum of the three indices, used to normalise them into probabilities."""
    return expr(" + ".join(INDEX_COLUMN_BY_OUTCOME.values()))
