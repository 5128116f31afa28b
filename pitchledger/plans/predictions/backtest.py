"""Point-in-time backtest of the formula, using only data polled before each match."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lead,
    lit,
    pmod,
    struct,
    when,
)

from pitchledger.config import (
    LEAGUE_SEASON_KEY,
    DEFAULT_PREDICTION_CONFIG,
    TEAM_SEASON_KEY,
    PredictionConfig,
)
from pitchledger.operators.ranking import rank_within_group
from pitchledger.operators.timeline import Timeline
from pitchledger.plans.archive import (
    TEAM_SNAPSHOT_TIMELINE,
    identified_standings,
    team_games,
)
from pitchledger.plans.predictions.formula import (
    EDGE_COLUMNS,
    INDEX_COLUMN_BY_OUTCOME,
    PREDICTION_COLUMNS,
    SIDES,
    home_bias,
    index_sum,
    predict,
    standing_stats_struct,
    with_features,
    with_indices,
)

_WEIGHT_COLUMNS = ("ppg_weight", "goal_diff_weight", "win_rate_weight")

# 0.5x, 1x and 1.5x each default weight.
WEIGHT_GRID = tuple(product((5, 10, 15), (3, 6, 9), (4, 8, 12)))


def join_pre_match_standings(
    results: DataFrame, standing_rows: DataFrame, stats: Column | None = None
) -> DataFrame:
    """Join each side's latest standing before kick-off; see ``join_standings_as_of``."""
    return join_standings_as_of(results, standing_rows, "fixture_date", stats)


def join_standings_as_of(
    fixtures: DataFrame,
    standing_rows: DataFrame,
    time_column: str,
    stats: Column | None = None,
) -> DataFrame:
    """Add ``home`` and ``away``: each side's latest standing polled before ``time_column``.

    ``stats`` selects the standing fields to keep, by default ``standing_stats_struct("row_id")``.
    ``fixtures`` must be unique per fixture and timestamp. It is read twice and should be checkpointed.
    """
    stats = standing_stats_struct("row_id") if stats is None else stats
    sides = team_games(fixtures).select(*fixtures.columns, "venue", "team_id")
    standings = identified_standings(standing_rows).select(
        *TEAM_SEASON_KEY, "snapshot_at", "row_id", stats.alias("fact")
    )

    def join_as_of(
        timeline: Timeline, probes: DataFrame, facts: DataFrame
    ) -> DataFrame:
        return timeline.join_as_of(probes, facts, probe_time="snapshot_at")

    home_first = Window.partitionBy("fixture_id", time_column).orderBy(desc("venue"))
    return (
        TEAM_SNAPSHOT_TIMELINE.run(
            join_as_of, sides.withColumn("snapshot_at", col(time_column)), standings
        )
        .withColumns({"home": col("fact"), "away": lead("fact").over(home_first)})
        .filter("venue = 'home'")
        .select(*fixtures.columns, *SIDES)
    )


def run_backtest(
    matchups: DataFrame, config: PredictionConfig = DEFAULT_PREDICTION_CONFIG
) -> DataFrame:
    """Predict each match from ``join_pre_match_standings`` and flag correct picks as ``hit``."""
    return predict(matchups, config).selectExpr(
        "fixture_id",
        *LEAGUE_SEASON_KEY,
        "home.row_id as home_row_id",
        "away.row_id as away_row_id",
        *PREDICTION_COLUMNS,
        "outcome",
        "suggested_pick = outcome as hit",
    )


def filter_with_both_standings(backtest: DataFrame) -> DataFrame:
    """Keep backtest rows where both teams had a pre-match standing."""
    return backtest.filter("home_row_id is not null and away_row_id is not null")


def _squared_error(scale: Column | int) -> Column:
    """Return the squared error of the indices against the one-hot outcome times ``scale``."""
    errors = [
        col(index) - when(col("outcome") == outcome, scale).otherwise(0)
        for outcome, index in INDEX_COLUMN_BY_OUTCOME.items()
    ]
    return sum((error * error for error in errors), lit(0))


def compute_accuracy(backtest: DataFrame) -> DataFrame:
    """Compute hit rate, Brier score and an always-home baseline per league season."""
    total = col("index_sum")
    scored = backtest.withColumn("index_sum", index_sum())
    return scored.groupBy(*LEAGUE_SEASON_KEY).agg(
        count("*").alias("matches"),
        count_if("hit").alias("hits"),
        expr("count_if(hit) / count(*) as hit_rate"),
        expr("count_if(outcome = 'HOME') / count(*) as always_home_rate"),
        avg(_squared_error(total) / (total * total)).alias("brier"),
    )


def compute_calibration(backtest: DataFrame, band_width: int = 5) -> DataFrame:
    """Compute the observed frequency of each outcome per band of its index."""
    forecasts = (
        struct(lit(outcome).alias("forecast"), col(index).alias("index"))
        for outcome, index in INDEX_COLUMN_BY_OUTCOME.items()
    )
    band = col("index") - pmod("index", lit(band_width))
    return (
        filter_with_both_standings(backtest)
        .select("outcome", inline(array(*forecasts)))
        .groupBy("forecast", band.alias("band"))
        .agg(
            count("*").alias("forecasts"),
            expr("count_if(outcome = forecast) as happened"),
            avg("index").alias("mean_index"),
        )
        .withColumn("observed_pct", expr("100 * happened / forecasts"))
        .withColumnRenamed("forecast", "outcome")
    )


def grid_search_weights(
    matchups: DataFrame,
    grid: Sequence[tuple[int, int, int]] = WEIGHT_GRID,
    config: PredictionConfig = DEFAULT_PREDICTION_CONFIG,
) -> DataFrame:
    """Compute hits and squared error for each weight combination in ``grid``.

    ``matchups`` is the output of ``join_pre_match_standings``. Features are computed once; each
    task then evaluates every combination and emits only partial aggregates.
    """
    weights = (col("weights")[i].alias(name) for i, name in enumerate(_WEIGHT_COLUMNS))
    candidates = lit([list(entry) for entry in grid]).cast("array<array<bigint>>")
    trials = (
        with_features(matchups)
        .select("outcome", *EDGE_COLUMNS, explode(candidates).alias("weights"))
        .select("*", *weights)
    )
    totals = (
        with_indices(trials, home_bias([col(name) for name in _WEIGHT_COLUMNS]), config)
        .groupBy(*_WEIGHT_COLUMNS)
        .agg(
            count("*").alias("matches"),
            expr("count_if(suggested_pick = outcome) as hits"),
            F.sum(_squared_error(100)).alias("squared_error"),
        )
    )
    return totals.withColumn("place", rank_within_group([], -col("squared_error")))
