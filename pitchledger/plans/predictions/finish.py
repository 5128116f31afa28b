"""Monte Carlo simulation of each team's probability of finishing first, in the top three or last.

Each fixture's random outcomes are seeded by its ID, so both teams get the same outcomes in any
partition. A typical league is simulated and aggregated in one task, which emits only probabilities.
Very large leagues are sharded by team: each shard emits only its top three and bottom team per
simulation, and these partial results are merged per league.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    nth_value,
    pmod,
    rank,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchledger.config import (
    LEAGUE_SEASON_KEY,
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    TEAM_SEASON_KEY,
)
from pitchledger.operators.joins import join_dimension, union_all
from pitchledger.plans.archive import (
    MATCH_COLUMNS,
    is_league_match,
    is_pending,
    is_result,
    team_games,
)
from pitchledger.plans.predictions.formula import index_sum
from pitchledger.plans.predictions.outlook import predict_within_league
from pitchledger.sources.workspace import materialize

# These sizes affect performance, not results. Each shard emits 64 bytes per simulation.
_GAMES_PER_SHARD = 20_000
_ENTRIES_PER_TASK = 50_000
_TOP_PLACES = 3
# Points each side earns for a (home win, draw, away win).
_OUTCOME_POINTS_BY_SIDE = {
    "home": (POINTS_FOR_WIN, POINTS_FOR_DRAW, 0),
    "away": (0, POINTS_FOR_DRAW, POINTS_FOR_WIN),
}

_GroupKey = tuple[pa.Scalar, ...]


def simulate_finish_probabilities(
    latest_fixtures: DataFrame, current_standings: DataFrame, endings: int
) -> DataFrame:
    """Simulate the rest of each season ``endings`` times to estimate finish probabilities.

    Returns each team's ``points``, ``remaining`` games, ``p_first``, ``p_top_three`` and ``p_last``.
    """
    eligible_fixtures = latest_fixtures.where(
        is_result() | (is_pending() & is_league_match())
    )
    fixtures = materialize(eligible_fixtures.select("fixture_id", *MATCH_COLUMNS))
    teams = materialize(_build_team_contention(fixtures))
    contenders = teams.where("contends")
    pending = predict_within_league(fixtures.where(is_pending()), current_standings)
    shard_cols = [*TEAM_SEASON_KEY, "shard", "shards"]
    games = join_dimension(
        team_games(pending), contenders.select(*shard_cols), TEAM_SEASON_KEY, "inner"
    ).select(
        *shard_cols,
        "fixture_id",
        "venue",
        (col("home_win_index") / index_sum()).alias("home_win"),
        (col("draw_index") / index_sum()).alias("draw"),
    )
    entries = materialize(
        union_all([contenders.select(*shard_cols, "start", "room"), games])
    )
    return (
        teams.select(*TEAM_SEASON_KEY, "points", "remaining")
        .join(_count_finish_positions(entries, endings), list(TEAM_SEASON_KEY), "left")
        .fillna(0.0, ["p_first", "p_top_three", "p_last"])
    )


def _build_team_contention(fixtures: DataFrame) -> DataFrame:
    """Compute each team's starting score, shard and ``contends`` flag.

    A team contends unless three others are guaranteed to finish above it and one below it.
    """
    totals = (
        team_games(fixtures.withColumn("is_pending", is_pending()))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            expr("sum(if(is_pending, 0, points)) as points"),
            expr("sum(if(is_pending, 0, goals_for - goals_against)) as goals_diff"),
            count_if("is_pending").alias("remaining"),
        )
    )
    league_window = Window.partitionBy(*LEAGUE_SEASON_KEY)
    # The fractional part of ``start`` breaks ties by goal difference, leaving a gap of ``room`` for
    # a random tiebreak.
    tiebreak_step = 1 / F.count("*").over(league_window)
    start_score = col("points") + tiebreak_step * (
        rank().over(league_window.orderBy("goals_diff")) - 1
    )
    rank_window = league_window.orderBy(desc("start")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    max_score = col("start") + POINTS_FOR_WIN * col("remaining") + col("room") / 2
    can_finish_top = coalesce(
        max_score > nth_value("start", _TOP_PLACES).over(rank_window), lit(True)
    )
    can_finish_last = col("start") < F.min(max_score).over(league_window)
    entry_count = F.sum(when(col("contends"), col("remaining") + 1)).over(league_window)
    return (
        totals.withColumns({"room": tiebreak_step, "start": start_score})
        .withColumn("contends", can_finish_top | can_finish_last)
        .withColumn("shards", ceil(entry_count / _GAMES_PER_SHARD))
        .withColumn("shard", pmod(xxhash64("team_id"), col("shards")))
    )


def _count_finish_positions(entries: DataFrame, endings: int) -> DataFrame:
    output_schema = StructType.fromDDL(
        """league_id string, season string, team_id bigint,
        p_first double, p_top_three double, p_last double"""
    )
    shard_schema = StructType(
        [*output_schema, *StructType.fromDDL("scores binary, teams binary")]
    )
    arrow_schema = to_arrow_schema(shard_schema)

    def sample_uniform(stream: int, seed: int, num_runs: int) -> np.ndarray:
        return np.random.default_rng([stream, seed % (1 << 64)]).random(num_runs)

    def simulate_points(row: dict, num_runs: int) -> np.ndarray:
        if not row["venue"]:
            return row["start"] + row["room"] * sample_uniform(
                1, row["team_id"], num_runs
            )
        samples = sample_uniform(0, row["fixture_id"], num_runs)
        above_thresholds = (
            samples >= row["home_win"],
            samples >= row["home_win"] + row["draw"],
        )
        return np.take(
            _OUTCOME_POINTS_BY_SIDE[row["venue"]],
            np.add(*above_thresholds, dtype=np.intp),
        )

    def select_top_and_last(
        candidates: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and team IDs of the top places and last place per simulation, best first."""
        scores, teams = [], []
        for score, team in candidates:
            for i, ranked_score in enumerate(scores):
                swap_mask = (team ^ teams[i]) * (score > ranked_score)
                scores[i], score = np.maximum(score, ranked_score), np.minimum(
                    score, ranked_score
                )
                teams[i], team = teams[i] ^ swap_mask, team ^ swap_mask
            scores[_TOP_PLACES:], teams[_TOP_PLACES:] = [score], [team]
        return np.array(scores), np.array(teams)

    def compute_probabilities(teams: np.ndarray) -> list[dict]:
        probabilities_by_team = defaultdict(dict)
        teams_by_column = {
            "p_first": teams[0],
            "p_top_three": teams[:_TOP_PLACES],
            "p_last": teams[-1],
        }
        for name, team_ids in teams_by_column.items():
            for team, count in zip(*np.unique(team_ids, return_counts=True)):
                probabilities_by_team[team][name] = count / teams.shape[1]
        return [
            {"team_id": team, **probabilities}
            for team, probabilities in probabilities_by_team.items()
        ]

    def to_arrow_table(key: _GroupKey, rows: list[dict]) -> pa.Table:
        league_key = {
            name: value.as_py() for name, value in zip(LEAGUE_SEASON_KEY, key)
        }
        return pa.Table.from_pylist([league_key | row for row in rows], arrow_schema)

    def simulate_shard(key: _GroupKey, shard: pa.Table) -> pa.Table:
        is_single_shard = shard["shards"][0].as_py() == 1
        # With no remaining games and no ties to break, every simulation gives the same result.
        is_decided = is_single_shard and pc.count_distinct(
            shard["start"]
        ).as_py() == len(shard)
        num_runs = 1 if is_decided else endings
        batches = shard.sort_by("team_id").to_batches(_GAMES_PER_SHARD)
        rows = (row for batch in batches for row in batch.to_pylist())
        scores, teams = select_top_and_last(
            (
                sum(simulate_points(row, num_runs) for row in team_rows),
                np.full(num_runs, team),
            )
            for team, team_rows in groupby(rows, itemgetter("team_id"))
        )
        if is_single_shard:
            return to_arrow_table(key, compute_probabilities(teams))
        return to_arrow_table(
            key, [{"scores": scores.tobytes(), "teams": teams.tobytes()}]
        )

    def merge_shards(
        key: _GroupKey, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        candidates = (
            candidate
            for batch in batches
            for scores, teams in zip(batch["scores"], batch["teams"])
            for candidate in zip(
                np.frombuffer(scores.as_py(), np.float64).reshape(-1, endings),
                np.frombuffer(teams.as_py(), np.int64).reshape(-1, endings),
            )
        )
        yield from to_arrow_table(
            key, compute_probabilities(select_top_and_last(candidates)[1])
        ).select(output_schema.names).to_batches()

    # Entries are small but CPU-intensive, so set the partition count to stop AQE coalescing by size.
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, entries.count() // _ENTRIES_PER_TASK)
    shards = entries.repartition(num_partitions, *LEAGUE_SEASON_KEY, "shard").groupBy(
        *LEAGUE_SEASON_KEY, "shard"
    )
    simulated = materialize(shards.applyInArrow(simulate_shard, shard_schema))
    merged = (
        simulated.where("team_id is null")
        .groupBy(*LEAGUE_SEASON_KEY)
        .applyInArrow(merge_shards, output_schema)
    )
    return (
        simulated.where("team_id is not null").select(output_schema.names).union(merged)
    )
