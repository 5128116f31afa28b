"""Streaming queries that track scores in incoming fixture rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from pitchledger.config import TEAM_SEASON_KEY
from pitchledger.functions.predicates import all_not_null
from pitchledger.functions.times import MINUTE, elapsed_units
from pitchledger.operators.joins import union_all
from pitchledger.plans.archive import MATCH_COLUMNS, is_finished, is_result, team_games
from pitchledger.sources.workspace import checkpoint
from pitchledger.streaming.runner import StreamRunner

_TOTAL_COLUMNS = ("played", "points", "goals_for", "goals_against")
_TOTALS_SCHEMA = """league_id string, season string, team_id bigint,
    played bigint, points bigint, goals_for bigint, goals_against bigint"""


def final_scores(fixtures_df: DataFrame, runner: StreamRunner) -> DataFrame:
    """Upsert each match's earliest poll with a finished status and score into ``final_scores``."""
    score_struct = struct(
        "league_id",
        "status_short",
        "home_goals",
        "away_goals",
        col("snapshot_at").alias("first_seen_at"),
        elapsed_units("fixture_date", "snapshot_at", MINUTE).alias(
            "minutes_after_kickoff"
        ),
    )
    earliest_df = (
        fixtures_df.filter(
            is_finished() & all_not_null("fixture_id", "home_goals", "away_goals")
        )
        .groupBy("fixture_id")
        .agg(min_by(score_struct, struct("snapshot_at", "row_id")).alias("entry"))
    )
    return runner.mirror(
        earliest_df.select("fixture_id", "entry.*"), "final_scores", ["fixture_id"]
    )


def _compute_signed_deltas(latest_fixtures_df: DataFrame, sign: int) -> DataFrame:
    games_df = team_games(latest_fixtures_df.filter(is_result())).withColumn(
        "played", lit(1)
    )
    return games_df.selectExpr(
        *TEAM_SEASON_KEY, *(f"{sign} * {name} as {name}" for name in _TOTAL_COLUMNS)
    )


def _sum_by_team(*dfs: DataFrame) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*(F.sum(c).alias(c) for c in _TOTAL_COLUMNS))
    )


def live_table(fixtures_df: DataFrame, runner: StreamRunner) -> DataFrame:
    """Maintain each team's games, points and goals per league season in the ``totals`` table.

    For each fixture in a batch, the contribution of its previous row is retracted and that of its
    latest row is added. Both tables are read at their pre-batch versions, so replaying a batch is
    idempotent.
    """
    latest_df = (
        fixtures_df.filter("fixture_id is not null")
        .groupBy("fixture_id")
        .agg(
            max_by(struct(*MATCH_COLUMNS), struct("snapshot_at", "row_id")).alias(
                "match"
            )
        )
        .select("fixture_id", "match.*")
    )
    fixtures_table = runner.keyed_table(
        "fixtures", ["fixture_id"], latest_df.schema, ["fixture_id"]
    )
    totals_table = runner.keyed_table(
        "totals", TEAM_SEASON_KEY, _TOTALS_SCHEMA, TEAM_SEASON_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = fixtures_table.upsert(batch_df, batch_id)
        replaced_df = fixtures_table.read_matching(
            changed_df.select("fixture_id"), before=batch_id
        )
        deltas_df = checkpoint(
            _sum_by_team(
                _compute_signed_deltas(changed_df, 1),
                _compute_signed_deltas(replaced_df, -1),
            )
        )
        previous_totals_df = totals_table.read_matching(
            deltas_df.select(*TEAM_SEASON_KEY), before=batch_id
        )
        updated_df = _sum_by_team(previous_totals_df, deltas_df)
        totals_table.upsert(
            updated_df.filter("played > 0"),
            batch_id,
            remove=updated_df.filter("played = 0"),
        )

    runner.run(latest_df, process_batch)
    return totals_table.read()
