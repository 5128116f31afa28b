"""Anomaly detection for standings snapshots, based on each league's typical changes.

Leagues behave differently: in some the standings always lag the results by a day, in others they
never do. Each snapshot is therefore scored against its league's own history, with the baseline
shrunk towards the all-league average when that history is short.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
)

from pitchledger.config import (
    LEAGUE_SEASON_KEY,
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    TEAM_SEASON_KEY,
)
from pitchledger.operators.joins import join_dimension, union_all
from pitchledger.operators.selection import first_per_key
from pitchledger.operators.timeline import Timeline
from pitchledger.plans.archive import (
    TEAM_SNAPSHOT_TIMELINE,
    identified_standings,
    team_games,
)
from pitchledger.sources.workspace import checkpoint

_SNAPSHOT_KEY = (*LEAGUE_SEASON_KEY, "snapshot_at")
_STAT_COLUMNS = (
    "played",
    "points",
    "wins",
    "draws",
    "goals_for",
    "goals_against",
    "rank",
)
_LEAGUE_SNAPSHOT_TIMELINE = Timeline(LEAGUE_SEASON_KEY, "snapshot_at", ties=["teams"])

# Metrics aggregated over the teams in a snapshot. "step" is the delta from a team's previous stats.
# "known_games" counts its results that had kicked off by the snapshot; diverging from that count is
# anomalous, catching up with it is not. "usual_teams" is the previous snapshot's team count.
ANOMALY_METRICS = {
    "unexplained_games": """avg(greatest(0,
        abs(played - known_games) - coalesce(abs(previous.played - previous.known_games), 0)))""",
    "unearned_points": (
        f"max(abs(step.points - {POINTS_FOR_WIN} * step.wins - {POINTS_FOR_DRAW} * step.draws))"
    ),
    "totals_fell": """avg(int(least(
        step.played, step.wins, step.draws, step.goals_for, step.goals_against) < 0))""",
    "goals_per_new_game": (
        "max(greatest(abs(step.goals_for), abs(step.goals_against)) / greatest(step.played, 1))"
    ),
    "goal_imbalance": (
        "abs(sum(step.goals_for - step.goals_against)) / greatest(max(step.played), 1)"
    ),
    "rank_shift": "avg(abs(rank - previous.rank))",
    "missing_teams": "1 - count(*) / greatest(max(rank), max(usual_teams), count(*))",
    "strange_teams": "avg(int(previous is null and usual_teams is not null))",
}

# Weight of the all-league prior in each league's baseline, as a number of snapshots.
_PRIOR_SNAPSHOTS = 10
# Floor on the standard deviation, so that a zero-variance metric cannot get an unbounded score.
_MIN_STDDEV = 0.04


def compute_snapshot_metrics(
    standing_rows: DataFrame, results: DataFrame, incoming: DataFrame | None = None
) -> DataFrame:
    """Return one row per snapshot and metric, with a null ``value`` if it cannot be computed.

    Snapshots are compared with earlier ones from ``standing_rows``. Snapshots from ``incoming``
    are included with ``is_archived`` false, but are never used as the reference for another.
    """
    sources = {True: standing_rows} | ({} if incoming is None else {False: incoming})
    standings = union_all(
        identified_standings(df).select(
            *_SNAPSHOT_KEY,
            "team_id",
            "row_id",
            lit(is_archived).alias("is_archived"),
            *(col(name).cast("double") for name in _STAT_COLUMNS),
        )
        for is_archived, df in sources.items()
    )
    group_key = [*_SNAPSHOT_KEY, "is_archived"]
    standings = checkpoint(
        first_per_key(standings, [*group_key, "team_id"], desc("row_id"))
    )
    team_counts = _with_expected_team_count(
        checkpoint(standings.groupBy(*group_key).agg(count("*").alias("teams")))
    )
    # For a team's first snapshot, deltas are computed from zero.
    delta_exprs = (
        f"{name} - if(previous is null, 0, previous.{name}) as {name}"
        for name in _STAT_COLUMNS
    )
    metric_exprs = (
        expr(f"double({metric_sql}) as {name}")
        for name, metric_sql in ANOMALY_METRICS.items()
    )
    return (
        join_dimension(
            _with_previous_standings(standings, results), team_counts, group_key
        )
        .withColumn("step", struct(*map(expr, delta_exprs)))
        .groupBy(*group_key, "teams")
        .agg(*metric_exprs)
        .unpivot([*group_key, "teams"], list(ANOMALY_METRICS), "measure", "value")
    )


def _with_previous_standings(standings: DataFrame, results: DataFrame) -> DataFrame:
    def join_previous(
        timeline: Timeline, snapshots: DataFrame, games: DataFrame
    ) -> DataFrame:
        events = union_all([snapshots.withColumn("games", lit(0)), games])
        running_totals = timeline.with_running_totals(
            events, {"known_games": col("games")}
        )
        archived = running_totals.filter("is_archived").select(
            *TEAM_SEASON_KEY,
            "snapshot_at",
            "row_id",
            struct(*_STAT_COLUMNS, "known_games").alias("fact"),
        )
        return timeline.join_as_of(
            running_totals.filter("games = 0"), archived, "snapshot_at"
        )

    kickoffs = checkpoint(
        team_games(results).selectExpr(
            *TEAM_SEASON_KEY, "fixture_date as snapshot_at", "1 as games"
        )
    )
    return TEAM_SNAPSHOT_TIMELINE.run(
        join_previous, standings, kickoffs
    ).withColumnRenamed("fact", "previous")


def _with_expected_team_count(team_counts: DataFrame) -> DataFrame:
    def join_previous(timeline: Timeline, snapshots: DataFrame) -> DataFrame:
        archived = snapshots.filter("is_archived").withColumn("fact", col("teams"))
        return timeline.join_as_of(snapshots, archived, "snapshot_at")

    return _LEAGUE_SNAPSHOT_TIMELINE.run(join_previous, team_counts).withColumnRenamed(
        "fact", "usual_teams"
    )


def score_snapshots(
    metrics: DataFrame, since: datetime, threshold: float = 5.0
) -> DataFrame:
    """Score snapshots at or after ``since`` against baselines from earlier archived snapshots.

    ``score`` is the highest z-score across all metrics, floored at 0, and ``reason`` names that
    metric. A snapshot is ``suspicious`` if its score is at least ``threshold``.
    """
    metrics = checkpoint(metrics)
    history = metrics.filter(col("snapshot_at") < since).filter(
        "is_archived and value is not null"
    )
    league_stats = history.groupBy("league_id", "measure").agg(
        count("*").alias("polls"),
        F.sum("value").alias("total"),
        expr("sum(value * value) as squares"),
    )
    global_stats = history.groupBy("measure").agg(
        avg("value").alias("overall_mean"), expr("avg(value * value) as overall_square")
    )
    weight = col("polls") + _PRIOR_SNAPSHOTS
    mean = (col("total") + _PRIOR_SNAPSHOTS * col("overall_mean")) / weight
    mean_square = (col("squares") + _PRIOR_SNAPSHOTS * col("overall_square")) / weight
    stddev = sqrt(greatest(mean_square - mean * mean, lit(_MIN_STDDEV**2)))
    z_score = greatest((col("value") - mean) / stddev, lit(0.0))

    recent_metrics = metrics.filter(col("snapshot_at") >= since)
    return (
        join_dimension(recent_metrics, league_stats, ["league_id", "measure"])
        .fillna(0, ["polls", "total", "squares"])
        .join(
            broadcast(global_stats), "measure", "left"
        )  # one row per entry in ANOMALY_METRICS
        .groupBy(*_SNAPSHOT_KEY, "is_archived", "teams")
        .agg(F.max(struct(z_score.alias("score"), "measure")).alias("worst"))
        .select(
            *_SNAPSHOT_KEY,
            "is_archived",
            "teams",
            "worst.score",
            expr("if(worst.score > 0, worst.measure, null) as reason"),
            (col("worst.score") >= threshold).alias("suspicious"),
        )
    )
