"""Streaming queries that monitor polling gaps and standings lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    least,
    timestamp_micros,
    unix_micros,
    when,
)

from pitchledger.config import LEAGUE_SEASON_KEY, TEAM_SEASON_KEY
from pitchledger.functions.predicates import all_not_null
from pitchledger.functions.times import (
    DAY,
    HOUR,
    elapsed_units,
    to_micros,
    micros_between,
    period_number,
)
from pitchledger.operators.joins import join_dimension, union_all
from pitchledger.operators.timeline import Timeline
from pitchledger.plans.archive import identified_standings, is_finished
from pitchledger.sources.workspace import cached, checkpoint
from pitchledger.streaming.runner import StreamRunner

_MATCH_KEY_COLUMNS = ("fixture_id", *LEAGUE_SEASON_KEY, "fixture_date", "home_team_id")
_LAG_SCHEMA = """fixture_id bigint, league_id string, season string, fixture_date timestamp,
    home_team_id bigint, reflected_at timestamp, lag_hours bigint"""


def sessionize_polls(polls_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group each league's polls into runs with no gap longer than ``max_gap``.

    A run cannot end inside a period of length ``max_gap``. Polls are therefore pre-aggregated by
    period, and the window only has to sort a few dozen periods per year.
    """
    periods_df = polls_df.groupBy(
        "league_id", period_number("snapshot_at", max_gap)
    ).agg(
        F.min("snapshot_at").alias("first_poll"),
        F.max("snapshot_at").alias("last_poll"),
        count("*").alias("polls"),
        F.sum("row_count").alias("row_count"),
    )
    league_window = Window.partitionBy("league_id").orderBy("first_poll")
    gap_micros = micros_between(lag("last_poll").over(league_window), "first_poll")
    return (
        periods_df.withColumn("is_break", gap_micros > to_micros(max_gap))
        .withColumn("run", count_if("is_break").over(league_window))
        .groupBy("league_id", "run")
        .agg(
            F.min("first_poll").alias("run_start"),
            F.max("last_poll").alias("run_end"),
            F.sum("polls").alias("polls"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("run")
    )


def feed_runs(
    fixtures_df: DataFrame, runner: StreamRunner, max_gap: timedelta = timedelta(days=8)
) -> DataFrame:
    """Maintain each league's uninterrupted polling runs in the ``runs`` table.

    A session window would require a watermark and drop late data. Instead, polls are stored and
    runs are recomputed for the leagues in each batch, so a late poll can still merge two runs.
    """
    counts_df = (
        fixtures_df.filter("league_id is not null")
        .groupBy("league_id", "snapshot_at")
        .agg(count("*").alias("row_count"))
    )
    polls_table = runner.keyed_table(
        "polls", ["league_id", "snapshot_at"], counts_df.schema, ["league_id"]
    )
    runs_table = runner.keyed_table(
        "runs", ["league_id"], sessionize_polls(counts_df, max_gap).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_leagues_df = (
            polls_table.upsert(batch_df, batch_id).select("league_id").distinct()
        )
        runs_table.upsert(
            sessionize_polls(polls_table.read_matching(changed_leagues_df), max_gap),
            batch_id,
        )

    runner.run(counts_df, process_batch)
    return runs_table.read()


def build_lag_events(
    fixtures_df: DataFrame, standings_df: DataFrame, horizon_days: int
) -> DataFrame:
    """Union finished matches and polled standings into events by (home) team and ``instant``.

    Match events have a ``fixture_id``. Standing events have ``covers_day``, the last UTC day whose
    matches they can reflect: the earlier of the update day and the poll day. Standings updated more
    than ``horizon_days`` before their poll cannot reflect any match in time and are filtered out.
    """
    matches_df = fixtures_df.filter(
        is_finished() & all_not_null(*_MATCH_KEY_COLUMNS)
    ).selectExpr(
        *LEAGUE_SEASON_KEY,
        "home_team_id as team_id",
        "fixture_date as instant",
        "fixture_id",
    )
    update_day, poll_day = (
        period_number(column, DAY) for column in ("updated_at", "snapshot_at")
    )
    polls_df = identified_standings(
        standings_df.filter(update_day >= poll_day - horizon_days)
    ).select(
        *TEAM_SEASON_KEY,
        col("snapshot_at").alias("instant"),
        least(update_day, poll_day).alias("covers_day"),
    )
    return union_all([matches_df, polls_df])


def find_first_reflecting_standings(
    events_df: DataFrame, horizon_days: int
) -> DataFrame:
    """Find the first standing that reflects each match within the horizon.

    ``events_df`` is the output of ``build_lag_events``. It is read more than once and should be
    materialized or checkpointed.
    """
    is_within_horizon = micros_between("instant", "first_at") <= to_micros(
        horizon_days * DAY
    )
    return (
        _with_first_same_day_poll(events_df)
        .select(
            "fixture_id",
            *LEAGUE_SEASON_KEY,
            col("instant").alias("fixture_date"),
            col("team_id").alias("home_team_id"),
            when(is_within_horizon, col("first_at")).alias("reflected_at"),
        )
        .withColumn("lag_hours", elapsed_units("fixture_date", "reflected_at", HOUR))
    )


def _with_first_same_day_poll(events_df: DataFrame) -> DataFrame:
    """Return matches with ``first_at``, the first poll after kick-off that covers the match day.

    A poll reflects exactly the matches before its cutoff, which is the earlier of the poll time and
    the end of ``covers_day``. A single as-of join in reverse time order therefore handles all of a
    team's matches without generating match-poll pairs.
    """
    # Matches have a null covers_day, so their cutoff is the kick-off time.
    cutoff_micros = least(
        unix_micros("instant"), (col("covers_day") + 1) * to_micros(DAY)
    )

    def join_first_poll(timeline: Timeline, df: DataFrame) -> DataFrame:
        matches_df = df.filter("fixture_id is not null").drop("instant", "covers_day")
        polls_df = df.filter("covers_day is not null")
        poll_times_df = polls_df.selectExpr(
            *TEAM_SEASON_KEY, "mirrored", "instant as fact"
        )
        return timeline.without_copies(
            timeline.join_as_of(matches_df, poll_times_df, "mirrored", least=True)
        )

    reversed_df = events_df.withColumn("mirrored", timestamp_micros(-cutoff_micros))
    joined_df = Timeline(TEAM_SEASON_KEY, "mirrored", ties=["fixture_id"]).run(
        join_first_poll, reversed_df
    )
    kickoff = timestamp_micros(-unix_micros("mirrored"))
    return joined_df.withColumn("instant", kickoff).withColumnRenamed(
        "fact", "first_at"
    )


def standings_lag(
    fixtures_df: DataFrame,
    standings_df: DataFrame,
    runner: StreamRunner,
    horizon_days: int = 21,
) -> DataFrame:
    """Track in ``lags`` how long the home team's standing took to reflect each finished match.

    A stream-stream outer join would require watermarks and drop late data. Instead, events from
    both streams are stored. Each batch reads back only the events for its teams that fall within
    the horizon before or after each team's new events, and recomputes the affected lags.
    """
    stream_df = build_lag_events(fixtures_df, standings_df, horizon_days)
    events_table = runner.table("events", stream_df.schema, TEAM_SEASON_KEY)
    lags_table = runner.keyed_table("lags", _MATCH_KEY_COLUMNS, _LAG_SCHEMA)
    horizon_micros = to_micros(horizon_days * DAY)

    def filter_within_horizon(df: DataFrame, time_ranges_df: DataFrame) -> DataFrame:
        """Return the matches whose lag new events can change, and the polls that can reflect them."""
        upper_bound = col("last") + when(
            isnull("fixture_id"), horizon_micros
        ).otherwise(0)
        is_in_range = unix_micros("instant").between(
            col("first") - horizon_micros, upper_bound
        )
        return (
            join_dimension(df, time_ranges_df, TEAM_SEASON_KEY, "inner")
            .filter(is_in_range)
            .drop("first", "last")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = events_table.append(batch_df.distinct(), batch_id)
        event_micros = unix_micros("instant")
        bounds = F.min(event_micros).alias("first"), F.max(event_micros).alias("last")
        with cached(new_df.groupBy(*TEAM_SEASON_KEY).agg(*bounds)) as time_ranges_df:
            existing_df = events_table.read_matching(
                time_ranges_df.select(*TEAM_SEASON_KEY), before=batch_id
            )
            history_df = checkpoint(filter_within_horizon(existing_df, time_ranges_df))
        lags_table.upsert(
            find_first_reflecting_standings(
                new_df.unionByName(history_df), horizon_days
            ),
            batch_id,
        )

    runner.run(stream_df, process_batch)
    return lags_table.read()
