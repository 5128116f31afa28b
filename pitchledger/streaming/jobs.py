"""Streaming job entry points for the catalog's sources.

Each job processes the data that has arrived since its last run with the same ``out_dir`` and
returns its output table. Given an ``interval`` such as ``"1 minute"``, it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pitchledger.operators.joins import union_with_label
from pitchledger.sources.catalog import (
    FIXTURE_ROWS,
    RAW_DATASETS,
    RAW_FIXTURES,
    RAW_STANDINGS,
    STANDING_ROWS,
    attach_warehouse,
)
from pitchledger.sources.workspace import resolve_output_dir
from pitchledger.streaming import documents, polls, scores
from pitchledger.streaming.loader import RawLoader, load_new_files
from pitchledger.streaming.runner import StreamRunner


def _create_runner(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    interval: str | None,
) -> tuple[str, StreamRunner]:
    """Return the source directory and a runner that writes the stream's tables to the warehouse."""
    warehouse_dir = attach_warehouse(spark, data_dir, out_dir)
    return warehouse_dir if out_dir else data_dir, StreamRunner(
        spark, f"{warehouse_dir}/{name}", interval
    )


def load_snapshot_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new snapshot files from ``data_dir`` into raw tables and return document counts.

    ``out_dir`` can then be used as the ``data_dir`` of any job that reads raw documents.
    """
    target_dir = resolve_output_dir(spark, out_dir)
    loaders = {
        dataset: RawLoader(
            spark, data_dir, source.snapshot_folders, source.path(target_dir)
        )
        for dataset, source in RAW_DATASETS.items()
    }
    load_new_files(spark, loaders.values())
    loaded_df = union_with_label(
        "dataset", {name: loader.loaded() for name, loader in loaders.items()}
    )
    return loaded_df.groupBy("dataset").agg(
        count("*").alias("documents"), F.max("loaded_at").alias("last_loaded_at")
    )


def stream_stage_fixtures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate incoming fixtures documents and append their rows to a staging table.

    Unlike the staging view, the table is materialized, so each document is parsed only once.
    Malformed documents and error responses go to a quarantine table with their raw text.
    """
    source_dir, runner = _create_runner(
        spark, data_dir, out_dir, "stage_fixtures", interval
    )
    return documents.stage_fixtures(
        RAW_FIXTURES.stream(spark, source_dir), runner
    ).select(
        "load_id",
        "position",
        "landed_at",
        "league_id",
        "season",
        "fixture_id",
        "fixture_date",
        "status_short",
        "home_team_id",
        "away_team_id",
        "home_goals",
        "away_goals",
    )


def stream_latest_standings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest standing for each team and league season.

    Rows are ordered by the feed's update timestamp, so an older document that arrives late has no
    effect. Teams are never deleted.
    """
    source_dir, runner = _create_runner(
        spark, data_dir, out_dir, "latest_standings", interval
    )
    return documents.latest_standings(RAW_STANDINGS.stream(spark, source_dir), runner)


def stream_prediction_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Predict incoming fixtures and delete the predictions of those that start or are cancelled.

    Only each fixture's latest document is used. Standings are read from the archive as of the
    start of the stream.
    """
    source_dir, runner = _create_runner(
        spark, data_dir, out_dir, "prediction_refresh", interval
    )
    return documents.refresh_predictions(
        RAW_FIXTURES.stream(spark, source_dir),
        STANDING_ROWS.read(spark, source_dir),
        runner,
    )


def stream_ingest_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count accepted, rejected and late-loaded documents per hour.

    A load is assigned to the UTC hour in which its file landed, regardless of when it arrives. It
    is late if more than two hours passed between landing and loading.
    """
    source_dir, runner = _create_runner(
        spark, data_dir, out_dir, "ingest_health", interval
    )
    raw_df = union_with_label(
        "dataset",
        {
            "standings": RAW_STANDINGS.stream(spark, source_dir),
            "fixtures": RAW_FIXTURES.stream(spark, source_dir),
        },
    )
    return documents.track_hourly_load_health(raw_df, runner)


def stream_final_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a feed with one row per finished match.

    Each row comes from the earliest poll with a final score, as a notification would have reported
    it; later corrections are ignored. ``minutes_after_kickoff`` indicates the feed's latency.
    """
    source_dir, runner = _create_runner(
        spark, data_dir, out_dir, "final_scores", interval
    )
    return scores.final_scores(FIXTURE_ROWS.stream(spark, source_dir), runner)


def stream_live_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update league totals, retracting results that are corrected or withdrawn.

    The stored totals always match ``table_from_results`` over the rows received so far.
    """
    source_dir, runner = _create_runner(
        spark, data_dir, out_dir, "live_table", interval
    )
    return scores.live_table(FIXTURE_ROWS.stream(spark, source_dir), runner)


def stream_feed_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each league's polls into runs, so that outages appear as gaps between runs.

    A gap of more than eight days ends a run, since most leagues are polled weekly. A late-arriving
    poll can extend a run or merge two runs.
    """
    source_dir, runner = _create_runner(spark, data_dir, out_dir, "feed_runs", interval)
    return polls.feed_runs(FIXTURE_ROWS.stream(spark, source_dir), runner)


def stream_standings_lag(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Measure how long the standings take to reflect each finished match.

    The lag is the time from kick-off to the first poll in which the home team's standing was
    updated on or after the match day. It is null unless such a poll has occurred within 21 days.
    """
    source_dir, runner = _create_runner(
        spark, data_dir, out_dir, "standings_lag", interval
    )
    return polls.standings_lag(
        FIXTURE_ROWS.stream(spark, source_dir),
        STANDING_ROWS.stream(spark, source_dir),
        runner,
    )
