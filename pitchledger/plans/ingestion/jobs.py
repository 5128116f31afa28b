"""Ingestion jobs that read from the source catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pitchledger.plans.ingestion import documents, drift, landing, series, targets
from pitchledger.sources.catalog import (
    API_RESPONSES,
    INGEST_TARGETS,
    RAW_LEAGUES,
    RAW_STANDINGS,
    attach_warehouse,
    read_datasets,
)
from pitchledger.sources.tables import Table

logger = logging.getLogger(__name__)


def _resolve_and_report(
    spark: SparkSession, data_dir: str, out_dir: str | None, must_resolve: bool
) -> DataFrame:
    table = Table(
        spark, f"{attach_warehouse(spark, data_dir, out_dir)}/target_resolution"
    )
    resolved_df = table.replace(
        targets.resolve_targets(
            INGEST_TARGETS.read(spark, data_dir), RAW_LEAGUES.read(spark, data_dir)
        )
    )
    failure_count, sample_failure = resolved_df.selectExpr(
        "count(failure)", "min(failure)"
    ).first()
    if failure_count:
        message = f"{failure_count} unresolved targets in {table.path}, such as: {sample_failure}"
        if must_resolve:
            raise LookupError(message)
        logger.warning(message)
    return resolved_df


def resolve_league_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    must_resolve: bool = False,
) -> DataFrame:
    """Resolve each target's league id with a case-insensitive name lookup.

    The ``target_resolution`` table records a failure message for every unresolved target. With
    ``must_resolve``, any unresolved target also raises ``LookupError``.
    """
    resolved_df = _resolve_and_report(spark, data_dir, out_dir, must_resolve)
    return resolved_df.select("target_id", "outcome", "league_id", "list_load_id")


def plan_ingest_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    must_resolve: bool = False,
) -> DataFrame:
    """List the API requests for a fetcher to send, one per resolved target and configured feed.

    Each row has the endpoint, the request parameters (league id, season and status filter), and the
    output snapshot's folder and name. Unresolved targets are reported as in ``resolve_league_ids``
    and skipped.
    """
    return targets.plan_requests(
        _resolve_and_report(spark, data_dir, out_dir, must_resolve)
    )


def league_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every league in the feed with the number of other leagues that share its name.

    Operators specify leagues by name, but names are not unique. Check ``namesakes`` before using a
    name as a target or mart filter. Name and country come from the latest league list.
    """
    return targets.build_league_catalog(RAW_LEAGUES.read(spark, data_dir))


def land_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid responses as snapshot files and return the outcome of every response.

    A response is ``landed`` unless it has no usable target (``no_request``), failed
    (``http_error``), is not a JSON object (``unreadable``), reports errors (``api_error``), or its
    file name is already assigned to another response (``name_taken``). The job is idempotent: files
    are never overwritten, and a rerun writes only what is missing.
    """
    zone = landing.LandingZone(
        spark, f"{attach_warehouse(spark, data_dir, out_dir)}/landing"
    )
    receipts_df = zone.land(
        API_RESPONSES.read(spark, data_dir), INGEST_TARGETS.read(spark, data_dir)
    )
    return receipts_df.select("response_id", "outcome", "file_path")


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the planned requests that have no valid response, as input for a retry.

    ``attempts`` is 0 for a request that was never sent. ``worth_retrying`` is false if the feed
    rejected the request with a non-retryable error, since retrying would only waste API quota.
    """
    targets_df = INGEST_TARGETS.read(spark, data_dir)
    resolved_df = targets.resolve_targets(targets_df, RAW_LEAGUES.read(spark, data_dir))
    validated_df = landing.validate_responses(
        API_RESPONSES.read(spark, data_dir), targets_df
    )
    return landing.find_unanswered_requests(
        targets.plan_requests(resolved_df), validated_df
    )


def scan_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope header of every raw document.

    Returns one row per load with the request parameters, pagination and response size, for quick
    inspection without flattening the payload. Header fields are null for unparseable documents.
    """
    return documents.parse_headers(
        read_datasets(spark, data_dir, "standings", "fixtures", "leagues")
    )


def gate_envelopes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fail_on_reject: bool = False,
) -> DataFrame:
    """Validate the raw documents and quarantine the invalid ones.

    Documents are written unchanged, in a single pass, to ``gated_documents``, partitioned by
    verdict. ``verdict=accepted`` holds the valid ones; the other two partitions are the quarantine.
    With ``fail_on_reject``, any invalid document fails the job and nothing is published.
    """
    warehouse_dir = attach_warehouse(spark, data_dir, out_dir)
    raw_df = read_datasets(spark, warehouse_dir, "standings", "fixtures", "leagues")
    table = Table(spark, f"{warehouse_dir}/gated_documents")
    validated_df = table.replace(
        documents.validate_documents(raw_df, fail_on_reject), partition_by=["verdict"]
    )
    return validated_df.select("dataset", "load_id", "verdict", "error_count")


def parse_snapshot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse snapshot file names and compare the season in each name with that in the payload.

    File names are easy to filter on but can be wrong. A path that violates the naming convention or
    has an invalid timestamp is returned with ``conforms`` false and no parsed components.
    """
    return documents.parse_file_paths(
        read_datasets(spark, data_dir, "standings", "fixtures")
    )


def compact_raw_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the raw standings to ``raw_standings_compact``, leaving out unchanged repeats.

    A table changes only on matchdays, so many polls repeat the one before. One row is returned per
    document that stays, with how many ``copies`` it stands for. The raw table is only read.
    """
    warehouse_dir = attach_warehouse(spark, data_dir, out_dir)
    table = Table(spark, f"{warehouse_dir}/raw_standings_compact")
    compacted_df = table.replace(
        series.drop_consecutive_duplicates(RAW_STANDINGS.read(spark, warehouse_dir))
    )
    return compacted_df.selectExpr(
        "load_id",
        "league_id",
        "season",
        "landed_at as first_landed_at",
        "last_landed_at",
        "copies",
    )


def envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every JSON path and type in the raw documents to detect schema drift.

    Staging ignores unknown keys and converts unexpected types to null. A path or type with a recent
    ``first_landed_at`` or a low ``document_count`` indicates that this is happening.
    """
    return drift.build_json_path_inventory(
        read_datasets(spark, data_dir, "standings", "fixtures")
    )


def ingest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which no valid snapshot arrived for a league season.

    Returns one row per range of missing UTC days between two deliveries. Days before the first
    delivery or after the last are not gaps; ``league_freshness`` covers stale feeds.
    """
    return series.find_delivery_gaps(
        read_datasets(spark, data_dir, "standings", "fixtures")
    )


def incomplete_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paginated responses with missing pages.

    Returns one row per UTC day and request (a league season plus its status filter or date range).
    Staging cannot detect missing pages, so their records would be silently omitted.
    """
    return series.find_missing_pages(
        read_datasets(spark, data_dir, "standings", "fixtures")
    )
