"""Validate fetched API responses and write the valid ones as snapshot files."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    expr,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    timestamp_seconds,
    try_element_at,
    when,
)

from pitchledger.config import FEEDS, Feed
from pitchledger.functions import envelope
from pitchledger.functions.names import snapshot_name, snapshot_path
from pitchledger.functions.times import SECOND, period_number
from pitchledger.operators.joins import join_dimension
from pitchledger.operators.selection import first_per_key
from pitchledger.sources.snapshots import write_snapshots
from pitchledger.sources.tables import Table
from pitchledger.sources.workspace import cached, checkpoint

logger = logging.getLogger(__name__)

LANDED = "landed"

_MIN_HTTP_ERROR_STATUS = 400
# A fetcher may reuse response ids across runs, so the key includes the fetch time.
_RESPONSE_KEY = ["response_id", "fetched_at"]
_RESPONSE_KEY_SCHEMA = "response_id bigint, fetched_at timestamp"
_RECEIPT_SCHEMA = f"{_RESPONSE_KEY_SCHEMA}, outcome string, file_path string"


def validate_responses(
    responses_df: DataFrame, targets_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Add the first applicable ``rejection`` to each response, or a ``file_path`` if it is valid."""
    folder_map = create_map(
        *(lit(part) for f in feeds for part in (f.endpoint, f.folder))
    )
    folder = try_element_at(folder_map, col("endpoint"))
    name = snapshot_name(folder, col("league_name"), col("season"))
    status = col("http_status")
    rejection = (
        when(name.isNull(), "no_request")
        .when(status.isNull() | (status >= _MIN_HTTP_ERROR_STATUS), "http_error")
        .otherwise(nullif("verdict", lit(envelope.ACCEPTED)))
    )
    path = when(rejection.isNull(), snapshot_path(folder, col("fetched_at"), name))
    parsed_df = responses_df.select("*", envelope.parse_document("body")).withColumn(
        "verdict", envelope.verdict()
    )
    target_lookup_df = targets_df.select("target_id", "league_name", "season")
    return join_dimension(parsed_df, target_lookup_df, ["target_id"]).select(
        *responses_df.drop("body").columns,
        rejection.alias("rejection"),
        path.alias("file_path"),
    )


def find_unanswered_requests(
    requests_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    """Return the planned requests that have no valid response, flagging the retryable ones.

    A request is retryable unless its latest response was an API error or an HTTP client error
    other than 408 (timeout) or 429 (rate limit).
    """
    request_key = ["target_id", "endpoint"]
    last_attempt = max_by(
        struct("rejection", "http_status"), struct("fetched_at", "response_id")
    )
    attempts_df = validated_df.groupBy(*request_key).agg(
        count("*").alias("attempts"),
        bool_or(isnull("rejection")).alias("is_answered"),
        last_attempt.alias("last"),
    )
    is_non_retryable = expr(
        """last.rejection = 'api_error'
        or last.http_status between 400 and 499 and last.http_status not in (408, 429)"""
    )
    return (
        requests_df.join(attempts_df, request_key, "left")
        .filter("is_answered is not true")
        .select(
            *request_key,
            "league_id",
            "season",
            coalesce("attempts", lit(0)).alias("attempts"),
            col("last.rejection").alias("last_outcome"),
            col("last.http_status").alias("last_status"),
            (~is_non_retryable.eqNullSafe(True)).alias("worth_retrying"),
        )
    )


def assign_file_paths(
    validated_df: DataFrame, already_landed_df: DataFrame
) -> DataFrame:
    """Build receipts for validated responses, assigning each file path to exactly one response.

    File name timestamps have one-second precision, so paths can collide. A response that has
    already landed keeps its path; otherwise the earliest fetched response gets it.
    """
    candidate_cols = ["file_path", *_RESPONSE_KEY]
    candidates_df = already_landed_df.select(
        *candidate_cols, lit(False).alias("is_new")
    ).unionByName(
        validated_df.filter("file_path is not null").select(
            *candidate_cols, lit(True).alias("is_new")
        )
    )
    assigned_df = first_per_key(
        candidates_df, ["file_path"], "is_new", "fetched_at", "response_id"
    )
    owners_df = assigned_df.select("file_path", struct(*_RESPONSE_KEY).alias("owner"))
    path_outcome = when(col("owner") == struct(*_RESPONSE_KEY), LANDED).otherwise(
        "name_taken"
    )
    outcome = coalesce("rejection", path_outcome).alias("outcome")
    return join_dimension(validated_df, owners_df, ["file_path"]).select(
        *_RESPONSE_KEY, outcome, "file_path"
    )


class LandingZone:
    """A directory holding snapshot files, a receipt per response, and rejected response bodies."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.receipts = Table(spark, f"{root}/receipts", _RECEIPT_SCHEMA)
        self.rejected = Table(spark, f"{root}/rejected")
        self._finished = Table(spark, f"{root}/finished", _RESPONSE_KEY_SCHEMA)

    def landed(self) -> DataFrame:
        """Return the receipts of all responses that have a snapshot."""
        return self.receipts.read().filter(_is_landed())

    def land(
        self,
        responses_df: DataFrame,
        targets_df: DataFrame,
        feeds: Sequence[Feed] = FEEDS,
    ) -> DataFrame:
        """Write valid responses as snapshots, quarantine the rest, and return all their receipts.

        Receipts act as a write-ahead log: they are committed before any file is written and are
        never updated. Responses are marked finished last. A rerun after an interruption therefore
        keeps the same outcomes and writes only what is missing; a rerun after a complete run reads
        no response bodies and writes nothing.
        """
        keys_df = responses_df.select(_RESPONSE_KEY)
        time_filter = _build_fetched_at_filter(keys_df)
        finished_df = self._finished.read().filter(time_filter)
        unfinished_df = keys_df.join(finished_df, _RESPONSE_KEY, "left_anti")
        if not unfinished_df.isEmpty():
            prior_receipts_df = self.receipts.read().filter(time_filter)
            validated_df = validate_responses(responses_df, targets_df, feeds)
            new_df = checkpoint(
                validated_df.join(prior_receipts_df, _RESPONSE_KEY, "left_anti")
            )
            self.receipts.append(
                assign_file_paths(new_df, prior_receipts_df.filter(_is_landed()))
            )
            pending_df = (
                self.receipts.read()
                .filter(time_filter)
                .join(finished_df, _RESPONSE_KEY, "left_anti")
            )
            self._store(responses_df.join(pending_df, _RESPONSE_KEY), time_filter)
            self._finished.append(unfinished_df)
        return (
            self.receipts.read()
            .filter(time_filter)
            .join(keys_df, _RESPONSE_KEY, "left_semi")
        )

    def _store(self, responses_df: DataFrame, time_filter: Column) -> None:
        """Write snapshots and rejected rows, caching the response-receipt join that both use."""
        with cached(responses_df):
            files_df = responses_df.filter(_is_landed()).selectExpr(
                "file_path", "body as raw_data"
            )
            written_count = write_snapshots(files_df, self.root)
            logger.info("Stored %d new snapshots in %s", written_count, self.root)
            rejected_df = responses_df.filter(~_is_landed())
            if self.rejected.exists():
                # Duplicates arise only if a run stopped just before marking its responses finished.
                existing_df = (
                    self.rejected.read().filter(time_filter).select(_RESPONSE_KEY)
                )
                if not existing_df.join(
                    rejected_df, _RESPONSE_KEY, "left_semi"
                ).isEmpty():
                    rejected_df = rejected_df.join(
                        existing_df, _RESPONSE_KEY, "left_anti"
                    )
            self.rejected.append(rejected_df)


def _is_landed() -> Column:
    return col("outcome") == LANDED


def _build_fetched_at_filter(keys_df: DataFrame) -> Column:
    """Build a ``fetched_at`` range filter that lets scans skip files from other runs.

    The range is widened to whole seconds because responses fetched within the same second can
    collide on file name.
    """
    second = period_number("fetched_at", SECOND)
    start, end = keys_df.agg(F.min(second), F.max(second) + 1).first()
    if start is None:
        return lit(False)
    return col("fetched_at").between(
        *(timestamp_seconds(lit(bound)) for bound in (start, end))
    )
