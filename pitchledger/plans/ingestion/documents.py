"""Row-level parsing and validation of raw documents. None of these transformations shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnotnull,
    raise_error,
    regexp_extract,
    when,
)

from pitchledger.functions import envelope
from pitchledger.functions.fields import Field
from pitchledger.functions.names import SNAPSHOT_PATH_PATTERN
from pitchledger.functions.times import parse_stamp
from pitchledger.sources.catalog import ENVELOPE_SCHEMA

HEADER_FIELDS = (
    Field("endpoint", "get", "string"),
    Field("league_id", "parameters.league", "string"),
    Field("season", "parameters.season", "string"),
    Field("results", "results", "bigint"),
    Field("page", "paging.current", "bigint"),
    Field("page_total", "paging.total", "bigint"),
)


def parse_headers(raw_df: DataFrame) -> DataFrame:
    """Parse each envelope header into typed columns. ``raw_df`` must have a ``dataset`` column."""
    parsed_df = raw_df.select("dataset", "load_id", envelope.parse_document("raw_data"))
    return parsed_df.withColumn("header", envelope.cast(ENVELOPE_SCHEMA)).select(
        "dataset",
        "load_id",
        envelope.is_json_object().alias("readable"),
        *(field.read("header") for field in HEADER_FIELDS),
        envelope.response_count().alias("response_count"),
    )


def validate_documents(raw_df: DataFrame, fail_on_reject: bool = False) -> DataFrame:
    """Add each document's validation ``verdict`` and ``error_count`` to ``raw_df``.

    With ``fail_on_reject``, evaluating the verdict of a rejected document raises an error.
    """
    validated_df = (
        raw_df.select("*", envelope.parse_document("raw_data"))
        .withColumn("verdict", envelope.verdict())
        .withColumn("error_count", envelope.error_count(col("verdict")))
        .drop(envelope.DOCUMENT_COLUMN)
    )
    if not fail_on_reject:
        return validated_df
    rejection_error = raise_error(
        format_string("Document %s is rejected: %s", "file_path", "verdict")
    )
    is_accepted = col("verdict") == envelope.ACCEPTED
    return validated_df.withColumn(
        "verdict", when(is_accepted, envelope.ACCEPTED).otherwise(rejection_error)
    )


def parse_file_paths(raw_df: DataFrame) -> DataFrame:
    """Parse each valid ``file_path`` into its parts and check its season against the document's."""
    folder, timestamp_str, subject, season = (
        regexp_extract("file_path", SNAPSHOT_PATH_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    is_valid_path = isnotnull("snapshot_at")
    return (
        raw_df.select(
            "dataset", "load_id", "file_path", envelope.parse_document("raw_data")
        )
        .withColumn("stamp", timestamp_str)
        .withColumn("snapshot_at", expr(parse_stamp("stamp")))
        .select(
            "dataset",
            "load_id",
            is_valid_path.alias("conforms"),
            when(is_valid_path, folder).alias("folder"),
            "snapshot_at",
            when(is_valid_path, subject).alias("subject"),
            when(is_valid_path, season).alias("name_season"),
            when(is_valid_path, season == envelope.value("parameters.season")).alias(
                "season_agrees"
            ),
        )
    )
