"""Expressions for building snapshot paths and normalizing team names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, pandas_udf, translate, trim

from pitchledger.functions.times import format_snapshot_timestamp

SNAPSHOT_ROOT = "raw"

# Captures folder, timestamp, subject and season. The folder is repeated in the file name.
SNAPSHOT_PATH_PATTERN = r"^raw/([^/]+)/(\d{8}T\d{6}Z)_\1_([^/]+)_season_(\d{4})\.json\z"


def slug(name: Column | str) -> Column:
    """Lowercase the name and replace spaces with underscores, preserving accents."""
    return translate(lower(name), " ", "_")


def snapshot_name(folder: Column, league_name: Column, season: Column) -> Column:
    """Build ``FOLDER_SLUG_season_SEASON``, or null if any part is null."""
    return concat(
        folder, lit("_"), slug(league_name), lit("_season_"), season.cast("string")
    )


def snapshot_path(folder: Column, fetched_at: Column, name: Column) -> Column:
    """Build ``raw/FOLDER/TIMESTAMP_NAME.json``, or null if any part is null."""
    file_name = concat(
        format_snapshot_timestamp(fetched_at), lit("_"), name, lit(".json")
    )
    return concat(lit(f"{SNAPSHOT_ROOT}/"), folder, lit("/"), file_name)


def comparable_name(name: Column | str) -> Column:
    """Normalize a name for comparison: apply Unicode NFC, lowercase and trim.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct
    names to limit the overhead.
    """

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return trim(lower(normalize_nfc(name)))
