"""History jobs over the declared sources."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pitchledger.plans.history import changes
from pitchledger.sources.catalog import FIXTURE_ROWS, STANDING_ROWS
from pitchledger.sources.tables import Table
from pitchledger.sources.workspace import resolve_output_dir


def standings_change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``standings_history``, an SCD Type 2 table of each team's standing.

    A new version starts when rank, points, games played or goal difference changes. Validity
    intervals have no gaps or overlaps, and the current version has a null ``valid_to``.
    """
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/standings_history")
    return table.replace(
        changes.build_standing_versions(STANDING_ROWS.read(spark, data_dir))
    )


def fixture_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every observed change of a fixture's date, status or score.

    Each row compares two consecutive snapshots of a fixture and has the old and new values of all
    tracked columns, so that consumers can follow changes without reading every snapshot.
    """
    return changes.detect_fixture_changes(FIXTURE_ROWS.read(spark, data_dir))


def rank_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each team's rank history, including its time in first place.

    Returns one row per league season and team. Snapshots before a team's first game are ignored,
    because their ranks are arbitrary. A rank is assumed to hold until the next snapshot.
    """
    return changes.summarize_rank_history(STANDING_ROWS.read(spark, data_dir))


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension, with every historical name and a flag for the current one.

    Names are taken from standings and fixtures and compared exactly, so each spelling gets its own
    row. The most recently seen name is current.
    """
    return changes.build_team_name_history(
        STANDING_ROWS.read(spark, data_dir), FIXTURE_ROWS.read(spark, data_dir)
    )


def league_tables_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2023, 9, 1, tzinfo=UTC),
) -> DataFrame:
    """Return every league table as of ``moment``, ignoring data loaded later.

    This reproduces what a report would have shown at that point in time: the latest snapshot of
    each league season that had been both taken and loaded.
    """
    return changes.get_standings_as_of(STANDING_ROWS.read(spark, data_dir), moment)
