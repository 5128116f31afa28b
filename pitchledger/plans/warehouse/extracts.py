"""Archive extracts for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchledger.config import COMPLETED_FILTER


def filter_fixtures_by_status(
    fixture_rows: DataFrame, season: str, status_filter: str = COMPLETED_FILTER
) -> DataFrame:
    """Return the season's deduplicated rows with a status in the hyphen-separated filter."""
    predicate = (col("season") == season) & col("status_short").isin(
        status_filter.split("-")
    )
    return (
        fixture_rows.filter(predicate)
        .select(
            "row_id",
            "snapshot_at",
            "league_id",
            "fixture_id",
            "fixture_date",
            "status_short",
            "home_team_id",
            "away_team_id",
            "home_goals",
            "away_goals",
            "fulltime_home_goals",
            "fulltime_away_goals",
        )
        .distinct()
    )
