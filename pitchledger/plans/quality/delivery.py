"""Freshness, coverage and load latency metrics for snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    trunc,
    year,
)

from pitchledger.functions.times import HOUR, SECOND, elapsed_units, utc_date
from pitchledger.operators.joins import union_all, union_with_label
from pitchledger.sources.workspace import checkpoint

# 2**14 buckets keep the standard error of a distinct count below 1%, at 16 KB per sketch.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_freshness(
    standing_rows: DataFrame, fixture_rows: DataFrame, stale_hours: int = 24
) -> DataFrame:
    """Return each league's latest snapshot times and its lag behind the latest snapshot overall."""
    timestamp_columns = ("last_update", "last_standings_at", "last_fixtures_at")
    snapshots = union_all(
        [
            standing_rows.selectExpr(
                "league_id",
                "updated_at as last_update",
                "snapshot_at as last_standings_at",
            ),
            fixture_rows.selectExpr("league_id", "snapshot_at as last_fixtures_at"),
        ]
    )
    leagues = checkpoint(
        snapshots.groupBy("league_id").agg(
            *(F.max(c).alias(c) for c in timestamp_columns)
        )
    )
    last_snapshot_at = greatest("last_standings_at", "last_fixtures_at")
    as_of = leagues.select(F.max(last_snapshot_at)).scalar()
    return (
        leagues.filter("league_id is not null")
        .withColumn("hours_behind", elapsed_units(last_snapshot_at, as_of, HOUR))
        .withColumn("stale", col("hours_behind") >= stale_hours)
    )


def compute_monthly_coverage(fixture_rows: DataFrame) -> DataFrame:
    """Count rows and estimate distinct fixtures and teams per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall rollups.
    """
    snapshot_date = utc_date("snapshot_at")
    monthly_sketches = fixture_rows.groupBy(
        year(snapshot_date).alias("year"), F.month(snapshot_date).alias("month")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("fixture_id", _HLL_LG_CONFIG_K).alias("fixtures"),
        hll_union(
            hll_sketch_agg("home_team_id", _HLL_LG_CONFIG_K),
            hll_sketch_agg("away_team_id", _HLL_LG_CONFIG_K),
        ).alias("teams"),
    )
    return (
        monthly_sketches.rollup("year", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("fixtures")).alias("fixtures"),
            hll_sketch_estimate(hll_union_agg("teams")).alias("teams"),
        )
        .selectExpr(
            "if(year is null, 'all', if(month is null, 'year', 'month')) as level",
            "bigint(year) as year",
            "bigint(month) as month",
            "row_count",
            "fixtures",
            "teams",
        )
    )


def compute_load_delay_quantiles(
    fixture_rows: DataFrame, standing_rows: DataFrame
) -> DataFrame:
    """Estimate quantiles of the snapshot-to-load delay in seconds, per dataset and month."""
    month = trunc(utc_date("snapshot_at"), "month").alias("month")
    delay = elapsed_units("snapshot_at", "loaded_at", SECOND)
    quantiles = percentile_approx(delay, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        union_with_label(
            "dataset", {"fixtures": fixture_rows, "standings": standing_rows}
        )
        .groupBy("dataset", month)
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
            F.max(delay).alias("max_delay"),
        )
    )
