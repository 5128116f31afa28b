"""Completeness checks and deduplication for each league season's time series of documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit

from pitchledger.config import LEAGUE_SEASON_KEY
from pitchledger.functions import envelope
from pitchledger.functions.fields import to_integer
from pitchledger.functions.predicates import all_not_null
from pitchledger.functions.times import utc_date
from pitchledger.operators.joins import join_dimension
from pitchledger.operators.timeline import Timeline
from pitchledger.sources.workspace import checkpoint

# Parameters that identify a request in addition to league and season, mapped to column names.
_REQUEST_FILTER_COLUMNS = {
    "status": "status_filter",
    "from": "from_day",
    "to": "to_day",
}


def _get_accepted_deliveries(raw_df: DataFrame) -> DataFrame:
    """Return the request, day and pagination of accepted documents with a league season key."""
    filters = (
        envelope.value(f"parameters.{key}").alias(name)
        for key, name in _REQUEST_FILTER_COLUMNS.items()
    )
    return (
        raw_df.select("dataset", "landed_at", envelope.parse_document("raw_data"))
        .filter(envelope.verdict() == envelope.ACCEPTED)
        .select(
            "dataset",
            *envelope.league_season(),
            *filters,
            utc_date("landed_at").alias("day"),
            expr(to_integer(envelope.value_sql("paging.current"))).alias("page"),
            expr(to_integer(envelope.value_sql("paging.total"))).alias("pages"),
        )
        .filter(all_not_null(*LEAGUE_SEASON_KEY))
    )


def find_missing_pages(raw_df: DataFrame) -> DataFrame:
    """Find the requests and days for which fewer pages were stored than the feed reported."""
    return (
        _get_accepted_deliveries(raw_df)
        .filter("pages > 1")
        .groupBy(
            "dataset", *LEAGUE_SEASON_KEY, *_REQUEST_FILTER_COLUMNS.values(), "day"
        )
        .agg(
            F.max("pages").alias("pages_announced"),
            expr(
                "count(distinct if(page between 1 and pages, page, null)) as pages_stored"
            ),
        )
        .filter("pages_stored < pages_announced")
    )


def find_delivery_gaps(raw_df: DataFrame) -> DataFrame:
    """Find each range of missing UTC days between two days that have an accepted document."""
    series_key = ["dataset", *LEAGUE_SEASON_KEY]
    days_df = _get_accepted_deliveries(raw_df).select(*series_key, "day").distinct()
    previous_day = lag("day").over(Window.partitionBy(*series_key).orderBy("day"))
    return (
        days_df.withColumn("previous_day", previous_day)
        .selectExpr(
            *series_key,
            "date_add(previous_day, 1) as gap_start",
            "date_sub(day, 1) as gap_end",
            "bigint(datediff(day, previous_day) - 1) as days_missing",
        )
        .filter("days_missing > 0")
    )


def _deduplicate_reloads(digests_df: DataFrame) -> DataFrame:
    """Collapse identical documents with the same landing time into one row with a ``copies`` count.

    Reloads of a file share a timestamp, so ``Timeline`` could not distribute them across
    partitions. If a timestamp has differing documents, all its rows are kept because order matters.
    """
    group_key = [*LEAGUE_SEASON_KEY, "landed_at"]
    groups_df = digests_df.groupBy(*group_key).agg(
        F.min("load_id").alias("load_id"),
        F.min("digest").alias("digest"),
        count("*").alias("copies"),
        (F.min("digest") != F.max("digest")).alias("is_mixed"),
    )
    mixed_df = join_dimension(
        digests_df, groups_df.filter("is_mixed"), group_key, "left_semi"
    )
    deduplicated_df = groups_df.filter("not is_mixed").drop("is_mixed")
    return deduplicated_df.unionByName(mixed_df.withColumn("copies", lit(1)))


def drop_consecutive_duplicates(raw_df: DataFrame) -> DataFrame:
    """Keep the rows whose document differs, as a JSON value, from its league season's previous one.

    Each row includes the number of ``copies`` it represents and their ``last_landed_at``.
    Only digests are sorted; payloads are joined back afterwards for the retained documents.
    """

    def assign_versions(timeline: Timeline, df: DataFrame) -> DataFrame:
        lagged_df = timeline.with_previous(df, "previous", "digest")
        flagged_df = lagged_df.withColumn("is_new", expr("not digest <=> previous"))
        return timeline.with_running_totals(
            flagged_df, {"version": col("is_new").cast("int")}
        )

    digests_df = checkpoint(
        raw_df.select("load_id", "landed_at", envelope.parse_document("raw_data"))
        .select(
            "*",
            *envelope.league_season(),
            envelope.document_fingerprint().alias("digest"),
        )
        .drop(envelope.DOCUMENT_COLUMN)
        .filter(all_not_null(*LEAGUE_SEASON_KEY))
    )
    versions_df = (
        Timeline(LEAGUE_SEASON_KEY, "landed_at", ties=["load_id"])
        .run(assign_versions, checkpoint(_deduplicate_reloads(digests_df)))
        .groupBy(*LEAGUE_SEASON_KEY, "version")
        .agg(
            expr("max(load_id) filter (where is_new) as load_id"),
            F.max("landed_at").alias("last_landed_at"),
            F.sum("copies").alias("copies"),
        )
    )
    return raw_df.join(versions_df.drop("version"), "load_id")
