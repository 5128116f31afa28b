"""Warehouse job entry points that run on the declared sources."""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pitchledger.config import (
    COMPLETED_FILTER,
    FEATURED_COMPETITION,
    FEEDS,
    LEAGUE_SEASON_KEY,
    UNPLAYED_STATUSES,
)
from pitchledger.functions import envelope
from pitchledger.functions.quoting import quote_identifier
from pitchledger.operators.assertions import RangeCheck, check_ranges
from pitchledger.operators.joins import union_with_label
from pitchledger.plans.archive import write_latest_fixtures
from pitchledger.plans.predictions.formula import INDEX_COLUMN_BY_OUTCOME, index_sum
from pitchledger.plans.warehouse import dashboard, extracts, incremental, marts, staging
from pitchledger.plans.warehouse.archiving import archive_new_loads
from pitchledger.plans.warehouse.build import RAW_SOURCES, Warehouse
from pitchledger.plans.warehouse.daily import DailyPipeline
from pitchledger.plans.warehouse.staging import FIXTURES, STANDINGS, StagingModel
from pitchledger.sources.catalog import (
    FIXTURE_ROWS,
    RAW_FIXTURES,
    RAW_STANDINGS,
    STANDING_ROWS,
)
from pitchledger.sources.tables import KeyedTable

# Expression summed as a control total for each published relation, to detect content changes.
_CONTROL_TOTALS = {
    RAW_STANDINGS.name: "0",
    RAW_FIXTURES.name: "0",
    STANDINGS.name: "points",
    FIXTURES.name: "home_goals",
    marts.TEAM_PERFORMANCE: "points",
    marts.MATCH_PREDICTION: "home_win_index",
}


def _prefilter_documents(raw_df: DataFrame, *values: str) -> DataFrame:
    """Drop documents that cannot match a downstream filter on ``values``, to avoid parsing them."""
    return raw_df.filter(envelope.may_contain_any("raw_data", values))


def _build_staging_model(
    warehouse: Warehouse, model: StagingModel, strict: bool
) -> DataFrame:
    warehouse.publish_view(model, strict)
    return model.flatten(warehouse.read(RAW_SOURCES[model.name]), strict).select(
        model.columns
    )


def _build_team_performance(
    warehouse: Warehouse, competition: str = FEATURED_COMPETITION
) -> DataFrame:
    raw_df = _prefilter_documents(warehouse.read(RAW_STANDINGS), competition)
    mart = marts.build_team_performance(STANDINGS.flatten(raw_df), competition)
    return warehouse.publish_mart(marts.TEAM_PERFORMANCE, mart)


def _build_match_prediction(
    warehouse: Warehouse, statuses: Sequence[str] = UNPLAYED_STATUSES
) -> DataFrame:
    mart = marts.build_match_prediction(
        marts.PREDICTION_STANDINGS.flatten(warehouse.read(RAW_STANDINGS)),
        marts.PREDICTION_FIXTURES.flatten(
            _prefilter_documents(warehouse.read(RAW_FIXTURES), *statuses)
        ),
        statuses=statuses,
    )
    return warehouse.publish_mart(marts.MATCH_PREDICTION, mart)


_MART_BUILDERS = {
    marts.TEAM_PERFORMANCE: _build_team_performance,
    marts.MATCH_PREDICTION: _build_match_prediction,
}


def _get_or_build_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    """Read the mart from ``out_dir``, building it only if it does not exist."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    table = warehouse.table(name)
    return table.read() if table.exists() else _MART_BUILDERS[name](warehouse)


def stg_standings(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the view ``stg_standings``: one typed row per team and standings snapshot.

    The view reads the first group of the first response entry in each document and always reflects
    the current raw table. A value that cannot be cast becomes null; with ``strict`` it fails any
    query that reads its row.
    """
    return _build_staging_model(
        Warehouse.over(spark, data_dir, out_dir, database), STANDINGS, strict
    )


def stg_fixtures(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the view ``stg_fixtures``: one typed row per fixture and fixtures snapshot.

    The view includes every status and always reflects the current raw table. A value that cannot be
    cast becomes null; with ``strict`` it fails any query that reads its row.
    """
    return _build_staging_model(
        Warehouse.over(spark, data_dir, out_dir, database), FIXTURES, strict
    )


def stg_standings_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all standings groups, including the cup groups that ``stg_standings`` omits.

    Each row has its load ID and its zero-based response, group and team indices, along with the
    group name, home and away goals, and the promotion or relegation note.
    """
    return staging.flatten_all_groups(RAW_STANDINGS.read(spark, data_dir)).drop(
        "landed_at"
    )


def staging_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that cannot be cast to their staging column's type.

    Returns one row per load, array position and column, with the invalid text;
    ``competition_season`` has no position. These are exactly the values that staging converts to
    null and that strict staging fails on.
    """
    return staging.find_cast_failures(
        RAW_STANDINGS.read(spark, data_dir), RAW_FIXTURES.read(spark, data_dir)
    )


def mart_team_performance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    competition: str = FEATURED_COMPETITION,
) -> DataFrame:
    """Rebuild and test the mart of one competition's latest standings and points per game.

    Returns one row per team at the competition's latest update time. The competition name must match
    exactly, and teams without a row at that time are excluded. Test failures are logged and stored
    in ``test_results``.
    """
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    mart = _build_team_performance(warehouse, competition)
    warehouse.run_tests({marts.TEAM_PERFORMANCE: mart})
    return mart


def mart_match_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    status_filter: str = "-".join(UNPLAYED_STATUSES),
) -> DataFrame:
    """Rebuild and test the mart of three outcome indices and a suggested pick per unplayed fixture.

    ``status_filter`` is a hyphen-separated list of the statuses that count as unplayed.
    """
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    mart = _build_match_prediction(warehouse, status_filter.split("-"))
    warehouse.run_tests({marts.MATCH_PREDICTION: mart})
    return mart


def mart_group_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of every group's latest standings, so that cups are fully covered.

    Returns one row per league season, group and team. Each league season comes from one document.
    """
    fields = [staging.GROUP_NAME, *STANDINGS.element_fields]
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    all_groups = staging.flatten_all_groups(warehouse.read(RAW_STANDINGS), fields)
    return warehouse.publish_mart(
        marts.GROUP_TABLES, marts.build_group_tables(all_groups)
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    competition: str = FEATURED_COMPETITION,
    strict: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Build and test both staging views and both marts, and return their row and column counts.

    If a catalog ``database`` is given, the raw tables and all models are published there for other
    tools to query. The setting is persisted, so every later job keeps those views up to date.
    """
    warehouse = Warehouse.over(spark, data_dir, out_dir, database)
    return warehouse.build(competition, strict=strict).summary


def model_tests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    competition: str = FEATURED_COMPETITION,
    must_pass: bool = False,
) -> DataFrame:
    """Build the models and return the result of every data test.

    With ``must_pass``, any failure raises ``DataTestError`` once all tests have run.
    """
    report = (
        Warehouse.over(spark, data_dir, out_dir).build(competition, refresh=False).tests
    )
    if must_pass:
        report.raise_if_failed()
    return report.results


def load_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the day's API responses and append them to the raw tables without building any model.

    Published staging views reflect the new documents immediately; the marts are not refreshed.
    Returns the document count of each raw table.
    """
    pipeline = DailyPipeline(spark, data_dir, out_dir)
    pipeline.land()
    pipeline.load()
    document_count = count("*").alias("documents")
    return union_with_label(
        "dataset",
        {feed.endpoint: pipeline.documents(feed).agg(document_count) for feed in FEEDS},
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    competition: str = FEATURED_COMPETITION,
    must_pass: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Land and load the day's responses, rebuild and test the models, and return the predictions.

    Use the same ``out_dir`` for every daily run and when resuming an interrupted run.
    """
    pipeline = DailyPipeline(spark, data_dir, out_dir, database)
    report = pipeline.run(competition).tests
    if must_pass:
        report.raise_if_failed()
    predictions = pipeline.warehouse.table(marts.MATCH_PREDICTION).read()
    return predictions.select(
        "fixture_id",
        "fixture_date",
        "home_team_id",
        "away_team_id",
        "home_points",
        "away_points",
        *INDEX_COLUMN_BY_OUTCOME.values(),
        "suggested_pick",
    )


def shared_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run a day's jobs separately on a new warehouse and report what readers see after each stage.

    The stages are ``built``, ``loaded`` (responses only), ``rebuilt`` (both marts) and ``repeated``
    (the daily run and the tests, which must be idempotent). Each job receives only the warehouse
    directory. After each stage, a new session queries the raw tables and models through the catalog
    and reports the ``row_count`` and a control ``total`` for each.
    """
    warehouse = Warehouse.over(
        spark, data_dir, out_dir, database or f"pitchledger_{uuid4().hex}"
    )
    stages = {
        "built": [build_warehouse],
        "loaded": [load_responses],
        "rebuilt": [mart_team_performance, mart_match_prediction],
        "repeated": [daily_run, model_tests],
    }
    for stage, jobs in stages.items():
        for job in jobs:
            job(spark, warehouse.folder)
        reader_session = spark.newSession()
        stats_by_relation = {
            name: reader_session.table(
                f"{quote_identifier(warehouse.database)}.{name}"
            ).selectExpr(
                "count(*) as row_count", f"coalesce(sum({total_expr}), 0) as total"
            )
            for name, total_expr in _CONTROL_TOTALS.items()
        }
        stats_table = Warehouse(reader_session, warehouse.folder).table(f"seen/{stage}")
        stats_table.replace(union_with_label("relation", stats_by_relation))
    return union_with_label(
        "stage", {s: warehouse.table(f"seen/{s}").read() for s in stages}
    )


def prediction_index_ranges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that the mart's indices are valid percentages: each from 0 to 100, summing to 100.

    The dashboard displays them as percentages. The lower bound on the away win index can push the
    sum up to 105; the ``index_sum`` row counts how often that happens.
    """
    range_checks = {
        name: RangeCheck(col(name), 0, 100) for name in INDEX_COLUMN_BY_OUTCOME.values()
    }
    range_checks["index_sum"] = RangeCheck(index_sum(), 100, 100)
    return check_ranges(
        _get_or_build_mart(spark, data_dir, out_dir, marts.MATCH_PREDICTION),
        range_checks,
    )


def dashboard_league_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the featured competition's league table in rank order.

    Like all dashboard jobs, it reads the mart from ``out_dir`` and builds it only if it is missing.
    Tied rows share a ``position``, and nulls sort last.
    """
    return dashboard.build_league_table(
        _get_or_build_mart(spark, data_dir, out_dir, marts.TEAM_PERFORMANCE)
    )


def dashboard_goals_scored(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the featured competition's teams by goals scored."""
    mart = _get_or_build_mart(spark, data_dir, out_dir, marts.TEAM_PERFORMANCE)
    return dashboard.rank_teams(mart, "goals_for")


def dashboard_points_per_game(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the featured competition's teams by points per game."""
    mart = _get_or_build_mart(spark, data_dir, out_dir, marts.TEAM_PERFORMANCE)
    return dashboard.rank_teams(mart, "points_per_game")


def dashboard_upcoming_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """List the predictions on or after ``today``, which defaults to the current UTC date.

    Rows cover all competitions and are sorted by kick-off, with the indices shown as percentages.
    """
    mart = _get_or_build_mart(spark, data_dir, out_dir, marts.MATCH_PREDICTION)
    return dashboard.get_upcoming_predictions(mart, today)


def dashboard_predictions_from_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = date(2024, 10, 1),
) -> DataFrame:
    """List the predictions on or after a fixed ``day``, for reports that must be reproducible."""
    return dashboard_upcoming_predictions(spark, data_dir, out_dir, today=day)


def archive_standings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new raw standings to ``standing_rows``, the archive read by the analysis jobs.

    Returns the appended rows, which analysis jobs see when the warehouse is their ``data_dir``.
    Each load is archived exactly once, except that loads reporting errors are skipped. The landing
    time becomes ``snapshot_at``.
    """
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return archive_new_loads(warehouse, RAW_STANDINGS, STANDINGS, STANDING_ROWS)


def archive_fixtures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new raw fixtures to ``fixture_rows``, the archive read by the analysis jobs.

    See ``archive_standings`` for details.
    """
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return archive_new_loads(warehouse, RAW_FIXTURES, FIXTURES, FIXTURE_ROWS)


def store_newest_fixtures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize each fixture's latest archived row, so that analysis jobs need not recompute it.

    Table, rating and model jobs that use the warehouse as their ``data_dir`` then read one row per
    fixture instead of every snapshot. They fall back to the full archive as soon as its files change.
    """
    latest_df = write_latest_fixtures(
        spark, Warehouse.over(spark, data_dir, out_dir).folder
    )
    return latest_df.drop("loaded_at")


def completed_fixtures_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: str = "2024",
    status_filter: str = COMPLETED_FILTER,
) -> DataFrame:
    """Overwrite the ``completed_fixtures`` table with one season's rows in the given statuses.

    ``status_filter`` is hyphen-separated, as in an API request. Every snapshot of a fixture is
    retained; only redelivered rows are deduplicated.
    """
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    extract_df = extracts.filter_fixtures_by_status(
        warehouse.read(FIXTURE_ROWS), season, status_filter
    )
    return warehouse.table("completed_fixtures").replace(extract_df)


def upsert_fixture_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the raw fixtures into ``fixture_state``, which holds the latest row per fixture.

    The table is seeded from the archive on first use. A document replaces a stored row only if it
    landed strictly later, so old files can safely be reloaded.
    """
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    table = KeyedTable(spark, f"{warehouse.folder}/fixture_state", ["fixture_id"])
    if not table.exists():
        incremental.seed_fixture_state(table, warehouse.read(FIXTURE_ROWS))
    incremental.merge_fixture_state(table, warehouse.read(RAW_FIXTURES))
    return table.read()


def replace_league_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh ``league_tables``, overwriting only league seasons with a newer snapshot.

    The table is seeded from the archive on first use. A league season is always overwritten in full,
    so it never mixes two snapshots; ``source`` and ``as_of`` identify the stored snapshot.
    """
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    table = KeyedTable(spark, f"{warehouse.folder}/league_tables", LEAGUE_SEASON_KEY)
    if not table.exists():
        incremental.seed_league_tables(table, warehouse.read(STANDING_ROWS))
    incremental.refresh_league_tables(table, warehouse.read(RAW_STANDINGS))
    return table.read()


def backfill_season(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, season: str = "2023"
) -> DataFrame:
    """Backfill one season from raw documents into ``fixture_history``, and summarise the table.

    The table is seeded from the archive on first use. Only leagues with raw rows for that season are
    overwritten. Returns row and fixture counts and a ``backfilled`` flag for every stored league
    season.
    """
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    table = KeyedTable(spark, f"{warehouse.folder}/fixture_history", LEAGUE_SEASON_KEY)
    if not table.exists():
        incremental.seed_staged_fixtures(table, warehouse.read(FIXTURE_ROWS))
    incremental.backfill(
        table, _prefilter_documents(warehouse.read(RAW_FIXTURES), season), season
    )
    return incremental.compute_league_season_counts(table.read())
