"""Build the warehouse models in dependency order, publish them, and run their data tests."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, current_timestamp, inline, lit, struct

from pitchledger.config import (
    FEATURED_COMPETITION,
    DEFAULT_PREDICTION_CONFIG,
    PredictionConfig,
)
from pitchledger.functions.quoting import quote_identifier, quote_literal
from pitchledger.operators.assertions import NOT_NULL, UNIQUE, run_column_tests
from pitchledger.operators.joins import union_with_label
from pitchledger.plans.warehouse import marts
from pitchledger.plans.warehouse.staging import FIXTURES, STANDINGS, StagingModel
from pitchledger.plans.warehouse.summaries import (
    FIXTURES_SUMMARY,
    STANDINGS_SUMMARY,
    ColumnTests,
    StagingSummary,
    is_current,
)
from pitchledger.sources.catalog import (
    CATALOG_PREFIX,
    RAW_FIXTURES,
    RAW_STANDINGS,
    Source,
    attach_warehouse,
    read_warehouse_settings,
)
from pitchledger.sources.folders import Folder
from pitchledger.sources.tables import Table
from pitchledger.sources.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

RAW_SOURCES = {STANDINGS.name: RAW_STANDINGS, FIXTURES.name: RAW_FIXTURES}

# Data tests for each model, keyed by column.
MODEL_TESTS = {
    STANDINGS.name: {"team_id": [NOT_NULL]},
    FIXTURES.name: {"fixture_id": [NOT_NULL]},
    marts.TEAM_PERFORMANCE: {"team_id": [NOT_NULL], "team_name": [NOT_NULL]},
    marts.MATCH_PREDICTION: {
        "fixture_id": [NOT_NULL, UNIQUE],
        "home_team_id": [NOT_NULL],
        "away_team_id": [NOT_NULL],
        "home_win_index": [NOT_NULL],
        "draw_index": [NOT_NULL],
        "away_win_index": [NOT_NULL],
        "suggested_pick": [NOT_NULL],
    },
}


class DataTestError(RuntimeError):
    """Raised when data tests fail and the caller requires them to pass."""


@dataclass(frozen=True)
class DataTestReport:
    """The ``results`` of a data test run, the ``failed`` tests, and each model's row count."""

    results: DataFrame
    failed: list[Row]
    row_counts: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return not self.failed

    def describe_failures(self) -> str:
        """Return a one-line summary of the failed tests and their failure counts."""
        return ", ".join(
            f"{t.test}({t.model}.{t.column_name}): {t.failures}" for t in self.failed
        )

    def raise_if_failed(self) -> None:
        """Raise ``DataTestError`` unless every test passed."""
        if not self.passed:
            raise DataTestError(self.describe_failures())


@dataclass(frozen=True)
class BuildResult:
    """The result of a build: one ``summary`` row per model and the report of its ``tests``."""

    summary: DataFrame
    tests: DataTestReport


class Warehouse:
    """A warehouse rooted at ``folder``, holding the raw tables, marts and build reports.

    Once a catalog database has been configured, every job also publishes its models there, so that
    other sessions and tools can query them by name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        settings = read_warehouse_settings(spark, folder)
        self.database = settings.get("database")
        # If the target database is also a source, its source tables already use the raw table names.
        self._reads_own_database = f"{CATALOG_PREFIX}{self.database}" in settings.get(
            "origins", ()
        )

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        database: str | None = None,
    ) -> Self:
        """Return the warehouse for the given job arguments; see ``catalog.attach_warehouse``."""
        return cls(spark, attach_warehouse(spark, data_dir, out_dir, database))

    def read(self, source: Source) -> DataFrame:
        """Read a source, including the rows appended to it in this warehouse."""
        return source.read(self.spark, self.folder)

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return the warehouse table with the given name."""
        return Table(self.spark, f"{self.folder}/{name}", schema)

    def publish_view(self, model: StagingModel, strict: bool = False) -> None:
        """Register a staging model as a SQL view. Each query reads the current raw table."""
        source = RAW_SOURCES[model.name]
        raw_sql = source.sql(self.spark, self.folder)
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {model.name} AS {model.sql(raw_sql, strict)}"
        )
        if not self._reads_own_database:
            self._publish(source.name, raw_sql)
        self._publish(model.name, model.sql(raw_sql, strict))

    def publish_mart(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite a mart and register it as a view. A failed write keeps the old mart."""
        table = self.table(name)
        stored_df = table.replace(df)
        stored_df.createOrReplaceTempView(name)
        location = Folder(self.spark, *table.current_folders()).qualified()
        self._publish(name, f"SELECT * FROM parquet.{quote_identifier(location)}")
        return stored_df

    def build(
        self,
        competition: str = FEATURED_COMPETITION,
        prediction_config: PredictionConfig = DEFAULT_PREDICTION_CONFIG,
        strict: bool = False,
        refresh: bool = True,
    ) -> BuildResult:
        """Publish both staging views, rebuild both marts from all documents and run all tests.

        Each document is parsed once, and only a summary of the staged rows is persisted. Test
        failures are reported but neither stop the build nor drop rows. With ``refresh=False`` the
        stored summary is not modified; a non-strict build reuses it to skip parsing if it covers
        exactly the same documents.
        """

        def summarise(
            summary: StagingSummary, raw_df: DataFrame, column_tests: ColumnTests
        ) -> DataFrame:
            summary_table = self._summary_table(summary)
            if refresh:
                return summary.rebuild(summary_table, raw_df, column_tests, strict)
            if not strict and is_current(summary_table, raw_df, column_tests):
                return summary_table.read()
            return materialize(summary.of(raw_df, column_tests, strict))

        return self._build(summarise, competition, prediction_config, strict)

    def update(
        self,
        competition: str = FEATURED_COMPETITION,
        prediction_config: PredictionConfig = DEFAULT_PREDICTION_CONFIG,
    ) -> BuildResult:
        """Run an incremental ``build``, parsing only documents no build or update has processed."""

        def summarise(
            summary: StagingSummary, raw_df: DataFrame, column_tests: ColumnTests
        ) -> DataFrame:
            return summary.update(self._summary_table(summary), raw_df, column_tests)

        return self._build(summarise, competition, prediction_config, strict=False)

    def run_tests(self, models: Mapping[str, DataFrame]) -> DataTestReport:
        """Run all tests for ``models``, append the results to ``test_results``, and log failures."""
        results_by_model = {
            name: run_column_tests(df, MODEL_TESTS[name], with_row_count=True)
            for name, df in models.items()
        }
        combined_df = materialize(
            union_with_label("model", results_by_model).coalesce(1)
        )
        timestamped_df = combined_df.drop("row_count").withColumn(
            "tested_at", current_timestamp()
        )
        results = self.table("test_results").append(timestamped_df).drop("tested_at")
        test_rows = combined_df.collect()
        failed = [row for row in test_rows if not row.passed]
        report = DataTestReport(
            results, failed, {row.model: row.row_count for row in test_rows}
        )
        if not report.passed:
            logger.warning("Failed data tests: %s", report.describe_failures())
        return report

    def _build(
        self,
        summarise: Callable[..., DataFrame],
        competition: str,
        prediction_config: PredictionConfig,
        strict: bool,
    ) -> BuildResult:
        def build_staging(summary: StagingSummary) -> DataFrame:
            name = summary.model.name
            summary_df = summarise(
                summary, self.read(RAW_SOURCES[name]), MODEL_TESTS[name]
            )
            self.publish_view(summary.model, strict)
            return summary_df

        standings, fixtures = run_concurrently(
            self.spark, build_staging, [STANDINGS_SUMMARY, FIXTURES_SUMMARY]
        )
        views = {STANDINGS.name: standings, FIXTURES.name: fixtures}
        mart_builders = {
            marts.TEAM_PERFORMANCE: lambda: marts.build_team_performance(
                standings, competition
            ),
            marts.MATCH_PREDICTION: lambda: marts.build_match_prediction(
                standings, fixtures, prediction_config
            ),
        }
        mart_dfs = run_concurrently(
            self.spark,
            lambda name: self.publish_mart(name, mart_builders[name]()),
            mart_builders,
        )
        tables = dict(zip(mart_builders, mart_dfs, strict=True))
        report = self.run_tests({**views, **tables})
        model_stats = [
            _size(m.name, m.columns, "staging", "view", report)
            for m in (STANDINGS, FIXTURES)
        ]
        model_stats += [
            _size(name, df.columns, "marts", "table", report)
            for name, df in tables.items()
        ]
        build_summary = self.spark.range(1, numPartitions=1).select(
            inline(array(*model_stats))
        )
        return BuildResult(self.table("build_summary").replace(build_summary), report)

    def _summary_table(self, summary: StagingSummary) -> Table:
        return self.table(f"{summary.model.name}_summary")

    def _publish(self, name: str, query: str) -> None:
        if self.database:
            database = quote_identifier(self.database)
            location = Folder(self.spark, f"{self.folder}/_catalog").qualified()
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote_literal(location)}"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{quote_identifier(name)} AS {query}"
            )


def _size(
    model_name: str,
    columns: list[str],
    layer: str,
    materialized: str,
    report: DataTestReport,
) -> Column:
    """Return one build summary row as a struct, reusing the row count from the data tests."""
    return struct(
        lit(model_name).alias("model"),
        lit(layer).alias("layer"),
        lit(materialized).alias("materialized"),
        lit(report.row_counts[model_name]).cast("bigint").alias("row_count"),
        lit(len(columns)).cast("bigint").alias("column_count"),
    )
