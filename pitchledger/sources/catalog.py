"""The name, location and schema of every source.

Jobs take a ``data_dir``, against which each source is resolved in this order:

* ``catalog:DATABASE`` names a database in the session catalog that contains a table ``NAME``;
* ``DATA_DIR/NAME.parquet`` is a Parquet file or directory;
* raw sources can also be read directly from snapshot folders, such as ``DATA_DIR/raw/standings``.

A ``data_dir`` can also be a warehouse, which a job creates in its ``out_dir``. A warehouse source
is the union of the same source in an *origin* and the rows loaded or archived into the warehouse
itself. No data is copied. Every ``data_dir`` that a job has used with the warehouse is an origin,
and the most recent one that contains the source takes precedence.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchledger.operators.joins import union_all, union_with_label
from pitchledger.sources.folders import Folder
from pitchledger.sources.journal import Journal
from pitchledger.sources.ledger import Ledger
from pitchledger.sources.locations import (
    CatalogTable,
    LedgerPath,
    Location,
    ParquetPath,
    SnapshotFolders,
)
from pitchledger.sources.workspace import resolve_output_dir

CATALOG_PREFIX = "catalog:"

# Warehouse-generated IDs start here, so the origin can continue its sequence without collisions.
_MIN_GENERATED_ID = 1 << 62

# JSON allows duplicate keys, but by default Spark would reject the whole document.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# The envelope shared by all documents. Leaf fields are untyped, because the feed mixes 7 and "7".
ENVELOPE_SCHEMA = """struct<
    get: string,
    parameters: struct<league: string, season: string>,
    results: variant,
    paging: struct<current: variant, total: variant>
>"""

RAW_SCHEMA = "load_id bigint, file_path string, landed_at timestamp, loaded_at timestamp, raw_data string"

_SNAPSHOT_BASE_SCHEMA = "row_id bigint, snapshot_at timestamp, loaded_at timestamp, league_id string, season string"


def _get_settings_journal(spark: SparkSession, warehouse_dir: str) -> Journal:
    return Journal(spark, f"{warehouse_dir}/_warehouse")


def read_warehouse_settings(spark: SparkSession, data_dir: str) -> dict:
    """Return a warehouse's ``origins`` and catalog ``database``, or ``{}`` for other locations."""
    if data_dir.startswith(CATALOG_PREFIX):
        return {}
    return _get_settings_journal(spark, data_dir).last() or {}


def attach_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None, database: str | None = None
) -> str:
    """Attach a warehouse to ``data_dir`` and return the directory the job reads from and writes to.

    Uses ``out_dir`` if given, then ``data_dir`` if it is a warehouse, and otherwise a new directory.
    """
    if not out_dir and read_warehouse_settings(spark, data_dir):
        out_dir = data_dir
    warehouse_dir = resolve_output_dir(spark, out_dir)
    current_settings = read_warehouse_settings(spark, warehouse_dir)
    is_path = not data_dir.startswith(CATALOG_PREFIX)
    origin = Folder(spark, data_dir).qualified() if is_path else data_dir
    origins = current_settings.get("origins", [])
    qualified_warehouse_dir = Folder(spark, warehouse_dir).qualified()
    if origin != qualified_warehouse_dir:
        if qualified_warehouse_dir in read_warehouse_settings(spark, origin).get(
            "origins", ()
        ):
            raise ValueError(
                f"{data_dir} reads from {warehouse_dir} and cannot also be its origin."
            )
        origins = list(dict.fromkeys([origin, *origins]))
    new_settings = {
        "origins": origins,
        "database": database or current_settings.get("database"),
    }
    if new_settings != current_settings:
        _get_settings_journal(spark, warehouse_dir).add(new_settings)
    return warehouse_dir


@dataclass(frozen=True)
class Source:
    """An input table that jobs read in batch, as a stream or through a view."""

    name: str
    schema: str
    holds_documents: bool = False
    snapshot_folders: tuple[str, ...] = ()

    def path(self, data_dir: str) -> str:
        """Return the source's Parquet path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def ledger(self, spark: SparkSession, warehouse_dir: str) -> Ledger:
        """Return the ledger that stores the rows a warehouse has appended to this source."""
        return Ledger(spark, f"{warehouse_dir}/{self.name}")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole source as a batch DataFrame."""
        df = self._scan(self._locations(spark, data_dir))
        return _repartition_for_parsing(df, df) if self.holds_documents else df

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        locations = self._locations(spark, data_dir, with_future=True)
        df = union_all(
            self._as_declared(location.stream(files_per_batch))
            for location in locations
        )
        return (
            _repartition_for_parsing(df, self._scan(locations))
            if self.holds_documents
            else df
        )

    def sql(self, spark: SparkSession, data_dir: str) -> str:
        """Build a query that lists the source's files on every run, so it picks up new ones."""
        fields = StructType.fromDDL(self.schema)
        columns = ", ".join(
            f"{f.name}::{f.dataType.simpleString()} AS {f.name}" for f in fields
        )
        locations = self._locations(spark, data_dir, with_future=True)
        _allow_duplicate_json_keys(spark)
        return " UNION ALL ".join(
            f"SELECT {columns} FROM {location.sql()}" for location in locations
        )

    def next_id(self, spark: SparkSession, data_dir: str) -> int:
        """Return the next ID for the first column, so appended rows sort after all existing ones."""
        locations = self._present(spark, data_dir, with_future=False)
        if not locations:
            return _MIN_GENERATED_ID
        df = self._scan(locations)
        generated_df = df.filter(df[0] >= _MIN_GENERATED_ID)
        return generated_df.agg(F.max(df[0]) + 1).first()[0] or _MIN_GENERATED_ID

    def _as_declared(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared schema, dropping any extra columns."""
        return df.to(StructType.fromDDL(self.schema))

    def _scan(self, locations: list[Location]) -> DataFrame:
        return union_all(self._as_declared(location.read()) for location in locations)

    def _locations(
        self, spark: SparkSession, data_dir: str, with_future: bool = False
    ) -> list[Location]:
        locations = self._present(spark, data_dir, with_future)
        if not locations:
            raise FileNotFoundError(f"{data_dir} has no source {self.name}.")
        return locations

    def _present(
        self, spark: SparkSession, data_dir: str, with_future: bool
    ) -> list[Location]:
        """Find the source's locations. ``with_future`` includes a warehouse ledger not yet created."""
        locations = self._directly_in(spark, data_dir)
        settings = read_warehouse_settings(spark, data_dir)
        if not settings:
            return locations
        for origin in settings["origins"]:
            locations = locations or self._present(spark, origin, with_future)
        ledger = self.ledger(spark, data_dir)
        include_ledger = with_future or ledger.exists()
        return (
            [*locations, LedgerPath(spark, ledger.path, self.schema)]
            if include_ledger
            else locations
        )

    def _directly_in(self, spark: SparkSession, data_dir: str) -> list[Location]:
        if data_dir.startswith(CATALOG_PREFIX):
            table_name = f"{data_dir.removeprefix(CATALOG_PREFIX)}.{self.name}"
            return (
                [CatalogTable(spark, table_name)]
                if spark.catalog.tableExists(table_name)
                else []
            )
        path = self.path(data_dir)
        if Folder(spark, path).exists():
            location_cls = LedgerPath if Ledger(spark, path).exists() else ParquetPath
            return [location_cls(spark, path, self.schema)]
        folders = list(filter(Folder(spark, data_dir).holds, self.snapshot_folders))
        return [SnapshotFolders(spark, data_dir, folders)] if folders else []


def _allow_duplicate_json_keys(spark: SparkSession) -> None:
    for key, value in JSON_SETTINGS.items():
        spark.conf.set(key, value)


def _repartition_for_parsing(
    documents_df: DataFrame, full_source_df: DataFrame
) -> DataFrame:
    """Repartition a source whose scan would leave most cores idle. Large sources are not shuffled.

    JSON compresses about 20x, so even a small input split is expensive to parse.
    """
    _allow_duplicate_json_keys(documents_df.sparkSession)
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    if 2 * full_source_df.rdd.getNumPartitions() > parallelism:
        return documents_df
    return documents_df.repartition(parallelism, documents_df.columns[0])


INGEST_TARGETS = Source(
    "ingest_targets",
    "target_id bigint, country string, league_name string, season bigint",
)
API_RESPONSES = Source(
    "api_responses",
    """response_id bigint, target_id bigint, endpoint string, fetched_at timestamp,
    http_status int, body string""",
    holds_documents=True,
)
RAW_STANDINGS = Source(
    "raw_standings",
    RAW_SCHEMA,
    holds_documents=True,
    snapshot_folders=("raw/standings",),
)
RAW_FIXTURES = Source(
    "raw_fixtures",
    RAW_SCHEMA,
    holds_documents=True,
    snapshot_folders=("raw/fixtures", "raw/fixtures_completed"),
)
RAW_LEAGUES = Source(
    "raw_leagues", RAW_SCHEMA, holds_documents=True, snapshot_folders=("raw/leagues",)
)
STANDING_ROWS = Source(
    "standing_rows",
    f"""{_SNAPSHOT_BASE_SCHEMA}, country string, competition_name string, competition_season bigint,
    rank bigint, team_id bigint, team_name string, points bigint, goals_diff bigint, played bigint,
    wins bigint, draws bigint, losses bigint, goals_for bigint, goals_against bigint,
    home_wins bigint, home_draws bigint, home_losses bigint,
    away_wins bigint, away_draws bigint, away_losses bigint, form string, updated_at timestamp""",
)
FIXTURE_ROWS = Source(
    "fixture_rows",
    f"""{_SNAPSHOT_BASE_SCHEMA}, fixture_id bigint, fixture_date timestamp, status_short string,
    home_team_id bigint, home_team_name string, away_team_id bigint, away_team_name string,
    home_goals bigint, away_goals bigint, fulltime_home_goals bigint, fulltime_away_goals bigint,
    competition_name string""",
)
INCOMING_STANDINGS = Source(
    "incoming_standings",
    """row_id bigint, snapshot_at timestamp, league_id string, season string, rank bigint,
    team_id bigint, points bigint, goals_diff bigint, played bigint, wins bigint, draws bigint,
    losses bigint, goals_for bigint, goals_against bigint""",
)

SOURCES = (
    INGEST_TARGETS,
    API_RESPONSES,
    RAW_STANDINGS,
    RAW_FIXTURES,
    RAW_LEAGUES,
    STANDING_ROWS,
    FIXTURE_ROWS,
    INCOMING_STANDINGS,
)
RAW_DATASETS = {
    "standings": RAW_STANDINGS,
    "fixtures": RAW_FIXTURES,
    "leagues": RAW_LEAGUES,
}


def read_datasets(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Union several raw sources, labelling each row with a ``dataset`` column."""
    return union_with_label(
        "dataset", {name: RAW_DATASETS[name].read(spark, data_dir) for name in datasets}
    )
