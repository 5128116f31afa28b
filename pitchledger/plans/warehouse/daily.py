"""The daily pipeline: land, load, build, test.

No stage tracks run-level state. Each stage is idempotent, so a run interrupted at any point can be
resumed by rerunning it with the same output directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchledger.config import FEATURED_COMPETITION, FEEDS, Feed
from pitchledger.functions.names import SNAPSHOT_ROOT
from pitchledger.plans.ingestion.landing import LandingZone
from pitchledger.plans.warehouse.build import BuildResult, Warehouse
from pitchledger.sources.catalog import API_RESPONSES, INGEST_TARGETS, RAW_DATASETS
from pitchledger.streaming.loader import RawLoader, load_new_files


class DailyPipeline:
    """Runs the daily stages on the sources in ``data_dir``, storing all state in ``out_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        database: str | None = None,
    ):
        self.spark = spark
        self.warehouse = Warehouse.over(spark, data_dir, out_dir, database)
        self.zone = LandingZone(spark, f"{self.warehouse.folder}/landing")

    def run(self, competition: str = FEATURED_COMPETITION) -> BuildResult:
        """Run all stages in order. The build is incremental and parses only new documents."""
        self.land()
        self.load()
        return self.warehouse.update(competition)

    def land(self) -> DataFrame:
        """Write the day's valid API responses to the landing zone as snapshot files."""
        return self.zone.land(
            *map(self.warehouse.read, (API_RESPONSES, INGEST_TARGETS))
        )

    def load(self) -> None:
        """Append snapshot files that have not been loaded yet to the warehouse's raw tables."""
        load_new_files(self.spark, map(self.loader, FEEDS))

    def loader(self, feed: Feed) -> RawLoader:
        """Create the feed's snapshot loader, which assigns load IDs after all existing documents."""
        source = RAW_DATASETS[feed.endpoint]
        warehouse_dir = self.warehouse.folder
        return RawLoader(
            self.spark,
            root=self.zone.root,
            folders=[f"{SNAPSHOT_ROOT}/{feed.folder}"],
            table=source.ledger(self.spark, warehouse_dir).path,
            receipts=self.zone.landed(),
            next_id=partial(source.next_id, self.spark, warehouse_dir),
        )

    def documents(self, feed: Feed) -> DataFrame:
        """Read the feed's raw table, including both the initial and the loaded documents."""
        return self.warehouse.read(RAW_DATASETS[feed.endpoint])
