"""Streaming queries over incoming raw documents."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, max_by, struct, when, window

from pitchledger.config import (
    DEFAULT_PREDICTION_CONFIG,
    TEAM_SEASON_KEY,
    PredictionConfig,
)
from pitchledger.functions import envelope
from pitchledger.functions.numbers import points_per_game
from pitchledger.functions.predicates import all_not_null
from pitchledger.functions.times import to_micros, micros_between
from pitchledger.plans.archive import is_pending
from pitchledger.plans.ingestion.documents import validate_documents
from pitchledger.plans.predictions.formula import (
    PREDICTION_COLUMNS,
    predict,
    join_team_stats,
)
from pitchledger.plans.predictions.outlook import PAIRING_COLUMNS, get_latest_team_stats
from pitchledger.plans.warehouse.staging import FIXTURES, STANDINGS, recency
from pitchledger.sources.workspace import cached
from pitchledger.streaming.runner import StreamRunner

_PREDICTION_SCHEMA = """fixture_id bigint, fixture_date timestamp, home_team_id bigint,
    away_team_id bigint, home_win_index bigint, draw_index bigint, away_win_index bigint,
    suggested_pick string"""


def stage_fixtures(raw_fixtures_df: DataFrame, runner: StreamRunner) -> DataFrame:
    """Flatten accepted documents into ``staged`` and append rejected ones to ``quarantine``."""
    is_accepted = col("verdict") == envelope.ACCEPTED
    validated_df = (
        raw_fixtures_df.select("*", envelope.parse_document("raw_data"))
        .withColumn("verdict", envelope.verdict())
        .withColumn("raw_data", when(~is_accepted, col("raw_data")))
    )

    def flatten_accepted(documents_df: DataFrame) -> DataFrame:
        flattened_df = FIXTURES.flatten_parsed(documents_df.filter(is_accepted))
        return flattened_df.withColumn("position", col("position").cast("bigint"))

    def filter_rejected(documents_df: DataFrame) -> DataFrame:
        return documents_df.filter(~is_accepted).drop(envelope.DOCUMENT_COLUMN)

    staged_table = runner.table("staged", flatten_accepted(validated_df).schema)
    quarantine_table = runner.table("quarantine", filter_rejected(validated_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            staged_table.append(flatten_accepted(batch_df), batch_id)
            quarantine_table.append(filter_rejected(batch_df), batch_id)

    runner.run(validated_df, process_batch)
    return staged_table.read()


def latest_standings(raw_standings_df: DataFrame, runner: StreamRunner) -> DataFrame:
    """Upsert each team's most recently updated row into ``standings``, ignoring stale arrivals."""
    value_columns = ("team_name", "rank", "points", "played", "goals_diff")
    audit_columns = ("updated_at", "load_id")
    latest_df = (
        STANDINGS.only("team_id", *value_columns, "updated_at")
        .flatten(raw_standings_df)
        .filter(all_not_null(*TEAM_SEASON_KEY, "updated_at"))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            max_by(struct(*value_columns, *audit_columns), recency("updated_at")).alias(
                "line"
            )
        )
        .select(*TEAM_SEASON_KEY, "line.*")
        .select(*TEAM_SEASON_KEY, *value_columns, points_per_game(), *audit_columns)
    )
    return runner.mirror(latest_df, "standings", TEAM_SEASON_KEY)


def refresh_predictions(
    raw_fixtures_df: DataFrame,
    standings_df: DataFrame,
    runner: StreamRunner,
    config: PredictionConfig = DEFAULT_PREDICTION_CONFIG,
) -> DataFrame:
    """Maintain ``predictions`` for exactly those fixtures whose latest status is pending.

    Fixtures that are no longer pending stay in the state, so a stale document cannot restore their
    predictions. A fixture is scored each time it arrives, using ``standings_df`` as of the start
    of the stream.
    """
    team_stats_df = get_latest_team_stats(standings_df)
    latest_df = (
        FIXTURES.only(*PAIRING_COLUMNS, "status_short")
        .flatten(raw_fixtures_df)
        .filter("fixture_id is not null")
        .groupBy("fixture_id")
        .agg(
            max_by(struct(*PAIRING_COLUMNS, "status_short"), recency()).alias("newest")
        )
        .select("newest.*")
    )
    fixtures_table = runner.keyed_table("fixtures", ["fixture_id"], latest_df.schema)
    predictions_table = runner.keyed_table(
        "predictions", ["fixture_id"], _PREDICTION_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = fixtures_table.upsert(batch_df, batch_id)
        scored_df = predict(
            join_team_stats(changed_df.filter(is_pending()), team_stats_df), config
        )
        deletes_df = changed_df.filter(~is_pending().eqNullSafe(True))
        predictions_table.upsert(
            scored_df.select(*PAIRING_COLUMNS, *PREDICTION_COLUMNS),
            batch_id,
            remove=deletes_df,
        )

    runner.run(latest_df, process_batch)
    return predictions_table.read()


def track_hourly_load_health(
    raw_df: DataFrame,
    runner: StreamRunner,
    late_threshold: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Maintain load counts in ``hours`` per ``dataset`` and landing hour, by verdict and lateness."""
    verdict = col("verdict")
    hourly_df = (
        validate_documents(raw_df)
        .groupBy(
            "dataset", window("landed_at", "1 hour")["start"].alias("window_start")
        )
        .agg(
            count("*").alias("loads"),
            count_if(verdict == envelope.ACCEPTED).alias("accepted"),
            count_if(verdict == envelope.API_ERROR).alias("api_errors"),
            count_if(verdict == envelope.UNREADABLE).alias("unreadable"),
            count_if(
                micros_between("landed_at", "loaded_at") > to_micros(late_threshold)
            ).alias("late"),
        )
    )
    return runner.mirror(hourly_df, "hours", ["dataset", "window_start"])
