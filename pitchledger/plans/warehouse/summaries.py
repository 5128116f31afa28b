"""Single-pass summaries of the staged rows, used by the marts and the data tests.

A summary has the same layout as the staged rows, but keeps only those that can still affect a mart.
Each row represents ``copies`` staged rows, which keeps counts exact. Its size grows with the number
of teams and unplayed fixtures rather than with the number of polls. Summaries are mergeable, so new
documents can be added incrementally without reprocessing the old ones.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from pitchledger.operators.assertions import NOT_NULL
from pitchledger.plans.archive import LATEST_STANDING_ORDER, is_unplayed
from pitchledger.plans.warehouse.marts import FIXTURE_IDENTITY_COLUMNS
from pitchledger.plans.warehouse.staging import (
    FIXTURES,
    STANDINGS,
    StagingModel,
    recency,
)
from pitchledger.sources.tables import Table

# A model's data tests, keyed by column name.
ColumnTests = Mapping[str, Sequence[str]]

_LOAD_COLUMNS = ("load_id", "landed_at", "file_path")
_LOAD_AND_PAYLOAD_COLUMNS = (*_LOAD_COLUMNS, "raw_data")


class StagingSummary(NamedTuple):
    """A staging model, the columns the marts read from it, and the function that reduces its rows."""

    model: StagingModel
    columns: Sequence[str]
    reduce: Callable[[DataFrame, ColumnTests], DataFrame]

    def of(
        self,
        raw_df: DataFrame,
        tested: ColumnTests,
        strict: bool = False,
        previous_df: DataFrame | None = None,
    ) -> DataFrame:
        """Summarize ``raw_df``, merging in the existing summary ``previous_df`` if given.

        The ``tested`` columns produce the same test failure counts as in the staged rows.
        """
        columns = list(dict.fromkeys([*self.columns, *tested]))
        model = self.model if strict else self.model.only(*columns)
        staged_df = model.flatten(raw_df, strict).selectExpr(*columns, "1L as copies")
        return self.reduce(
            staged_df if previous_df is None else staged_df.unionByName(previous_df),
            tested,
        )

    def rebuild(
        self, table: Table, raw_df: DataFrame, tested: ColumnTests, strict: bool
    ) -> DataFrame:
        """Overwrite ``table`` with the summary of all of ``raw_df``, as a base for later updates."""
        max_load_id, payload_checksum = raw_df.agg(
            F.max("load_id"), _checksum(_LOAD_AND_PAYLOAD_COLUMNS, tested)
        ).first()
        return table.replace(
            self.of(raw_df, tested, strict),
            note={"last": max_load_id, "texts": int(payload_checksum)},
        )

    def update(self, table: Table, raw_df: DataFrame, tested: ColumnTests) -> DataFrame:
        """Incrementally update the summary in ``table``, parsing only loads with a higher ``load_id``.

        If previously summarized loads have changed, the summary is recomputed from all of ``raw_df``.
        Only the first update after a ``rebuild`` reads the old payloads to detect such changes.
        """
        metadata = table.note() or {"last": None, "checksum": None}
        is_new = isnotnull("load_id") & (
            col("load_id") > lit(metadata["last"]).cast("bigint")
        )
        checksum_key, checksum_columns = (
            ("checksum", _LOAD_COLUMNS)
            if "checksum" in metadata
            else ("texts", _LOAD_AND_PAYLOAD_COLUMNS)
        )
        max_load_id, checksum, old_checksum = raw_df.agg(
            F.max("load_id"),
            _checksum(_LOAD_COLUMNS, tested),
            _checksum(checksum_columns, tested, ~is_new),
        ).first()
        new_metadata = {"last": max_load_id, "checksum": int(checksum)}
        if old_checksum != metadata[checksum_key]:
            summary_df = self.of(raw_df, tested)
        elif max_load_id == metadata["last"]:
            return table.read()
        else:
            new_loads_df = raw_df.filter(is_new)
            summary_df = self.of(new_loads_df, tested, False, table.read())
            if "texts" in metadata:
                new_metadata["texts"] = metadata["texts"] + _compute_payload_checksum(
                    new_loads_df, tested
                )
        return table.replace(summary_df, note=new_metadata)


def is_current(table: Table, raw_df: DataFrame, tested: ColumnTests) -> bool:
    """Return whether ``table`` has a stored payload checksum that matches ``raw_df``."""
    metadata = table.note() or {}
    return "texts" in metadata and metadata["texts"] == _compute_payload_checksum(
        raw_df, tested
    )


def _checksum(
    columns: Sequence[str], tested: ColumnTests, condition: Column | bool = True
) -> Column:
    """Sum the row hashes, so new loads can be added incrementally and duplicates do not cancel out."""
    row_hash = xxhash64(*columns, lit(json.dumps(tested))).cast("decimal(38,0)")
    return coalesce(F.sum(when(lit(condition), row_hash)), lit(0))


def _compute_payload_checksum(raw_df: DataFrame, tested: ColumnTests) -> int:
    return int(raw_df.agg(_checksum(_LOAD_AND_PAYLOAD_COLUMNS, tested)).first()[0])


def _reduce_standings(rows: DataFrame, tested: ColumnTests) -> DataFrame:
    """Keep each team's latest row per competition, or two if the marts' sort orders disagree."""
    row_struct = struct(*rows.drop("copies").columns)
    nulls_greatest_key = [
        part for name in LATEST_STANDING_ORDER for part in (isnull(name), name)
    ]
    candidates = max_by(row_struct, recency("updated_at")), max_by(
        row_struct, recency(*nulls_greatest_key)
    )
    latest_df = rows.groupBy(
        *dict.fromkeys(["competition_name", "team_id", *tested])
    ).agg(
        array_distinct(array(*candidates)).alias("lines"),
        F.sum("copies").alias("copies"),
    )
    exploded_df = latest_df.select(
        "copies", posexplode("lines").alias("choice", "line")
    )
    return exploded_df.selectExpr("line.*", "if(choice = 0, copies, 0) as copies")


def _reduce_fixtures(rows: DataFrame, tested: ColumnTests) -> DataFrame:
    """Deduplicate unplayed fixtures, and keep only the tested columns for all other rows.

    In those other rows, non-null values become zero if the column only has a not-null test.
    """
    columns = rows.drop("copies").columns
    masked_columns = (
        name if name in tested else when(is_unplayed(), col(name)) for name in columns
    )
    masked_df = rows.select(*masked_columns, "copies").toDF(*columns, "copies")
    zeroed_columns = {
        name: when(is_unplayed() | isnull(name), col(name)).otherwise(
            lit(0).cast(dtype)
        )
        for name, dtype in masked_df.dtypes
        if set(tested.get(name, ())) == {NOT_NULL}
    }
    return (
        masked_df.withColumns(zeroed_columns)
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
    )


STANDINGS_SUMMARY = StagingSummary(
    STANDINGS,
    [*STANDINGS.columns, "landed_at", "load_id", "position"],
    _reduce_standings,
)
FIXTURES_SUMMARY = StagingSummary(
    FIXTURES, [*FIXTURE_IDENTITY_COLUMNS, "status_short"], _reduce_fixtures
)
