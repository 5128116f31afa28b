"""Skew-tolerant window functions over each key's history.

A plain window sorts all rows of a key in one task. That is optimal for regular keys: any number of
operations share one shuffle and one sort. But a league that is polled all day can account for a
large share of a table. ``Timeline.run`` therefore routes such hot keys to a ``SlicedTimeline``,
which has the same methods and results but distributes each key across many tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from pitchledger.functions.times import HOUR, period_number
from pitchledger.operators.joins import union_all
from pitchledger.operators.selection import first_per_key
from pitchledger.operators.skew import (
    range_bucket_index,
    sample_range_boundaries,
    hot_key_condition,
)


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and ordered by the timestamp ``time`` and ``ties``.

    Keys and timestamps must not be null, and ``ties`` names integer tiebreaker columns.
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str]

    def run(self, transform: Callable[..., DataFrame], *inputs: DataFrame) -> DataFrame:
        """Apply ``transform(timeline, *inputs)`` to hot and regular keys separately, then union.

        Hot key detection makes an extra pass over the key columns, so the inputs should be scans
        or checkpoints. All inputs must have the ``time`` column.
        """
        is_hot = hot_key_condition(
            union_all(df.select(*self.keys) for df in inputs), self.keys
        )
        if is_hot is None:
            return transform(self, *inputs)
        hot_inputs = [df.filter(is_hot) for df in inputs]
        boundaries = sample_range_boundaries(
            union_all(hot_inputs), [unix_micros(self.time), *self.ties]
        )
        regular_result = transform(self, *(df.filter(~is_hot) for df in inputs))
        sliced_timeline = SlicedTimeline(self.keys, self.time, self.ties, boundaries)
        return regular_result.unionByName(transform(sliced_timeline, *hot_inputs))

    def last_per_instant(self, df: DataFrame) -> DataFrame:
        """Deduplicate on key and timestamp, keeping the last row."""
        return self._last_per(df, [self.time])

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate on key, timestamp and ``ties``."""
        return self._last_per(df, [self.time, *self.ties])

    def with_previous(
        self, df: DataFrame, output_col: str, value: Column | str
    ) -> DataFrame:
        """Add ``output_col`` with the previous row's ``value``, null for a key's first row."""
        return self._with_neighbours(df, output_col, lag(value).over, reach=-1)

    def with_next(
        self, df: DataFrame, output_col: str, value: Column | str
    ) -> DataFrame:
        """Add ``output_col`` with the next row's ``value``, null for a key's last row."""
        return self._with_neighbours(df, output_col, lead(value).over, reach=1)

    def with_recent(
        self, df: DataFrame, output_col: str, value: str, count: int
    ) -> DataFrame:
        """Add ``output_col``: an array of ``value`` in up to ``count`` prior rows, latest first."""

        def collect_lags(window: WindowSpec) -> Column:
            lags = (lag(value, offset).over(window) for offset in range(1, count + 1))
            return array_compact(array(*lags))

        return self._with_neighbours(df, output_col, collect_lags, reach=-count)

    def with_running_totals(
        self, df: DataFrame, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Add a cumulative sum per key for each of ``amounts``, which must not be null."""
        window = self._ordered().rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )

    def join_as_of(
        self, probes: DataFrame, facts: DataFrame, probe_time: str, least: bool = False
    ) -> DataFrame:
        """As-of join each probe row to its key's latest ``fact`` strictly before ``probe_time``.

        The timeline describes ``facts``, which must have a non-null ``fact`` column. Both sides are
        unioned and sorted by time rather than joined pairwise, so the work is linear in row count.
        With ``least``, a probe row gets the minimum of all earlier facts instead of the latest.
        """
        probe_events = probes.withColumns(
            {self.time: col(probe_time), "_is_fact": lit(False)}
        )
        events = self._events(
            probe_events, facts.withColumn("_is_fact", lit(True)), least
        )
        window = self._grouped().orderBy(self.time, "_is_fact", *self.ties)
        as_of_fact = F.min("fact") if least else last("fact", ignorenulls=True)
        return (
            events.withColumn(
                "fact",
                as_of_fact.over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .filter("not _is_fact")
            .select(*probes.columns, "fact")
        )

    def _grouped(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    def _ordered(self) -> WindowSpec:
        return self._grouped().orderBy(self.time, *self.ties)

    def _last_per(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Deduplicate by comparing each row with the next, sharing the sort of later operations."""
        next_values = struct(
            *(lead(name).over(self._ordered()).alias(name) for name in columns)
        )
        flagged = df.withColumn("_is_last", next_values != struct(*columns))
        return flagged.filter("_is_last").drop("_is_last")

    def _with_neighbours(
        self,
        df: DataFrame,
        output_col: str,
        window_fn: Callable[[WindowSpec], Column],
        reach: int,
    ) -> DataFrame:
        """Evaluate a window expression that looks ``reach`` rows ahead, or back if negative."""
        return df.withColumn(output_col, window_fn(self._ordered()))

    def _events(self, probes: DataFrame, facts: DataFrame, least: bool) -> DataFrame:
        return union_all([probes, facts])


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """A timeline that range-partitions each key's history into slices processed in parallel.

    A slice ends at every full hour and at each of ``cuts``, the (time, ties) boundaries that split
    the rows evenly even when timestamps are clustered. A second window then carries values across
    slices, reading only a few rows of each.
    """

    cuts: Sequence[Sequence[int | None]] = ()

    def with_running_totals(
        self, df: DataFrame, amounts: Mapping[str, Column]
    ) -> DataFrame:
        sliced = self._sliced(df)
        earlier_slices = self._earlier_slices()
        offsets = sliced.groupBy(*self.keys, "_slice").agg(
            *(
                F.sum(F.sum(amount)).over(earlier_slices).alias(f"_{name}")
                for name, amount in amounts.items()
            )
        )
        local_totals = super().with_running_totals(sliced, amounts)
        return (
            local_totals.join(offsets, [*self.keys, "_slice"], "left")
            .withColumns(
                {name: expr(f"{name} + coalesce(_{name}, 0)") for name in amounts}
            )
            .drop("_slice", *(f"_{name}" for name in amounts))
        )

    def _sliced(self, df: DataFrame, by_ties: bool = True) -> DataFrame:
        sort_cols = [unix_micros(self.time), *(self.ties if by_ties else ())]
        slice_id = period_number(self.time, HOUR) + range_bucket_index(
            self.cuts, sort_cols
        )
        return df.withColumn("_slice", slice_id)

    def _grouped(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.keys)

    def _earlier_slices(self) -> WindowSpec:
        return (
            super()
            ._grouped()
            .orderBy("_slice")
            .rangeBetween(Window.unboundedPreceding, -1)
        )

    def _last_per(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Deduplicate before the shuffle, since duplicates would all land in one slice."""
        return first_per_key(df, [*self.keys, *columns], *map(desc, self.ties))

    def _with_neighbours(
        self,
        df: DataFrame,
        output_col: str,
        window_fn: Callable[[WindowSpec], Column],
        reach: int,
    ) -> DataFrame:
        """Evaluate per slice, then recompute boundary rows, which alone interact across slices."""
        slice_window = self._ordered()
        flagged = self._sliced(df).withColumns(
            {
                output_col: window_fn(slice_window),
                "_place": row_number().over(slice_window),
                "_closes": lead("_slice", abs(reach)).over(slice_window).isNull(),
            }
        )
        near_start = col("_place") <= abs(reach)
        near_end = col("_closes")
        key_window = super()._grouped().orderBy("_slice", "_place")
        boundary_rows = flagged.filter(near_start | near_end).withColumn(
            output_col, window_fn(key_window)
        )
        crosses_boundary = near_end if reach > 0 else near_start
        combined = flagged.filter(~crosses_boundary).unionByName(
            boundary_rows.filter(crosses_boundary)
        )
        return combined.drop("_slice", "_place", "_closes")

    def _events(self, probes: DataFrame, facts: DataFrame, least: bool) -> DataFrame:
        """Union both sides, seeding each probed slice with the fact carried from earlier slices."""
        if least:
            facts = first_per_key(facts, [*self.keys, self.time], "fact")
            carried_fact = F.min(F.min("fact"))
        else:
            facts = self.last_per_instant(facts)
            last_fact = max_by("fact", when(col("_is_fact"), col(self.time)))
            carried_fact = last(last_fact, ignorenulls=True)
        events = self._sliced(union_all([probes, facts]), by_ties=False)
        seed_rows = events.groupBy(*self.keys, "_slice").agg(
            carried_fact.over(self._earlier_slices()).alias("fact"),
            expr("bool_or(not _is_fact) as _has_probe"),
        )
        return union_all(
            [events, seed_rows.filter("_has_probe").withColumn("_is_fact", lit(True))]
        )
