"""In-play match features, built from a live snapshot and the standings polled before it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    concat,
    desc,
    lit,
    log,
    sign,
    sqrt,
    struct,
    transform,
    when,
)

from pitchledger.functions.numbers import clamp
from pitchledger.functions.times import MINUTE, elapsed_units
from pitchledger.operators.joins import join_dimension
from pitchledger.operators.selection import first_per_key
from pitchledger.plans.archive import MATCH_COLUMNS, results
from pitchledger.plans.learning.matches import PRIOR_RATES, record_features
from pitchledger.plans.predictions.backtest import join_standings_as_of
from pitchledger.plans.predictions.formula import SIDES
from pitchledger.sources.workspace import checkpoint

OBSERVATION_KEY = ("fixture_id", "snapshot_at")

# Normal-time status -> (first minute of play, last minute of play, break minutes so far).
_PHASES = {"1H": (0, 45, 0), "HT": (45, 45, 0), "2H": (45, 90, 17)}
_MINUTES_WITH_STOPPAGE = 94


def extract_live_observations(fixture_rows: DataFrame) -> DataFrame:
    """Return deduplicated normal-time score snapshots, with the final ``outcome`` if known."""
    live_snapshots = (
        first_per_key(
            fixture_rows.filter("fixture_id is not null"),
            OBSERVATION_KEY,
            desc("row_id"),
        )
        .filter(col("status_short").isin(*_PHASES))
        .filter("home_goals >= 0 and away_goals >= 0")
        .select(*OBSERVATION_KEY, *MATCH_COLUMNS, "home_goals", "away_goals")
    )
    return join_dimension(
        live_snapshots,
        results(fixture_rows).select("fixture_id", "outcome"),
        ["fixture_id"],
    )


def build_in_play_features(
    observations: DataFrame, standing_rows: DataFrame
) -> DataFrame:
    """Add the ``situation`` feature array to ``observations``.

    The standard deviation of the remaining goals scales with the square root of the time left.
    The lead is normalised by that factor, and team features are down-weighted as time runs out.
    """
    record = struct("played", *PRIOR_RATES)
    with_standings = join_standings_as_of(
        checkpoint(observations), standing_rows, "snapshot_at", record
    )
    time_scale = sqrt(1 - _minutes_played() / _MINUTES_WITH_STOPPAGE)
    lead = col("home_goals") - col("away_goals")
    scaled_lead = asinh(lead / time_scale)
    state = array(
        scaled_lead, F.abs(scaled_lead), sign(lead), F.abs(sign(lead)), log(time_scale)
    )
    team_features = transform(
        concat(*map(record_features, SIDES)), lambda value: value * time_scale
    )
    return checkpoint(
        with_standings.withColumn("situation", concat(state, team_features)).drop(
            *SIDES
        )
    )


def _minutes_played() -> Column:
    """Estimate minutes played from the time since kick-off, clamped to the current phase.

    Falls back to the midpoint of the phase when the kick-off time is null.
    """
    since_kickoff = elapsed_units("fixture_date", "snapshot_at", MINUTE)

    def clamp_to_phase(start: int, end: int, break_minutes: int) -> Column:
        return clamp(
            coalesce(since_kickoff - break_minutes, lit((start + end) // 2)), start, end
        )

    status = col("status_short")
    return coalesce(
        *(
            when(status == name, clamp_to_phase(*phase))
            for name, phase in _PHASES.items()
        )
    )
