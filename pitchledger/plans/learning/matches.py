"""Match-level models for the outcome and each side's goals.

To prevent data leakage, features use only standings polled before kick-off and training results
from the previous calendar year.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    asinh,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    struct,
    try_sum,
)

from pitchledger.functions.times import utc_date
from pitchledger.operators.joins import join_dimension
from pitchledger.plans.archive import team_games
from pitchledger.plans.predictions.backtest import join_pre_match_standings
from pitchledger.plans.predictions.formula import INDEX_COLUMN_BY_OUTCOME, SIDES
from pitchledger.sources.workspace import checkpoint

OUTCOMES = tuple(INDEX_COLUMN_BY_OUTCOME)
PROBABILITY_COLUMNS = ("p_home", "p_draw", "p_away")
GOAL_COLUMNS = ("expected_home", "expected_away")

# Per-game rates of an average team. Features are centred on these, so unknowns can be imputed as 0.
PRIOR_RATES = {"points": 1.37, "goals_for": 1.35, "goals_against": 1.35}
# Pseudo-count of average games added to each record, which shrinks small samples towards the prior.
PRIOR_GAMES = 6
L2_REG_PARAM = 1e-3

_MIN_PROBABILITY = 1e-3


def record_features(record: str) -> Column:
    """Return smoothed per-game points, goals scored and goals conceded, centred on the prior.

    The asinh transform is nearly linear for typical values and logarithmic for outliers, so a
    single bad record cannot dominate the fit.
    """
    games = expr(f"if({record}.played >= 0, double({record}.played), null)")
    centred_rates = (
        (col(f"{record}.{name}") - prior_rate * games) / (games + PRIOR_GAMES)
        for name, prior_rate in PRIOR_RATES.items()
    )
    return array(*(coalesce(asinh(rate), lit(0.0)) for rate in centred_rates))


def build_match_features(
    fixtures: DataFrame, standing_rows: DataFrame, trains: Column
) -> DataFrame:
    """Add a feature array for each side; ``trains`` is the predicate that marks training rows.

    The features are the team's season-to-date league record and its previous calendar year's record.
    """
    year = F.year(utc_date("fixture_date"))
    fixtures = checkpoint(fixtures.withColumn("is_training", trains))
    totals = (try_sum(name).alias(name) for name in PRIOR_RATES)
    yearly_stats = (
        team_games(fixtures.filter("is_training"))
        .groupBy("team_id", year.alias("year"))
        .agg(struct(count("*").alias("played"), *totals).alias("record"))
        .select("team_id", "year", record_features("record").alias("last_year"))
    )
    matches = join_pre_match_standings(
        fixtures, standing_rows, struct("played", *PRIOR_RATES)
    )
    matches = matches.withColumn("previous_year", year - 1)
    default_features = array_repeat(lit(0.0), len(PRIOR_RATES))
    for side in SIDES:
        features = concat(
            record_features(side), coalesce("last_year", default_features)
        )
        matches = join_dimension(
            matches,
            yearly_stats,
            {f"{side}_team_id": "team_id", "previous_year": "year"},
        )
        matches = matches.withColumn(side, features).drop("last_year")
    return checkpoint(matches)


def with_outcome_probabilities(
    matches: DataFrame, feature_columns: Sequence[str] = SIDES
) -> DataFrame:
    """Add ``p_home``, ``p_draw`` and ``p_away`` using multinomial regression on array columns."""
    dataset = matches.withColumn("features", array_to_vector(concat(*feature_columns)))
    label = array_position(lit(list(OUTCOMES)), col("outcome")) - 1
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(OUTCOMES)}}
    training = dataset.filter("is_training").select(
        "features", label.alias("label", metadata=label_metadata)
    )
    if training.isEmpty():
        scored = dataset.withColumn(
            "p", array_repeat(lit(1 / len(OUTCOMES)), len(OUTCOMES))
        )
    else:
        model = LogisticRegression(
            family="multinomial", regParam=L2_REG_PARAM, tol=1e-5
        ).fit(training)
        scored = model.transform(dataset).withColumn(
            "p", vector_to_array(col("probability"))
        )
    # Smooth the probabilities so that no outcome is ever predicted as impossible.
    scale = 1 - len(OUTCOMES) * _MIN_PROBABILITY
    probabilities = (
        (col("p")[index] * scale + _MIN_PROBABILITY).alias(name)
        for index, name in enumerate(PROBABILITY_COLUMNS)
    )
    return scored.select(*matches.columns, *probabilities)


def with_expected_goals(matches: DataFrame) -> DataFrame:
    """Add ``expected_home`` and ``expected_away`` using one Poisson regression for both sides."""
    features = {
        "home": array_to_vector(concat("home", "away", lit([1.0]))),
        "away": array_to_vector(concat("away", "home", lit([0.0]))),
    }
    examples = (
        struct(vector.alias("features"), col(f"fulltime_{side}_goals").alias("label"))
        for side, vector in features.items()
    )
    training = matches.filter("is_training").select(inline(array(*examples)))
    if training.filter("label > 0").isEmpty():
        return matches.withColumns(
            dict.fromkeys(GOAL_COLUMNS, lit(PRIOR_RATES["goals_for"]))
        )
    model = GeneralizedLinearRegression(
        family="poisson", regParam=L2_REG_PARAM, tol=1e-3
    ).fit(training)
    for name, vector in zip(GOAL_COLUMNS, features.values(), strict=True):
        scored = model.transform(matches.withColumn("features", vector))
        matches = scored.select(*matches.columns, col("prediction").alias(name))
    return matches
