"""Probability calibration for the formula's home win index."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from pitchledger.plans.predictions.backtest import filter_with_both_standings
from pitchledger.sources.workspace import checkpoint


def calibrate_home_win_probabilities(backtest: DataFrame) -> DataFrame:
    """Map each home win index value to a probability using isotonic regression.

    Fitting the win rate per index value, weighted by match count, is equivalent to fitting the
    individual matches, so the regression needs only a few dozen rows.
    """
    counts_by_index = checkpoint(
        filter_with_both_standings(backtest)
        .groupBy("home_win_index")
        .agg(
            count("*").alias("matches"), expr("count_if(outcome = 'HOME') as home_wins")
        )
    )
    rates = counts_by_index.selectExpr(
        "*", "double(home_win_index) as index", "home_wins / matches as rate"
    )
    if rates.isEmpty():
        return counts_by_index.withColumn("probability", lit(None).cast("double"))
    regression = IsotonicRegression(
        featuresCol="index",
        labelCol="rate",
        weightCol="matches",
        predictionCol="probability",
    )
    return regression.fit(rates).transform(rates).drop("index", "rate")
