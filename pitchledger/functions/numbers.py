"""Exact arithmetic. Ratios use decimals because doubles cannot represent ties such as 1.005."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, try_divide, when

_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def ratio(numerator: Column, denominator: Column, places: int = 6) -> Column:
    """Divide two integers as ``decimal(18, places)``, rounding half away from zero.

    Returns null if either operand is null, the denominator is 0 or the result overflows.
    """
    quotient = try_divide(
        numerator.cast(_INTEGER_DECIMAL_TYPE), denominator.cast(_INTEGER_DECIMAL_TYPE)
    )
    return quotient.try_cast(f"decimal(18,{places})")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls, which ``greatest`` alone would skip."""
    return when(value.isNotNull(), greatest(lit(low), least(lit(high), value)))


def points_per_game() -> Column:
    """Return ``points / played`` to two decimal places, or null if no games have been played."""
    return ratio(col("points"), col("played"), places=2).alias("points_per_game")
