"""Averages and rates. Each returns a double, or null when the denominator is zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseline.functions.rules import BALLS_PER_OVER


def _scaled_ratio(
    numerator: Column | str, denominator: Column | str, factor: int
) -> Column:
    # Scale the integer numerator first so the division is the only floating-point operation.
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * factor, denominator)


def per_hundred(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a ratio per 100, such as a strike rate or a percentage."""
    return _scaled_ratio(numerator, denominator, 100)


def per_over(runs: Column | str, legal_balls: Column | str) -> Column:
    """Compute runs per over, such as a run rate or an economy rate."""
    return _scaled_ratio(runs, legal_balls, BALLS_PER_OVER)


def rounded(value: Column, places: int = 2) -> Column:
    """Round a ratio for publication: scale it, round to the nearest integer and scale back.

    This operates on the binary double, so 23/40 gives 0.57. ``F.round(value, 2)`` would operate
    on its decimal representation and give 0.58.
    """
    scale = 10**places
    return F.round(value * scale) / scale
