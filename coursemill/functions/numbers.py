"""Column expressions for integer arithmetic, rounding and conditional sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, rounding towards negative infinity. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def divide_half_even(dividend: Column, divisor: Column | float) -> Column:
    """Divide and round to the nearest integer, with ties rounded to even."""
    return F.rint(dividend / divisor).cast("long")


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round to the nearest integer, with ties rounded up."""
    return floor_div(2 * dividend + divisor, 2 * divisor)


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match `condition`, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value).otherwise(0))
