"""Decimal rounding (half away from zero) and deterministic means that are independent of row order.

The last digit of a floating-point sum varies with partitioning, which is enough to round a mean
like 20.125 either way. These functions use scaled integers, such as hundredths, whose sums are exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_sql(value: str, places: int) -> str:
    """Return SQL that rounds a double by its decimal representation, so 1.005 becomes 1.01.

    Spark's `round` allocates a BigDecimal per value. Most readings need no rounding, so a cheap
    floating-point check skips it for them. Adding zero normalises -0.0 to 0.0.
    """
    scale = 10**places
    is_rounded = f"rint({value} * {scale}) / {scale} = {value}"
    return f"if({is_rounded}, {value} + 0D, round({value}, {places}))"


def whole(value: Column) -> Column:
    """Round to the nearest integer, half away from zero. The result is a double and never -0.0."""
    nearest = F.rint(value)
    is_tie = F.abs(value - nearest) == 0.5
    return F.when(is_tie, value + F.signum(value) / 2).otherwise(nearest + 0.0)


def to_scaled_integer(value: Column | str, places: int) -> Column:
    """Scale a value with at most `places` decimals by `10**places` to an integer-valued double."""
    column = F.col(value) if isinstance(value, str) else value
    return F.rint(column * float(10**places))


def rounded_mean(value: Column | str, places: int) -> Column:
    """Compute the exact mean rounded to `places`. Inputs must have at most that many decimals."""
    return whole(F.avg(to_scaled_integer(value, places))) / 10**places


def mean_hundredths(value: str) -> Column:
    """Compute the exact mean of unrounded values as an integer number of hundredths."""
    total = F.sum(F.col(value).cast("decimal(32,16)"))
    count = F.nullif(F.count(value), F.lit(0))
    magnitude = F.call_function("div", F.abs(total) * 200 + count, count * 2)
    return F.when(total < 0, -magnitude).otherwise(magnitude)
