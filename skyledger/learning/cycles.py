"""Harmonic regression of each city's daily temperature cycle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, HOUR
from skyledger.functions.weather import is_plausible
from skyledger.operators.latest import latest_readings


def fit_daily_cycles(
    observations: DataFrame, min_observations: int = 12, min_hours: int = 4
) -> DataFrame:
    """Fit `temp = mean_level + cos_weight * cos(x) + sin_weight * sin(x)` per city.

    `x` is the time of day as an angle. With two regressors there is a closed-form solution in
    terms of the covariances, so one aggregation fits every city without collecting its rows.
    """
    second_of_day = F.pmod("dt", F.lit(DAY))
    angle = second_of_day * (2 * math.pi / DAY)
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), (second_of_day / HOUR).cast("int")
    )
    terms = {"c": F.cos(angle), "s": F.sin(angle), "t": F.col("temp")}
    pairs = ("cc", "ss", "cs", "ct", "st", "tt")
    moments = (
        latest_readings(observations, "temp")
        .filter(is_plausible("temp"))
        .withColumns(terms)
        .groupBy("city_name")
        .agg(
            F.count("*").alias("observations"),
            F.bit_count(F.bit_or(hour_bit)).alias("hours"),
            *[F.avg(term).alias(f"mean_{term}") for term in terms],
            *[F.covar_pop(*pair).alias(pair) for pair in pairs],
        )
        .filter(
            (F.col("observations") >= min_observations) & (F.col("hours") >= min_hours)
        )
    )
    cc, ss, cs, ct, st, tt = map(F.col, pairs)
    determinant = cc * ss - cs * cs
    cos_weight = (ct * ss - st * cs) / determinant
    sin_weight = (st * cc - ct * cs) / determinant
    intercept = (
        F.col("mean_t") - cos_weight * F.col("mean_c") - sin_weight * F.col("mean_s")
    )
    residual_variance = F.greatest(tt - cos_weight * ct - sin_weight * st, F.lit(0.0))
    return moments.select(
        "city_name",
        "observations",
        intercept.alias("mean_level"),
        cos_weight.alias("cos_weight"),
        sin_weight.alias("sin_weight"),
        F.sqrt(residual_variance).alias("rmse"),
    )
