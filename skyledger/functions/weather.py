"""Weather categories and derived metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_scaled_integer, whole
from skyledger.functions.times import elapsed_minutes

# The weather categories reported by the API.
CATEGORIES = (
    "Clear",
    "Clouds",
    "Rain",
    "Drizzle",
    "Thunderstorm",
    "Snow",
    "Mist",
    "Smoke",
    "Haze",
    "Dust",
    "Fog",
    "Sand",
    "Ash",
    "Squall",
    "Tornado",
)
WET_CATEGORIES = ("Rain", "Drizzle", "Thunderstorm", "Snow")

# Inclusive bounds in degrees Celsius. Values outside them are treated as spikes or unit errors.
MIN_PLAUSIBLE_TEMP = -20.0
MAX_PLAUSIBLE_TEMP = 55.0


def is_plausible(temp_col: str) -> Column:
    """Check whether a temperature is within the plausible range. Null input gives null."""
    return F.col(temp_col).between(MIN_PLAUSIBLE_TEMP, MAX_PLAUSIBLE_TEMP)


def vapour_pressure_hpa(temp_c: Column, humidity_pct: Column) -> Column:
    """Compute water vapour pressure in hPa using the Magnus formula."""
    return (
        humidity_pct / 100 * 6.105 * F.exp(F.try_divide(17.27 * temp_c, 237.7 + temp_c))
    )


def heat_index(temp_c: Column, humidity_pct: Column) -> Column:
    """Compute Steadman's apparent temperature in still air, in degrees Celsius to two decimals."""
    return F.round(temp_c + 0.33 * vapour_pressure_hpa(temp_c, humidity_pct) - 4, 2)


def daylight_hours(sunrise: Column | str, sunset: Column | str) -> Column:
    """Convert the whole minutes from sunrise to sunset to hours, rounded to two decimals."""
    return whole(elapsed_minutes(sunrise, sunset) * 100 / 60) / 100


def percent(probability: Column | str) -> Column:
    """Convert a probability with four decimals to a percentage rounded to one decimal."""
    return whole(to_scaled_integer(probability, 4) / 10) / 10
