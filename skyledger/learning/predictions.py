"""Models trained on data before a cut-off and evaluated on data after it.

Without training data, each prediction falls back to its baseline.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.forecasts import lead_seconds
from skyledger.analytics.series import CITY_DAY, with_weather_date
from skyledger.functions.times import HOUR, as_utc, epoch_seconds, instant
from skyledger.functions.weather import is_plausible
from skyledger.learning.linear import LinearModel, fit_least_squares, fit_logistic
from skyledger.operators.latest import deduplicate_fetches
from skyledger.session import materialize


@dataclass(frozen=True)
class Predictions:
    """Held-out `rows`, the `model`, and the ground truth, baseline and prediction column names."""

    rows: DataFrame
    model: LinearModel | None
    truth: str
    baseline: str
    prediction: str

    def errors(self) -> Mapping[str, float | None]:
        """Return the number of labelled rows and the RMSE of the baseline and the prediction."""
        label = F.col(self.truth).cast("double")
        metrics = [
            F.sqrt(F.avg((F.col(estimate) - label) ** 2)).alias(f"{estimate}_rmse")
            for estimate in (self.baseline, self.prediction)
        ]
        return (
            self.rows.agg(F.count(label).alias("scored_rows"), *metrics)
            .first()
            .asDict()
        )


def correct_temperatures(verified: DataFrame, training_end: datetime) -> Predictions:
    """Correct the bias in `verified_temperatures`, which grows with temperature and lead time."""
    examples = verified.drop("country").withColumn("lead_hours", lead_seconds() / HOUR)
    train_df, test_df = _split_forecasts(examples, training_end)
    model = fit_least_squares(train_df, ["temp", "lead_hours"], "observed")
    predictions = test_df.select(
        *_forecast_key(),
        F.col("temp").alias("forecast_temp"),
        F.col("observed").alias("observed_temp"),
        (model.value() if model else F.col("temp")).alias("corrected_temp"),
    )
    return Predictions(
        predictions, model, "observed_temp", "forecast_temp", "corrected_temp"
    )


def calibrate_rain(verified: DataFrame, training_end: datetime) -> Predictions:
    """Calibrate the precipitation probability (`pop`) in `verified_rain` against observations."""
    train_df, test_df = _split_forecasts(verified, training_end)
    model = fit_logistic(train_df, ["pop"], "was_wet")
    probability = model.probability() if model else F.col("pop")
    predictions = test_df.select(
        *_forecast_key(), "pop", "was_wet", probability.alias("wet_probability")
    )
    return Predictions(predictions, model, "was_wet", "pop", "wet_probability")


def predict_daily_means(observations: DataFrame, training_end: datetime) -> Predictions:
    """Predict each city's daily mean temperature from the means of the previous two days."""
    valid_df = deduplicate_fetches(observations.filter(is_plausible("temp")), "temp")
    daily_means = (
        with_weather_date(valid_df)
        .groupBy(*CITY_DAY)
        .agg(F.avg("temp").alias("actual_temp"))
    )
    city_window = Window.partitionBy("city_name").orderBy("weather_date")
    lagged_df = daily_means.withColumns(
        {
            "previous_temp": F.lag("actual_temp", 1).over(city_window),
            "earlier_temp": F.lag("actual_temp", 2).over(city_window),
            "span": F.date_diff(
                "weather_date", F.lag("weather_date", 2).over(city_window)
            ),
        }
    )
    examples = materialize(lagged_df.filter(F.col("span") == 2))
    is_train = F.col("weather_date") < as_utc(training_end).date()
    features = ["previous_temp", "earlier_temp"]
    model = fit_least_squares(examples.filter(is_train), features, "actual_temp")
    predicted_temp = model.value() if model else F.col("previous_temp")
    predictions = examples.filter(~is_train).select(
        *CITY_DAY,
        "previous_temp",
        "actual_temp",
        predicted_temp.alias("predicted_temp"),
    )
    return Predictions(
        predictions, model, "actual_temp", "previous_temp", "predicted_temp"
    )


def _split_forecasts(
    verified: DataFrame, training_end: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split forecasts into train (verified by the cut-off) and test (fetched at or after it)."""
    cutoff = epoch_seconds(training_end)
    is_train = (F.col("dt") < cutoff) & (F.col("observed_dt") <= cutoff)
    is_test = F.col("ingested_at") >= instant(training_end)
    examples = materialize(verified.filter(is_train | is_test))
    return examples.filter(is_train), examples.filter(is_test)


def _forecast_key() -> tuple[Column, ...]:
    forecast_at = F.timestamp_seconds("dt").alias("forecast_at_utc")
    return F.col("city_name"), forecast_at, F.col("ingested_at")
