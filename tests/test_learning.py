"""Tests for the ML models, using NumPy baselines and held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.analytics.forecasts import verified_rain, verified_temperatures
from skyledger.defaults import DAILY_TRAINING_END, FORECAST_TRAINING_END
from skyledger.learning import anomalies, climates, predictions, queries
from skyledger.sources.dataset import read_table
from skyledger.statements import build_statement
from tests.samples import at, make_dataframe, reading
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

TRAINING_CUTOFF = FORECAST_TRAINING_END.replace(tzinfo=None)
FORECAST_KEY = ["city_name", "forecast_at_utc", "ingested_at"]


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(sql, data_dir, *sort_columns):
    return (
        run_sql(sql, data_dir)
        .to_pandas()
        .sort_values(list(sort_columns), ignore_index=True)
    )


def result(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def build_design_matrix(pdf, features):
    return np.column_stack([np.ones(len(pdf)), *[pdf[name] for name in features]])


def predict_least_squares(train, holdout, features, label):
    return (
        build_design_matrix(holdout, features)
        @ np.linalg.lstsq(build_design_matrix(train, features), train[label])[0]
    )


def rmse(y_pred, y_true):
    return np.sqrt(
        np.nanmean((np.asarray(y_pred, float) - np.asarray(y_true, float)) ** 2)
    )


def split_forecasts(statement_name, data_dir, label):
    pdf = table(build_statement(statement_name), data_dir, *FORECAST_KEY)
    pdf["lead"] = (pdf.forecast_at_utc - pdf.ingested_at).dt.total_seconds() / 3600
    train = pdf[(pdf.forecast_at_utc < TRAINING_CUTOFF) & pdf[label].notna()]
    return train, pdf[pdf.ingested_at >= TRAINING_CUTOFF]


def test_bias_correction_is_on_par_with_least_squares_baseline(spark, data_dir):
    train, holdout = split_forecasts("verified_temperatures", data_dir, "observed_temp")
    scored = result(queries.forecast_bias_correction(spark, data_dir), *FORECAST_KEY)
    y_true = holdout.observed_temp
    np.testing.assert_array_equal(scored.forecast_temp, holdout.temp)
    np.testing.assert_array_equal(scored.observed_temp, y_true)
    baseline = predict_least_squares(train, holdout, ["temp", "lead"], "observed_temp")
    assert scored.corrected_temp.notna().all()
    assert rmse(scored.corrected_temp, y_true) <= 1.05 * rmse(baseline, y_true)


def test_rain_classifier_is_on_par_with_logistic_regression_baseline(spark, data_dir):
    train, holdout = split_forecasts("verified_rain", data_dir, "was_wet")
    features = build_design_matrix(train, ["pop"])
    weights = np.zeros(2)
    for _ in range(25):
        fitted = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (fitted * (1 - fitted)) @ features
        weights += np.linalg.solve(
            hessian, features.T @ (train.was_wet.astype(float) - fitted)
        )
    baseline = 1 / (1 + np.exp(-build_design_matrix(holdout, ["pop"]) @ weights))

    scored = result(queries.rain_classifier(spark, data_dir), *FORECAST_KEY)
    assert (
        list(scored.was_wet) == list(holdout.was_wet)
        and scored.wet_probability.between(0, 1).all()
    )
    assert (
        rmse(scored.wet_probability, holdout.was_wet) ** 2
        <= 1.1 * rmse(baseline, holdout.was_wet) ** 2
    )


def test_next_day_temperature_is_on_par_with_least_squares_baseline(spark, data_dir):
    sql = f"""
        WITH means AS (
            SELECT city_name, weather_date, avg(temp) AS mean
            FROM (SELECT DISTINCT * FROM ({build_statement("observations")}))
            WHERE temp BETWEEN -20 AND 55
            GROUP BY ALL
        )
        SELECT *, lag(mean) OVER days AS one, lag(mean, 2) OVER days AS two
        FROM means
        WINDOW days AS (PARTITION BY city_name ORDER BY weather_date)
        QUALIFY lag(weather_date, 2) OVER days = weather_date - 2
    """
    examples = table(sql, data_dir, "city_name", "weather_date")
    is_train = examples.weather_date < DAILY_TRAINING_END.date()
    holdout = examples[~is_train]
    scored = result(
        queries.next_day_temperature(spark, data_dir), "city_name", "weather_date"
    )
    np.testing.assert_allclose(
        scored[["previous_temp", "actual_temp"]], holdout[["one", "mean"]]
    )
    baseline = predict_least_squares(
        examples[is_train], holdout, ["one", "two"], "mean"
    )
    assert rmse(scored.predicted_temp, holdout["mean"]) <= 1.05 * rmse(
        baseline, holdout["mean"]
    )


@pytest.mark.parametrize(
    ("verify", "learn"),
    [
        (verified_temperatures, predictions.correct_temperatures),
        (verified_rain, predictions.calibrate_rain),
    ],
)
def test_observations_after_cutoff_do_not_leak_into_training(
    spark, messy_dir, verify, learn
):
    forecasts = read_table(spark, messy_dir, "forecast_weather")
    observations = read_table(spark, messy_dir, "current_weather")
    train_observations = observations.where(F.col("dt_utc") <= FORECAST_TRAINING_END)
    full_model, cutoff_model = [
        learn(verify(forecasts, df), TRAINING_CUTOFF).model
        for df in (observations, train_observations)
    ]
    assert full_model.weights == pytest.approx(cutoff_model.weights)


def test_forecast_is_uncorrected_without_training_data(spark):
    forecasts = make_dataframe(
        spark, "forecast_weather", [reading(time=at(3), fetched=at(0), temp=20.0)]
    )
    observations = make_dataframe(
        spark, "current_weather", [reading(time=at(3), temp=18.0)]
    )
    verified = verified_temperatures(forecasts, observations)
    corrected = predictions.correct_temperatures(verified, at(0))
    expected_metrics = {
        "scored_rows": 1,
        "forecast_temp_rmse": 2,
        "corrected_temp_rmse": 2,
    }
    assert corrected.model is None and corrected.errors() == expected_metrics


def test_daily_cycle_fit_matches_per_city_harmonic_regression(spark, data_dir):
    sql = f"FROM ({build_statement('latest_readings')}) WHERE temp BETWEEN -20 AND 55"
    expected = []
    for name, group in table(sql, data_dir, "dt").groupby("city_name"):
        if len(group) >= 12 and (group["dt"] % 86400 // 3600).nunique() >= 4:
            angle = 2 * np.pi * (group["dt"] % 86400) / 86400
            features = build_design_matrix(
                group.assign(cos=np.cos(angle), sin=np.sin(angle)), ["cos", "sin"]
            )
            weights = np.linalg.lstsq(features, group.temp)[0]
            expected.append(
                (name, len(group), *weights, rmse(features @ weights, group.temp))
            )
    assert_same_rows(
        collect_sorted_tuples(queries.daily_cycle_fit(spark, data_dir)), expected
    )


def assert_well_clustered(clustered):
    features = clustered[list(climates.MEAN_COLUMNS)].to_numpy()
    stddev = features.std(axis=0)
    points = (features - features.mean(axis=0)) / np.where(
        stddev > 1e-9, stddev, np.inf
    )

    def compute_squared_distances(labels):
        centroids = {
            label: points[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_dist = ((points - [centroids[label] for label in labels]) ** 2).sum(
            axis=1
        )
        return assigned_dist, np.min(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
            0,
        )

    baseline_labels = np.repeat(
        range(5), [len(bucket) for bucket in np.array_split(points, 5)]
    )
    assigned_dist, nearest_dist = compute_squared_distances(
        clustered.cluster_id.to_numpy()
    )
    assert set(clustered.cluster_id) <= set(range(5))
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.98
    assert (
        assigned_dist.sum()
        <= compute_squared_distances(baseline_labels)[0].sum() + 1e-9
    )


def test_cities_are_assigned_to_nearest_centroid(spark, data_dir):
    clustered = queries.climate_clusters(spark, data_dir)
    sql = """
        SELECT city_name, avg(temp) AS t, avg(humidity) AS h, avg(wind_speed) AS w
        FROM (SELECT DISTINCT * FROM current_weather) GROUP BY ALL HAVING t + h + w IS NOT NULL
    """
    expected_means = table(sql, data_dir, "city_name").itertuples(index=False)
    assert_same_rows(
        collect_sorted_tuples(clustered.drop("cluster_id")), expected_means
    )
    assert_well_clustered(result(clustered, "avg_temp", "city_name"))


@pytest.mark.parametrize("cities", [1, 3, 103])
def test_clustering_handles_few_cities_and_constant_features(spark, cities):
    rows = [
        reading(str(n), temp=n // 2, humidity=50, wind_speed=0.1) for n in range(cities)
    ]
    means = climates.compute_city_climates(
        make_dataframe(spark, "current_weather", rows)
    )
    assert_well_clustered(
        result(climates.cluster_climates(means), "avg_temp", "city_name")
    )


def test_flags_multivariate_outliers_with_individually_normal_values(spark):
    rng = random.Random(9)

    def make_normal_reading(name, hours, base_temp):
        temp = base_temp + 5 * np.sin(hours * np.pi / 12) + rng.gauss(0, 3)
        feels_like = temp + rng.gauss(0, 0.3)
        humidity = round(60 + base_temp - temp + rng.gauss(0, 2))
        return reading(
            name, at(hours), temp=temp, feels_like=feels_like, humidity=humidity
        )

    rows = [
        make_normal_reading(name, -6 * n, base_temp)
        for name, base_temp in [("a", 5), ("b", 30)]
        for n in range(200)
    ]
    for row in rows[10::100]:
        row["feels_like"] += 5
    edge_cases = [
        reading("lone", temp=1.0),
        reading("a", at(1), temp=60.0),
        reading("a", at(2)),
    ]
    scores = anomalies.score_observations(
        make_dataframe(spark, "current_weather", rows + edge_cases)
    )

    assert scores.count() == len(rows) + 1
    flagged = collect_sorted_tuples(
        scores.where("is_anomaly"), "city_name", "observed_at_utc"
    )
    assert flagged == sorted((row["city_name"], row["dt_utc"]) for row in rows[10::100])


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_bias_correction,
        queries.rain_classifier,
        queries.next_day_temperature,
        queries.daily_cycle_fit,
        queries.climate_clusters,
        queries.observation_anomaly_scores,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
