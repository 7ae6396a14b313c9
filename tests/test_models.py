"""Tests for the data models, using small inputs whose results can be verified by hand."""

from datetime import date

import pytest

from skyledger.models import marts
from skyledger.models.graph import Models
from skyledger.models.published import PUBLISHED_MODELS, StoredModel
from skyledger.models.staging import stage_current, stage_forecast
from skyledger.schemas import parse_columns
from tests.samples import NOON, at, make_dataframe, reading
from tests.support import collect_sorted_tuples


@pytest.fixture
def models(spark):
    def build(observations=(), forecasts=()):
        return Models(
            stage_current(make_dataframe(spark, "current_weather", observations)),
            stage_forecast(make_dataframe(spark, "forecast_weather", forecasts)),
            as_of=at(0.5),
        )

    return build


def test_staging_drops_null_city_or_timestamp_and_keeps_duplicates(models):
    row = reading(temp=1.005, lat=-10.00005)
    staged = models(
        [row, row, row | {"city_name": None}, row | {"dt": None}]
    ).stg_current_weather
    columns = ("temp_c", "latitude", "observed_date", "observed_hour")
    assert (
        collect_sorted_tuples(staged, *columns)
        == [(1.01, -10.0001, date(2025, 7, 3), 12)] * 2
    )


def test_null_rain_and_snow_default_to_zero_but_probability_stays_null(models):
    staged = models(forecasts=[reading(dt_txt="never")]).stg_forecast_weather
    columns = ("forecast_at_utc", "rain_3h_mm", "snow_3h_mm", "precip_probability")
    assert collect_sorted_tuples(staged, *columns) == [(NOON, 0.0, 0.0, None)]


def test_daily_summary_aggregates_observations(models):
    rows = [
        reading(
            temp=20.0, temp_min=18.1, temp_max=21.0, wind_speed=2.0, weather_main="Rain"
        ),
        reading(
            temp=20.25,
            temp_max=30.3,
            wind_speed=3.0,
            wind_gust=7.0,
            weather_main="Clear",
        ),
        *[reading()] * 3,
    ]
    (summary,) = models(rows).city_weather_daily.collect()
    assert (summary.avg_temp_c, summary.temp_range_c, summary.avg_wind_gust_mps) == (
        20.13,
        12.2,
        4.5,
    )
    assert (summary.dominant_weather, summary.snapshot_count) == ("Clear", 5)


def test_daily_summary_groups_by_rounded_coordinates(models):
    rows = [reading(lat=1.0), reading(lat=1.00004), reading(lat=1.00005)]
    daily = models(rows).city_weather_daily
    assert collect_sorted_tuples(daily, "latitude", "snapshot_count") == [
        (1.0, 2),
        (1.0001, 1),
    ]


def test_latest_observation_orders_by_event_time_then_ingestion_time(models):
    rows = [
        reading(time=at(-1), fetched=at(5), temp=1.0),
        reading(fetched=at(1), temp=2.0),
        reading(fetched=at(2), temp=None),
    ]
    assert collect_sorted_tuples(models(rows).latest, "ingested_at", "temp_c") == [
        (at(2), None)
    ]


def test_tied_cities_share_a_rank(models):
    rows = [
        reading(name, temp=temp)
        for name, temp in zip("abcd", [40.0, 40.001, 30.0, None])
    ]
    ranks = collect_sorted_tuples(
        models(rows).city_comparison, "city_name", "temp_rank_hottest", "wind_rank"
    )
    assert ranks == [("a", 1, 1), ("b", 1, 1), ("c", 3, 1), ("d", 4, 1)]


def test_next24h_forecast_starts_at_current_hour_and_flags_all_peaks(models):
    temps = {-3: 50.0, 0: 30.0, 3: 30.0, 6: None, 21: None, 24: 50.0}
    graph = models(forecasts=[reading(time=at(h), temp=t) for h, t in temps.items()])
    assert collect_sorted_tuples(
        graph.forecast_next24h, "forecast_at_utc", "is_peak_temp_hour"
    ) == [
        (at(0), True),
        (at(3), True),
        (at(6), False),
        (at(21), True),
    ]


def test_combined_model_keeps_all_fetches_and_cities_without_forecasts(models):
    forecasts = [
        reading("a", at(3), at(-1), temp=1.0),
        reading("a", at(3), at(0), temp=2.0),
    ]
    combined = models(
        [reading("a"), reading("b")], [*forecasts, reading("c")]
    ).weather_combined
    assert collect_sorted_tuples(combined, "city_name", "forecast_temp_c") == [
        ("a", 1.0),
        ("a", 2.0),
        ("b", None),
    ]


def test_stored_models_match_declared_schemas(models):
    graph = models()
    for name, model in PUBLISHED_MODELS.items():
        if isinstance(model, StoredModel):
            assert graph[name].dtypes == list(parse_columns(model.schema).items())


def test_daily_summary_is_independent_of_partitioning(spark, messy_dir):
    staged = Models.of_dataset(spark, messy_dir, NOON).stg_current_weather
    repartitioned = staged.repartition(13)
    assert collect_sorted_tuples(
        marts.build_daily_summary(staged)
    ) == collect_sorted_tuples(marts.build_daily_summary(repartitioned))
