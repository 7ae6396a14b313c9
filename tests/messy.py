"""Generate a small dataset of edge cases that the table schemas allow.

All data is synthetic, and the malformed documents are intentional.
"""

import random
from datetime import timedelta

from tests.samples import (
    ABSENT,
    BODY_FACTORIES,
    serialize_body,
    at,
    city,
    document,
    copy_with_overrides,
    make_full_run_responses,
    make_lake_file,
    make_lake_path,
    reading,
    response,
    to_epoch_seconds,
)

SKEWED_CITY = "Port Velmuth"

# Covers a chain of nearby cities, duplicate coordinates, and pairs across the antimeridian and the pole.
CITY_COORDINATES = {
    SKEWED_CITY: (10.0, 20.0),
    "Alder": (10.3, 20.0),
    "ALDER": (10.3, 20.0),
    "Old Birch": (10.6, 20.00005),
    "Cedar ": (10.9, 20.1),
    "Øvre Dal": (11.2, 20.1),
    "St. Elm/Fir 100%": (10.1, 20.2),
    "East Gum": (-16.5, 179.9),
    "West Gum": (-16.5, -179.9),
    "Pole": (89.9, 5.0),
    "": (89.9, -175.0),
    "Nowhere": (None, None),
}

REGISTRY = [
    city(SKEWED_CITY),
    city("Alder"),
    city("alder", alias="ALDER"),
    city("New Birch", alias="Old Birch"),
    city("Old Birch"),
    city("Øvre Dal"),
    city("St. Elm/Fir 100%"),
    city("Blank", alias=""),
]
_QUERIED_CITY_NAMES = sorted(
    {row["name"] if row["owm_query"] is None else row["owm_query"] for row in REGISTRY}
)

_WEATHER_CATEGORIES = ("Clear", "Clouds", "Rain", "Rain", "Snow", "clear", "", "Ærø")
_CORRUPTION_VALUES = (ABSENT, None, "12", 12.5, True, [], {}, [7], 70)
_CORRUPTION_PATHS = {
    "current": "name dt main main.temp main.humidity weather wind sys.country".split(),
    "forecast": "city city.name list list.0 list.0.dt_txt list.1.dt list.2.rain".split(),
}


def generate_messy_tables(seed=7):
    rng = random.Random(seed)
    return {
        "city_registry": REGISTRY,
        "api_responses": _generate_responses(rng),
        "lake_files": _generate_lake_files(rng),
        "lake_listing": _listing(rng),
        "current_weather": _generate_observations(rng),
        "forecast_weather": _generate_forecasts(rng),
        "backfill_weather": _generate_archive_rows(rng),
    }


def _generate_raw_row(rng, name, time, fetched_at):
    temp = rng.choice(
        [35.0, 36.5, 20.125, -0.005, 1.005, round(rng.uniform(-25, 58), 3)]
    )
    lat, lon = CITY_COORDINATES[name]
    values = {
        "city_id": len(name),
        "lat": lat if rng.random() < 0.9 or lat is None else lat + 0.01,
        "lon": lon,
        "country": "XA" if len(name) % 2 else "XB",
        "temp": 7.5 if name == "Pole" and rng.random() < 0.9 else temp,
        "feels_like": round(temp - 1.115, 3),
        "temp_min": round(temp - 2, 3),
        "temp_max": round(temp + 2.555, 3),
        "pressure": rng.randint(990, 1030),
        "humidity": rng.choice([0, 35, 100]),
        "wind_speed": rng.choice([0.0, 2.675, 8.0]),
        "wind_deg": rng.randint(0, 360),
        "wind_gust": rng.choice([None, 9.995]),
        "visibility": rng.choice([1, 10_000]),
        "cloudiness": rng.randint(0, 100),
        "weather_main": rng.choice(_WEATHER_CATEGORIES),
        "sunrise": rng.choice([0, to_epoch_seconds(time) - 10_001]),
        "sunset": rng.choice([0, to_epoch_seconds(time) + 20_050]),
        "pop": rng.choice([0.0, 0.1, 0.3, 0.7, 0.12345, 0.99995, 1.0, 1.5]),
        "rain_3h": rng.choice([None, 0.125]),
        "pipeline_city_query": "New Birch" if name == "Old Birch" else name,
    }
    sampled_values = {
        column: value for column, value in values.items() if rng.random() > 0.12
    }
    return reading(name, time, fetched_at, **sampled_values)


def _generate_rows_with_duplicates(rng, fetches):
    """Generate one row per distinct fetch, then duplicate some to simulate repeated loads."""
    rows = [_generate_raw_row(rng, *fetch) for fetch in dict.fromkeys(fetches)]
    return [row for row in rows for _ in range(rng.choice([1, 1, 1, 3]))]


def _generate_observations(rng):
    fetches = []
    for name in CITY_COORDINATES:
        step = 1 if name == SKEWED_CITY else 6
        missing_days = {5, *rng.sample(range(1, 14), 3)}
        for hours in range(-14 * 24, 1, step):
            time = at(hours) + timedelta(minutes=rng.choice([-30, 0, 0, 10, 30]))
            if (at(0).date() - time.date()).days not in missing_days:
                delays = rng.sample(
                    [-20, 0.5, 61.25, 5399, 5400, 200_000], rng.choice([1, 1, 2])
                )
                fetches += [
                    (name, time, time + timedelta(seconds=delay)) for delay in delays
                ]
    return _generate_rows_with_duplicates(rng, fetches)


def _generate_forecasts(rng):
    fetches = []
    for name in list(CITY_COORDINATES)[:-2]:
        for _ in range(40 if name == SKEWED_CITY else 7):
            start = 3 * rng.choice([rng.randint(-100, 0), rng.randint(-6, 1)])
            fetched_at = at(start + rng.choice([0, 0.25, 2.5]))
            fetches += [(name, at(start + 3 * step), fetched_at) for step in range(12)]
    return _generate_rows_with_duplicates(rng, fetches)


def _generate_archive_rows(rng):
    times = [at(hours) for hours in range(-7 * 24, -3 * 24, 8)]
    city_hours = [(name, time) for name in list(CITY_COORDINATES)[:5] for time in times]
    return _generate_rows_with_duplicates(
        rng, [(*city_hour, at(rng.choice([-1, -2]))) for city_hour in city_hours * 2]
    )


def _corrupt_body(rng, endpoint, body):
    random_value = rng.random()
    if random_value < 0.08:
        text = serialize_body(body)
        return rng.choice(
            ["", "null", "[]", text[:-1], text + text, f"[{text}]", "<html>"]
        )
    if random_value < 0.4:
        return copy_with_overrides(
            body,
            {rng.choice(_CORRUPTION_PATHS[endpoint]): rng.choice(_CORRUPTION_VALUES)},
        )
    return body


def _generate_responses(rng):
    rows = make_full_run_responses(
        _QUERIED_CITY_NAMES, at(-12)
    ) + make_full_run_responses(_QUERIED_CITY_NAMES, at(0))
    for run_type, hours in [
        ("scheduled", -18),
        ("scheduled", 0),
        ("manual", -3),
        ("manual", -2),
    ]:
        for name in [*_QUERIED_CITY_NAMES, "Unlisted", *[SKEWED_CITY] * 4]:
            for endpoint in rng.choices(list(BODY_FACTORIES), k=3):
                body = _corrupt_body(
                    rng, endpoint, BODY_FACTORIES[endpoint](name, at(hours))
                )
                status = rng.choice([200, 200, 200, 200, 304, 401, 429, None])
                delay = rng.choice([1, 1.5, 2, 1000])
                rows.append(
                    response(
                        name,
                        endpoint,
                        at(hours),
                        run_type,
                        delay,
                        http_status=status,
                        body=body,
                    )
                )
    return [
        *rows,
        response("Alder", "current", at(-1), "manual", http_status=500, body=None),
    ]


def _corrupt_path(rng, path):
    if rng.random() > 0.2:
        return path
    old, new = rng.choice(
        [
            (".json", ".json.tmp"),
            ("month=0", "month="),
            ("/day=", "/day=4"),
            ("month=06/day=28", "month=06/day=31"),
            ("/city=", "_old/city="),
            ("/city=", "/town="),
            ("owm/", "OWM/"),
        ]
    )
    return path.replace(old, new)


def _generate_lake_files(rng):
    files = {}
    for name in [*_QUERIED_CITY_NAMES, *[SKEWED_CITY] * 3] * 12:
        endpoint = rng.choice(list(BODY_FACTORIES))
        time = at(rng.choice([-120, -24, -12, -6, 0]))
        root = rng.choice(["raw/owm", "raw/owm", "raw/raw/owm", "owm"])
        valid_doc = document(
            endpoint, name, time - timedelta(hours=rng.choice([0, 6])), rng.random()
        )
        valid_doc["ingested_at"] = (
            time + timedelta(minutes=rng.choice([0, 90]))
        ).isoformat()
        file = make_lake_file(
            endpoint, name, time, root, _corrupt_body(rng, endpoint, valid_doc)
        )
        path = _corrupt_path(rng, file["file_path"])
        files[path] = file | {"file_path": path}
    return list(files.values())


def _listing(rng):
    names = [row["name"] for row in REGISTRY if "/" not in row["name"]]
    entries = {
        ("local", make_lake_path(endpoint, name))
        for name in names
        for endpoint in BODY_FACTORIES
    }
    for name in [*names, "Unlisted", ""] * 40:
        root = rng.choice(
            ["raw/owm", "raw/owm", "raw/raw/owm", "owm", "backup/raw/owm"]
        )
        time = at(rng.choice([-200, -120, -119, -24, -23, 0]))
        path = _corrupt_path(
            rng, make_lake_path(rng.choice(list(BODY_FACTORIES)), name, time, root)
        )
        entries.add(
            (rng.choice(["local", "bucket"]), path.replace("/", rng.choice("///\\")))
        )
    return [
        {"backend": backend, "file_path": path, "size_bytes": rng.choice([0, 800])}
        for backend, path in sorted(entries)
    ]
