"""Compare neighbour search and regional analytics with all-pairs results on a small, dense dataset."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from skyledger.analytics import regions
from skyledger.operators.components import connected_components, with_components
from skyledger.operators.neighbours import EARTH_RADIUS_KM, find_neighbourhoods
from skyledger.sources.dataset import read_table
from tests.samples import at, reading, write_dataset
from tests.support import assert_matches_statement, collect_sorted_tuples


def generate_dense_city_coordinates():
    rng = random.Random(4)

    def make_cluster(lat, lon, max_offset_deg, city_count):
        offsets = [
            [rng.uniform(-max_offset_deg, max_offset_deg) for _ in range(2)]
            for _ in range(city_count)
        ]
        return [
            (min(lat + dlat, 90.0), (lon + dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]

    chain = [(-30.0, step * 0.45) for step in range(40)]
    clustered = (
        make_cluster(48, 11, 0.5, 120)
        + make_cluster(0, 180, 0.4, 20)
        + make_cluster(89.8, 0, 0.3, 10)
    )
    colocated = [(5.0, 5.0)] * 60
    return {
        f"city {index}": point
        for index, point in enumerate(clustered + chain + colocated)
    }


CITY_COORDINATES = generate_dense_city_coordinates()


def haversine_km(point1, point2):
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))
    )


def make_coordinates_df(spark, coordinates):
    rows = [(name, *point) for name, point in coordinates.items()]
    return spark.createDataFrame(rows, "city_name string, lat double, lon double")


@pytest.fixture(scope="module")
def near(spark):
    return find_neighbourhoods(
        make_coordinates_df(spark, CITY_COORDINATES), 50, few_cities=2
    )


def test_linked_groups_contain_each_neighbour_exactly_once(near):
    members = near.cities.selectExpr("city_name AS other", "explode(groups) AS group")
    pairs = collect_sorted_tuples(
        near.links.join(members, "group"), "city_name", "other"
    )
    expected = [
        pair
        for pair in product(CITY_COORDINATES, CITY_COORDINATES)
        if haversine_km(*map(CITY_COORDINATES.get, pair)) <= 50
    ]
    assert pairs == sorted(expected) and near.is_dense


def test_dense_cluster_has_bounded_link_count_and_one_distinct_neighbourhood(spark):
    rng = random.Random(5)
    cluster = {
        str(index): (40 + rng.random() / 10, rng.random() / 10) for index in range(3000)
    }
    neighbourhoods = find_neighbourhoods(make_coordinates_df(spark, cluster), 50)
    assert neighbourhoods.links.count() <= 8 * len(cluster)
    assert neighbourhoods.circles().select("circle").distinct().count() == 1


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (regions.compare_with_neighbours, "neighbour_temperature_check"),
        (regions.hot_regions, "heat_regions"),
        (regions.fill_from_neighbours, "missing_temperature_fill"),
    ],
)
def test_results_on_dense_data_match_all_pairs_reference(
    spark, near, tmp_path, job, name
):
    rng = random.Random(6)
    rows = []
    for city, (lat, lon) in CITY_COORDINATES.items():
        random_temp = rng.choice([None, 20.0, 35.0, rng.randint(0, 4000) / 100])
        rows.append(reading(city, at(0), lat=lat, lon=lon, temp=36.0))
        rows.append(reading(city, at(-24), lat=lat, lon=lon, temp=random_temp))
    data_dir = write_dataset(tmp_path, current_weather=rows)
    observations = read_table(spark, data_dir, "current_weather")
    assert_matches_statement(job(observations, near), name, data_dir)


def test_components_connect_long_chains_across_tiles(spark):
    node_ids = random.Random(7).sample(range(500), 500)
    chains = [node_ids[:300], node_ids[300:499], node_ids[499:]]
    edge_rows = [("graph", *pair) for chain in chains for pair in zip(chain, chain[1:])]
    nodes = spark.createDataFrame(
        [("graph", node) for node in node_ids], "graph string, node bigint"
    )
    edges = spark.createDataFrame(edge_rows, "graph string, a bigint, b bigint")
    result = with_components(
        nodes, edges, "graph", "node", lambda node: F.floor(node / 100)
    )
    expected = sorted((node, min(chain)) for chain in chains for node in chain)
    assert collect_sorted_tuples(result, "node", "component") == expected


def test_components_match_union_find_on_random_graph_with_hub(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(350)]
    edges += [(299, node) for node in range(400, 700)]
    components = {node: {node} for a, b in edges for node in (a, b) if a != b}
    for a, b in edges:
        if a != b:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    result = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert collect_sorted_tuples(result) == sorted(
        (node, min(members)) for node, members in components.items()
    )
