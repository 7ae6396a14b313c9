"""Profile the fields and JSON types in API responses to detect schema drift.

Each body is first reduced to its shape by masking strings and numbers. Identical shapes and array
elements are grouped and expanded only once, which leaves little work at the nested levels.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.strict_json import TOO_DEEP, is_object
from skyledger.operators.skew import repartition_if_small
from skyledger.session import materialize, workspace

# After masking, a value's first character identifies its JSON type.
_JSON_TYPES_BY_PREFIX = {
    "{": "object",
    "[": "array",
    "": "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
}

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'"(?:({_STRING_CONTENT_PATTERN})"(?=\s*+:)|{_STRING_CONTENT_PATTERN}")'
)
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}")*+)[-+.\deE]++'

_SHAPE_COLUMNS = ("endpoint", "shape", "responses", "first_seen", "last_seen")


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per endpoint, field path and JSON type.

    Each iteration expands one nesting level until none remain. A body nested too deeply for the
    JSON parser to copy is counted under an empty path with the type `too_deep`.
    """
    successful = repartition_if_small(
        responses.filter(F.col("http_status") == 200), "response_id"
    )
    shapes = successful.groupBy(
        "endpoint", _extract_shape(F.col("body")).alias("value")
    ).agg(
        F.count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    parents = shapes.withColumns(
        {"shape": F.sha2("value", 256), "path": F.lit(""), "n": F.lit(1)}
    )
    levels_dir = workspace(responses.sparkSession, "levels")
    for depth in count():
        children = materialize(_explode_members(parents), f"{levels_dir}/depth={depth}")
        parents = children.filter(F.col("json_type").isin("object", "array"))
        if parents.isEmpty():
            break

    field_keys = ["field_path", "json_type"]
    return (
        responses.sparkSession.read.schema(children.schema)
        .parquet(levels_dir)
        .withColumn("field_path", F.substr("path", F.lit(2)))
        .groupBy(*_SHAPE_COLUMNS, *field_keys)
        .agg(F.sum("n").alias("n"))
        .groupBy("endpoint", *field_keys)
        .agg(
            F.sum(F.col("n") * F.col("responses")).alias("value_count"),
            F.sum("responses").alias("response_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _extract_shape(body: Column) -> Column:
    """Mask a JSON object's string values as `""` and numbers as 0. Other input gives `{}`."""
    strings_masked = F.regexp_replace(body, _KEY_OR_STRING_PATTERN, '"$1"')
    masked = F.regexp_replace(strings_masked, _NEXT_NUMBER_PATTERN, r"$1\0")
    return F.when(is_object(body), masked).otherwise("{}")


def _explode_members(parents: DataFrame) -> DataFrame:
    """Explode objects and arrays by one level and count each distinct child per shape and path."""

    def build_child(segment: Column, value: Column) -> Column:
        type_map = F.create_map(
            *[F.lit(text) for entry in _JSON_TYPES_BY_PREFIX.items() for text in entry]
        )
        json_type = F.coalesce(type_map[F.left(value, F.lit(1))], F.lit("null"))
        return F.struct(
            segment.alias("step"), value.alias("value"), json_type.alias("json_type")
        )

    def build_object_fields(entries: Column) -> Column:
        return F.transform(
            entries, lambda x: build_child(F.concat(F.lit("."), x.key), x.value)
        )

    array_elements = F.transform(
        F.from_json("value", "array<string>"), lambda v: build_child(F.lit("[]"), v)
    )
    object_fields = build_object_fields(
        F.map_entries(F.from_json("value", "map<string, string>"))
    )
    too_deep_marker = F.array(
        build_child(F.lit(""), F.lit("")).withField("json_type", F.lit(TOO_DEEP))
    )
    children = F.when(F.col("value").startswith("["), array_elements).otherwise(
        object_fields
    )
    return (
        parents.select(
            *_SHAPE_COLUMNS,
            "path",
            "n",
            F.inline(F.coalesce(children, too_deep_marker)),
        )
        .withColumn("path", F.concat("path", "step"))
        .groupBy(*_SHAPE_COLUMNS, "path", "value", "json_type")
        .agg(F.sum("n").alias("n"))
    )
