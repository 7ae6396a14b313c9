"""Build landing documents from API responses.

Response bodies make up most of the data volume, so responses are selected for landing without
them. A body is read again only if it will be landed.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.paths import storage_key
from skyledger.functions.strict_json import drop_top_level_keys
from skyledger.functions.times import format_iso_timestamp
from skyledger.ingest.registry import build_lookup_keys
from skyledger.ingest.validation import OK, with_validation_results
from skyledger.operators.latest import first_per_key
from skyledger.operators.skew import skew_join, repartition_if_small, anti_join
from skyledger.schemas import AUDIT_COLUMNS
from skyledger.session import materialize


def assess(responses: DataFrame, registry: DataFrame, store: bool = True) -> DataFrame:
    """Validate responses and left join the registry: one row per matching `city`, null if none.

    Valid responses for a registered city get a `storage_key`. If `store` is true, bodies are
    dropped and the result is materialized, so repeated reads don't parse them again.
    """
    validated = with_validation_results(responses)
    cities = build_lookup_keys(registry)
    joined = skew_join(
        validated, cities, ["lookup_key"], ["response_id"], "left", counted=responses
    )
    is_accepted = (F.col("verdict") == OK) & F.col("city").isNotNull()
    key = storage_key(F.col("endpoint"), F.col("city"), F.col("fetched_at"))
    assessed = joined.withColumn("storage_key", F.when(is_accepted, key))
    return materialize(assessed.drop("body")) if store else assessed


@cache
def stamped_document() -> Column:
    """Splice the two audit fields into `body`, preserving the original response text.

    A body is parsed and rebuilt only if it already has audit fields, which are replaced.
    """
    body = F.col("body")
    audit_fields = F.struct(
        F.col("city").alias("pipeline_city_query"),
        format_iso_timestamp("fetched_at").alias("ingested_at"),
    )
    has_audit_fields = body.rlike('"ingested_at"') | body.rlike('"pipeline_city_query"')
    payload = F.when(
        has_audit_fields, drop_top_level_keys(body, AUDIT_COLUMNS)
    ).otherwise(body)
    prefix = F.regexp_replace(F.to_json(audit_fields), r"\}\z", ",")
    return F.concat(prefix, F.substr(payload, F.instr(payload, "{") + 1))


def get_latest_per_storage_key(assessed: DataFrame) -> DataFrame:
    """Return the latest assessed response per storage key. Keys have one-second resolution."""
    return first_per_key(
        assessed.filter(F.col("storage_key").isNotNull()),
        ["storage_key"],
        [F.desc("fetched_at"), F.desc("response_id"), F.desc("city")],
    ).select("response_id", "endpoint", "city", "fetched_at")


def build_landing_documents(
    assessed: DataFrame,
    responses: DataFrame,
    registry: DataFrame,
    among: DataFrame | None = None,
) -> DataFrame:
    """Build a `document` with audit fields for the latest response per storage key.

    Candidates come from `among` if given, otherwise from all of `assessed`. Nearly all successful
    responses are landed, so the few exclusions are anti-joined by ID to avoid shuffling the bodies.
    """
    is_successful = F.col("http_status") < 400
    join_keys = ["response_id", "city"]
    latest = get_latest_per_storage_key(assessed if among is None else among)
    excluded = (
        assessed.filter(is_successful)
        .select(*join_keys)
        .dropna()
        .join(latest, join_keys, "left_anti")
    )
    successful = repartition_if_small(responses.filter(is_successful), "response_id")
    cities = build_lookup_keys(registry)
    bodies = skew_join(
        successful, cities, ["lookup_key"], ["response_id"], counted=responses
    )
    return anti_join(bodies, excluded).select(
        "endpoint", "city", "fetched_at", stamped_document().alias("document")
    )


def refusals(assessed: DataFrame) -> DataFrame:
    """Return the responses that failed validation or have no registered city, with their verdict."""
    verdict = F.when(F.col("verdict") == OK, "unregistered_city").otherwise(
        F.col("verdict")
    )
    rejected = assessed.filter((F.col("verdict") != OK) | F.col("city").isNull())
    return rejected.withColumn("verdict", verdict)
