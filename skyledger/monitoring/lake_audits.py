"""Lake file audits for conflicting duplicates, invalid paths and gaps in the bucket mirror."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import paths
from skyledger.ingest.discovery import (
    BUCKET,
    FILE_KEY_COLUMNS,
    LOCAL,
    filter_lake_documents,
    get_partitioned_documents,
)
from skyledger.operators.frames import evaluate_once


def find_conflicting_duplicates(files: DataFrame) -> DataFrame:
    """Find documents whose copies differ, causing a load to silently pick one of several `versions`.

    Only content hashes are shuffled, not the content itself.
    """
    sort_key = F.struct(paths.root_precedence(F.col("root")), "file_path")
    return (
        filter_lake_documents(files)
        .groupBy(*FILE_KEY_COLUMNS, F.sha2("content", 256))
        .agg(F.min(sort_key).alias("place"), F.count("*").alias("copies"))
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.min("place")["file_path"].alias("loaded_path"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
        )
        .filter(F.col("versions") > 1)
    )


def find_invalid_files(listing: DataFrame) -> DataFrame:
    """Find files that date-based loads always skip, with the first failed check as `problem`."""
    path = F.col("path")
    problem = (
        F.when(paths.extract_root(path).isNull(), "unknown_root")
        .when(paths.extract_endpoint(path).isNull(), "unknown_endpoint")
        .when(~path.endswith(paths.SUFFIX), "not_json")
        .when(paths.write_date_of(path).isNull(), "no_date")
    )
    normalised_listing = evaluate_once(
        listing, path=paths.normalise_separators("file_path")
    )
    invalid_files = evaluate_once(normalised_listing, problem=problem).dropna(
        subset="problem"
    )
    return invalid_files.select("backend", "file_path", "size_bytes", "problem")


def compare_local_and_bucket(listing: DataFrame) -> DataFrame:
    """Count local-only, bucket-only and mirrored documents per endpoint and date."""
    on_disk = F.col("on_disk")
    in_bucket = F.col("in_bucket")
    return (
        get_partitioned_documents(listing)
        .groupBy("write_date", *FILE_KEY_COLUMNS)
        .agg(
            F.bool_or(F.col("backend") == LOCAL).alias("on_disk"),
            F.bool_or(F.col("backend") == BUCKET).alias("in_bucket"),
        )
        .groupBy("endpoint", "write_date")
        .agg(
            F.count_if(on_disk & in_bucket).alias("mirrored"),
            F.count_if(on_disk & ~in_bucket).alias("local_only"),
            F.count_if(~on_disk & in_bucket).alias("bucket_only"),
        )
    )
