"""Path-based file discovery: which lake files to load and which cities have data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import paths
from skyledger.operators.frames import evaluate_once
from skyledger.operators.latest import first_per_key

LOCAL = "local"
BUCKET = "bucket"

# Deduplication key: files that match on these columns are copies of the same document.
FILE_KEY_COLUMNS = ("endpoint", "file_name")


def filter_lake_documents(files: DataFrame) -> DataFrame:
    """Filter to lake documents and add `endpoint`, `root`, `file_name` and `write_date`."""
    path = F.col("file_path")
    with_metadata = files.withColumns(
        {
            "endpoint": paths.extract_endpoint(path),
            "root": paths.extract_root(path),
            "file_name": paths.extract_file_name(path),
            "write_date": paths.write_date_of(path),
        }
    )
    return with_metadata.filter(
        path.endswith(paths.SUFFIX) & F.col("endpoint").isNotNull()
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate `filter_lake_documents` output on endpoint and file name, by root precedence."""
    return first_per_key(documents, FILE_KEY_COLUMNS, _precedence())


def find_duplicate_paths(documents: DataFrame) -> DataFrame:
    """Return the `file_path` of each document that `deduplicate_documents` drops."""
    row_number = F.row_number().over(
        Window.partitionBy(*FILE_KEY_COLUMNS).orderBy(*_precedence())
    )
    return (
        documents.withColumn("place", row_number)
        .filter(F.col("place") > 1)
        .select("file_path")
    )


def _precedence() -> list[Column]:
    return [paths.root_precedence(F.col("root")), F.col("file_path")]


def build_discovery_report(files: DataFrame) -> DataFrame:
    """Return the deduplicated paths to load, each with its total number of `copies`."""
    sort_key = F.struct(
        paths.root_precedence(F.col("root")), "file_path", "root", "write_date"
    )
    return (
        filter_lake_documents(files)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(F.min(sort_key).alias("kept"), F.count("*").alias("copies"))
        .select(
            "kept.file_path",
            "endpoint",
            "kept.root",
            "file_name",
            "kept.write_date",
            "copies",
        )
    )


def get_listed_documents(listing: DataFrame) -> DataFrame:
    """Return the lake documents in a file listing. Legacy roots apply only to the local backend."""
    normalised = evaluate_once(listing, path=paths.normalise_separators("file_path"))
    documents = filter_lake_documents(
        normalised.drop("file_path").withColumnRenamed("path", "file_path")
    )
    return documents.filter(
        (F.col("root") == paths.MAIN_ROOT) | (F.col("backend") == LOCAL)
    )


def get_partitioned_documents(listing: DataFrame) -> DataFrame:
    """Return the listed documents whose partition path has both a `city_slug` and a `write_date`."""
    path = F.col("file_path")
    documents = evaluate_once(
        get_listed_documents(listing).drop("write_date"),
        city_slug=paths.extract_city_slug(path),
        write_date=paths.folder_date_of(path),
    )
    return documents.filter(
        (F.col("city_slug") != "") & F.col("write_date").isNotNull()
    )


def inventory(listing: DataFrame) -> DataFrame:
    """Aggregate file count and total bytes by backend, endpoint, date and city."""
    return (
        get_partitioned_documents(listing)
        .groupBy("backend", "endpoint", "write_date", "city_slug")
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    )
