"""The JSON lake: one file per fetched document, named by its storage key.

Spark's file writers choose their own file names, and its readers skip empty files and hold the
entire file index in one JVM. The lake needs exact names, must detect empty files to quarantine
them, and has too many files for that index. Paths are therefore held as DataFrame rows, and each
task lists, reads or writes the paths in its partition.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import paths
from skyledger.functions.text import slug
from skyledger.ingest.discovery import (
    BUCKET,
    LOCAL,
    filter_lake_documents,
    deduplicate_documents,
    find_duplicate_paths,
)
from skyledger.operators.skew import repartition_if_small, anti_join
from skyledger.schemas import ENDPOINTS, to_ddl
from skyledger.session import materialize
from skyledger.sources import file_tasks
from skyledger.sources.folders import Location
from skyledger.sources.tables import AppendOnlyTable

# Directory levels traversed by each listing stage: down to cities, then days, then files.
# Entries are repartitioned between stages so that a city with many files is listed in parallel.
_LISTING_STAGES = (1, 3, None)

# Limit the files read per task so that retrying a failed task is cheap.
FILES_PER_TASK = 5_000

# Approximate files per micro-batch, converted to a byte limit using the stored size of a path.
FILES_PER_BATCH = 1_000_000
_STORED_PATH_BYTES = 16

_ARRIVAL_COLUMNS = {"file_path": "string", "location": "string"}

# File names are limited to 255 bytes, of which the timestamp and suffix use 22.
_MAX_NAME_BYTES = 233
_NAME_SEGMENT_SEPARATOR = "%-/-"


class Lake(ABC):
    """Abstract document source for the loaders."""

    @abstractmethod
    def discovered(self, day: date | None = None) -> DataFrame:
        """List the files to load, without content, optionally only those written on `day`."""

    @abstractmethod
    def with_content(self, files_df: DataFrame) -> DataFrame:
        """Add a binary `content` column to a subset of the discovered files."""

    @abstractmethod
    def documents(self, day: date | None = None, dry_run: bool = False) -> DataFrame:
        """Return discovered files with `content`. A dry run doesn't materialize the listing."""


@dataclass(frozen=True)
class CapturedLake(Lake):
    """A lake backed by a table with `file_path` and `content` for each file."""

    files: DataFrame

    def discovered(self, day: date | None = None) -> DataFrame:
        return deduplicate_documents(
            filter_lake_documents(
                self.files.select("file_path").filter(_write_date_predicate(day))
            )
        )

    def with_content(self, files_df: DataFrame) -> DataFrame:
        return self._contents().join(files_df, "file_path")

    def documents(self, day: date | None = None, dry_run: bool = False) -> DataFrame:
        """Return documents, deduplicated using only their paths to avoid shuffling content."""
        paths_df = filter_lake_documents(
            self.files.select("file_path").filter(_write_date_predicate(day))
        )
        return anti_join(
            filter_lake_documents(self._contents(day)), find_duplicate_paths(paths_df)
        )

    def _contents(self, day: date | None = None) -> DataFrame:
        files_df = self.files.filter(_write_date_predicate(day))
        return repartition_if_small(
            files_df.select("file_path", files_df["content"].cast("binary")),
            "file_path",
        )


class FolderLake(Lake):
    """A lake under a data root on a shared disk, HDFS, `s3a://` or `gs://`.

    `tasks` sets the listing parallelism and defaults to one task per core. Reads use the same
    number of tasks or one per `FILES_PER_TASK` files, whichever is greater.
    """

    def __init__(
        self, spark: SparkSession, root: str, tasks: int | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root).absolute().uri
        self.tasks = tasks or spark.sparkContext.defaultParallelism

    @property
    def backend(self) -> str:
        """The storage backend: `local` for a file system or `bucket` for an object store."""
        return LOCAL if self.root.startswith(("file:", "hdfs:", "viewfs:")) else BUCKET

    def land(self, documents_df: DataFrame) -> int:
        """Write each `document` to the storage key for its `endpoint`, `city` and `fetched_at`.

        Each write is atomic and idempotent: a retried task writes the same bytes to the same
        path. Returns the number of files written.
        """
        storage_key = paths.storage_key(
            F.col("endpoint"), _escape_slug(F.col("city")), F.col("fetched_at")
        )
        files_df = documents_df.select(storage_key.alias("location"), "document")
        counts_df = files_df.mapInArrow(
            partial(file_tasks.write_files, self.root), "files bigint"
        )
        return counts_df.agg(F.sum("files")).first()[0] or 0

    def listing(self, days: Iterable[date] = ()) -> DataFrame:
        """List `file_path`, `backend`, `size_bytes` and `location` for the files under all roots.

        If `days` is given, year, month and day partitions that match none of them are pruned.
        """
        endpoint_dirs = [
            f"{root}/{endpoint}" for root in paths.ROOTS for endpoint in ENDPOINTS
        ]
        entries_df = self.spark.range(
            len(endpoint_dirs), numPartitions=len(endpoint_dirs)
        ).select(
            F.get(F.lit(endpoint_dirs), F.col("id").cast("int")).alias("location"),
            F.lit(True).alias("is_folder"),
            F.lit(None).cast("bigint").alias("size_bytes"),
        )
        date_folders = frozenset(
            name for day in days for name in paths.format_date_partition(day).split("/")
        )
        for stage, levels in enumerate(_LISTING_STAGES):
            list_entries = partial(
                file_tasks.list_folders, self.root, levels, date_folders
            )
            dirs_df = (
                entries_df.repartition(self.tasks, "location") if stage else entries_df
            )
            entries_df = dirs_df.mapInArrow(list_entries, file_tasks.LISTING_SCHEMA)
        return entries_df.select(
            _unescape_path(F.col("location")).alias("file_path"),
            F.lit(self.backend).alias("backend"),
            "size_bytes",
            "location",
        )

    def discovered(self, day: date | None = None) -> DataFrame:
        """List files, deduplicating by name before any are read to avoid shuffling content."""
        files_df = self.listing([day] if day else []).filter(_write_date_predicate(day))
        return deduplicate_documents(filter_lake_documents(files_df))

    def with_content(self, files_df: DataFrame) -> DataFrame:
        return self._read(files_df, files_df.count())

    def documents(self, day: date | None = None, dry_run: bool = False) -> DataFrame:
        files_df = self.discovered(day)
        return self.with_content(files_df if dry_run else materialize(files_df))

    def arrivals(self, manifest_dir: Location) -> DataFrame:
        """Stream `file_path` and `content` once for each file under the main root.

        New paths are appended to the manifest table at `manifest_dir`, which is read as a stream.
        The stream therefore sees every file that a batch load sees, regardless of name or size.
        """
        manifest = AppendOnlyTable(manifest_dir, _ARRIVAL_COLUMNS)
        files_df = filter_lake_documents(self.listing()).filter(
            F.col("root") == paths.MAIN_ROOT
        )
        new_files_df = materialize(
            files_df.select(*_ARRIVAL_COLUMNS).join(
                manifest.read(), "location", "left_anti"
            )
        )
        if file_count := new_files_df.count():
            manifest.append(self._dealt(new_files_df, file_count))
        manifest_dir.make_folder()
        reader = self.spark.readStream.schema(to_ddl(_ARRIVAL_COLUMNS)).options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=FILES_PER_BATCH * _STORED_PATH_BYTES,
        )
        return self._read(
            reader.parquet(manifest_dir.uri), min(file_count, FILES_PER_BATCH)
        )

    def _read(self, files_df: DataFrame, file_count: int) -> DataFrame:
        read_files = partial(file_tasks.read_files, self.root)
        return self._dealt(files_df, file_count).mapInArrow(
            read_files, f"{files_df.schema.toDDL()}, content binary"
        )

    def _dealt(self, files_df: DataFrame, file_count: int) -> DataFrame:
        """Repartition based on file count. Rows are small, but each triggers a slow I/O request."""
        return files_df.repartition(
            max(self.tasks, math.ceil(file_count / FILES_PER_TASK)), "location"
        )


def _write_date_predicate(day: date | None) -> Column:
    return (
        F.col("file_path").contains(paths.format_date_partition(day))
        if day
        else F.lit(True)
    )


def _escape_slug(city: Column) -> Column:
    """Return a city slug that is safe for any file system and prevents path traversal.

    Slugs that exceed the file name length limit are split into nested directories.
    """
    escaped_slug = F.replace(
        F.replace(slug(city), F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2f")
    )
    segmented_slug = F.regexp_replace(
        escaped_slug, "(?s).{50}", f"$0{_NAME_SEGMENT_SEPARATOR}"
    )
    return F.when(
        F.octet_length(escaped_slug) > _MAX_NAME_BYTES, segmented_slug
    ).otherwise(escaped_slug)


def _unescape_path(location: Column) -> Column:
    for escape, replacement in {
        _NAME_SEGMENT_SEPARATOR: "",
        "%2f": "/",
        "%25": "%",
    }.items():
        location = F.replace(location, F.lit(escape), F.lit(replacement))
    return location
