"""Append-only and versioned Parquet tables.

Every write goes to a staging directory and is committed by a rename once Spark has finished.
Readers never see partial writes, interrupted jobs are safe to rerun, and files are never
overwritten or deleted. Each table supports only one writer at a time.

Partition values are handled as Spark-formatted strings, since Spark's date range is much wider
than Python's.
"""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import empty, union_all
from skyledger.schemas import Columns, to_ddl
from skyledger.session import materialize
from skyledger.sources import catalog
from skyledger.sources.folders import Location

LOAD_ID = "load_id"

_UNPARTITIONED = "_whole"
_VERSION_PROPERTY = "skyledger.version"


@dataclass(frozen=True)
class Table:
    """A table stored as a directory of Parquet files.

    `columns` includes the `partition_by` columns. Files are sorted by `sort_by` so that filters on
    those columns can prune row groups.
    """

    location: Location
    columns: Columns
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The table name, taken from its directory."""
        return self.location.name

    @property
    def full_name(self) -> str:
        """The qualified name used in SQL once the table is published."""
        return f"{self.location.parent.name}.{self.name}"

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct values of the first partition column in `df`, as strings."""
        values_df = df.select(self.partition_by[0]).distinct()
        return [
            value
            for (value,) in values_df.select(values_df[0].cast("string")).collect()
        ]

    def _register(self, columns: Columns, partition_by: Sequence[str]) -> bool:
        """Register the table in the catalog if needed, and return whether it was newly added."""
        is_new = not catalog.is_registered(self.full_name, self.location)
        if is_new:
            catalog.create_namespace(self.location.parent)
            catalog.register_table(self.full_name, self.location, columns, partition_by)
        return is_new

    def _partitions_in(self, directory: Location) -> list[Location]:
        if not self.partition_by:
            return [directory]
        prefix = f"{self.partition_by[0]}="
        return [directory / f"{prefix}{value}" for value in directory.names(prefix)]

    def _read(self, directory: Location, base_path: Location) -> DataFrame:
        """Read `directory`, discovering partition values relative to `base_path`."""
        spark = self.location.spark
        if not directory.exists():
            return empty(spark, self.columns)
        reader = spark.read.schema(to_ddl(self.columns)).option(
            "basePath", base_path.uri
        )
        return reader.parquet(directory.uri).selectExpr(*self.columns)

    def _write(
        self,
        df: DataFrame,
        target_dir: Location,
        subdirs: Iterable[str] = (),
        gather: bool = True,
    ) -> None:
        output_df = df.selectExpr(*self.columns)
        if self.partition_by and gather:
            # Rebalance to write few files per partition while still splitting skewed partitions.
            output_df = output_df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        staging_dir = self.location / f"_draft-{uuid.uuid4().hex}"
        output_df.write.partitionBy(*self.partition_by).parquet(staging_dir.uri)
        for name in subdirs:
            (staging_dir / name).make_folder()
        staging_dir.rename(target_dir)


class AppendOnlyTable(Table):
    """A table with one `load_id=<id>` directory per load, fully readable by any Parquet reader."""

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.location.exists()

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table doesn't exist."""
        return self._read(self.location, self.location)

    def append(self, df: DataFrame, load_id: str | None = None) -> str:
        """Append `df` unless `load_id` has already been written, and return the load ID."""
        load_id = load_id or new_load_id()
        if not self.has_load(load_id):
            self._write(df, self._load(load_id))
        return load_id

    def publish(self, load_ids: Sequence[str] | None = None) -> str:
        """Register the table if needed, add the given loads (default: all) and return its name."""
        self.location.make_folder()
        partition_by = (LOAD_ID, *self.partition_by)
        if (
            self._register(self.columns | {LOAD_ID: "string"}, partition_by)
            or load_ids is None
        ):
            self.location.spark.catalog.recoverPartitions(self.full_name)
        else:
            partition_dirs = [
                path
                for load_id in load_ids
                for path in self._partitions_in(self._load(load_id))
            ]
            catalog.add_partitions(self.full_name, partition_by, partition_dirs)
        return self.full_name

    def loads(self) -> list[str]:
        """Return all load IDs."""
        return self.location.names(f"{LOAD_ID}=")

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has been committed."""
        return self._load(load_id).exists()

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows appended by a single load."""
        return self._read(self._load(load_id), self.location)

    def dates_of_load(self, load_id: str) -> list[str]:
        """Return the partition dates written by a load. Assumes a date-partitioned table."""
        return self._load(load_id).names(f"{self.partition_by[0]}=")

    def _load(self, load_id: str) -> Location:
        return self.location / f"{LOAD_ID}={load_id}"


class VersionedTable(Table):
    """A catalog table with at most one partition column and one version directory per write.

    After a write, only the affected partitions are pointed at the new version, and reads go
    through the catalog. The cost of an update is therefore proportional to what it changes.
    """

    def exists(self) -> bool:
        """Return whether at least one version has been written."""
        return self._version(1).exists()

    def read(self) -> DataFrame:
        """Read all rows (empty if the table is missing). Materialize them for a stable snapshot."""
        spark = self.location.spark
        if (
            catalog.has_name_conflict(self.full_name, self.location)
            or not self.publish()
        ):
            # Read the files directly: a read must not replace another warehouse's catalog entry.
            partition_dirs, _ = self._newest_folders(self._versions_after(0))
            partition_dfs = [self._read(path, path.parent) for path in partition_dirs]
            return union_all([empty(spark, self.columns), *partition_dfs])
        return spark.table(self.full_name).selectExpr(*self.columns)

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the rows with the given partition values."""
        (column,) = self.partition_by
        literals = [F.lit(str(value)).cast(self.columns[column]) for value in values]
        return self.read().filter(F.col(column).isin(literals))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._write(df, self._version(self.publish() + 1), [_UNPARTITIONED])
        self.publish()

    def replace_partitions(
        self,
        df: DataFrame,
        load_id: str | None = None,
        emptied: Iterable[str] = (),
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions in `df`, plus those in `emptied` even if they have no new rows.

        Retrying the latest write with the same `load_id` is a no-op. Set `gather=False` to skip the
        shuffle if `df` is range-partitioned by the partition column, as that yields few files.
        """
        latest_version = self.publish()
        marker = f"_{load_id or new_load_id()}"
        if not (self._version(latest_version) / marker).exists():
            empty_partitions = [f"{self.partition_by[0]}={value}" for value in emptied]
            self._write(
                df,
                self._version(latest_version + 1),
                [marker, *empty_partitions],
                gather,
            )
            self.publish()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` on `keys`, which must determine each row's partition."""
        df = materialize(df.selectExpr(*self.columns))
        unchanged_df = self.read_partitions(self.partitions_of(df)).join(
            df, list(keys), "left_anti"
        )
        self.replace_partitions(unchanged_df.unionByName(df))

    def publish(self) -> int:
        """Apply unpublished versions to the catalog and return the latest version number.

        After a write, only one version is pending. Without a persistent metastore, all versions
        are applied again in each session.
        """
        if not self.exists():
            return 0
        spark, name = self.location.spark, self.full_name
        self._register(self.columns, self.partition_by)
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        published_version = int(properties.get(_VERSION_PROPERTY, 0))
        pending_versions = self._versions_after(published_version)
        if not pending_versions:
            return published_version
        partition_dirs, is_full_snapshot = self._newest_folders(pending_versions)
        if self.partition_by:
            catalog.move_partitions(
                spark,
                name,
                *self.partition_by,
                partition_dirs,
                drop_others=is_full_snapshot,
            )
        else:
            spark.sql(f"ALTER TABLE {name} SET LOCATION ?", [partition_dirs[0].uri])
        latest_version = published_version + len(pending_versions)
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = {latest_version})"
        )
        return latest_version

    def superseded_folders(self) -> list[str]:
        """Return the directories superseded by newer versions, for a retention policy to expire."""
        versions = self._versions_after(0)
        all_uris = {
            path.uri for version in versions for path in self._partitions_in(version)
        }
        return sorted(
            all_uris - {path.uri for path in self._newest_folders(versions)[0]}
        )

    def _version(self, version_number: int) -> Location:
        return self.location / f"version-{version_number:09d}"

    def _versions_after(self, version_number: int) -> list[Location]:
        return list(
            takewhile(Location.exists, map(self._version, count(version_number + 1)))
        )

    def _newest_folders(
        self, versions: Sequence[Location]
    ) -> tuple[list[Location], bool]:
        """Return the latest directory per partition, and whether they form a full snapshot."""
        latest_dirs: dict[str, Location] = {}
        for version in reversed(versions):
            latest_dirs = {
                path.name: path for path in self._partitions_in(version)
            } | latest_dirs
            if (version / _UNPARTITIONED).exists():
                return list(latest_dirs.values()), True
        return list(latest_dirs.values()), False


def new_load_id() -> str:
    """Generate a unique load ID."""
    return f"load-{uuid.uuid4().hex}"
