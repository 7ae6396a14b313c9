"""Spark catalog helpers. All tables are external, so the catalog never owns their data files.

A table is named after its directory, and its namespace after the parent directory.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.schemas import Columns, to_ddl
from skyledger.sources.folders import Location

_TABLE_COMMENT_PREFIX = "Skyledger table at "


def create_namespace(folder: Location) -> None:
    """Create a namespace named after `folder` if it doesn't exist."""
    folder.make_folder()
    folder.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {folder.name} LOCATION ?", [folder.uri]
    )


def is_registered(name: str, location: Location) -> bool:
    """Return whether `name` is registered to the table at `location`."""
    catalog = location.spark.catalog
    return (
        catalog.tableExists(name)
        and catalog.getTable(name).description == _TABLE_COMMENT_PREFIX + location.uri
    )


def has_name_conflict(name: str, location: Location) -> bool:
    """Return whether `name` is registered to something other than the table at `location`."""
    catalog = location.spark.catalog
    return (
        catalog.tableExists(name)
        and catalog.getTable(name).description != _TABLE_COMMENT_PREFIX + location.uri
    )


def register_table(
    name: str, location: Location, columns: Columns, partition_by: Sequence[str] = ()
) -> None:
    """Register the Parquet data at `location` as the external table `name`.

    Replaces an existing Skyledger entry, even one from another warehouse. Raises `ValueError` if
    the name belongs to a table that this library did not register.
    """
    spark = location.spark
    if spark.catalog.tableExists(name):
        if not (spark.catalog.getTable(name).description or "").startswith(
            _TABLE_COMMENT_PREFIX
        ):
            raise ValueError(
                f"{name} was not registered by this library, so it is left alone"
            )
        spark.sql(f"DROP TABLE {name}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet {partition_clause} "
        "COMMENT :comment LOCATION :folder",
        {"comment": _TABLE_COMMENT_PREFIX + location.uri, "folder": location.uri},
    )


def add_partitions(
    name: str, partition_columns: Sequence[str], folders: Sequence[Location]
) -> None:
    """Register partitions whose paths end in one `column=value` segment per partition column."""
    clauses = [
        f"{_partition_spec(*folder.uri.split('/')[-len(partition_columns) :])} LOCATION :folder{index}"
        for index, folder in enumerate(folders)
    ]
    sql_args = {f"folder{index}": folder.uri for index, folder in enumerate(folders)}
    if folders:
        folders[0].spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}", sql_args
        )


def move_partitions(
    spark: SparkSession,
    name: str,
    column: str,
    folders: Sequence[Location],
    drop_others: bool,
) -> None:
    """Point partitions at new `column=value` directories, keeping them available throughout."""
    existing = {
        partition for (partition,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    add_partitions(
        name, [column], [folder for folder in folders if folder.name not in existing]
    )
    for folder in folders:
        if folder.name in existing:
            spark.sql(
                f"ALTER TABLE {name} {_partition_spec(folder.name)} SET LOCATION ?",
                [folder.uri],
            )
    if drop_others and (stale := existing - {folder.name for folder in folders}):
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(map(_partition_spec, stale))}")


def _partition_spec(*folder_names: str) -> str:
    assignments = [
        f"{column} = {value!r}"
        for column, value in (n.split("=") for n in folder_names)
    ]
    return f"PARTITION ({', '.join(assignments)})"
