"""The warehouse: all stored tables under one root path, and their names in the Spark catalog."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.functions.times import ISO_FORMAT, as_utc, epoch_to_date
from skyledger.operators.calendar import date_predicate
from skyledger.session import configure_session, workspace
from skyledger.sources.dataset import table_path
from skyledger.sources.folders import Location
from skyledger.sources.tables import AppendOnlyTable, VersionedTable, new_load_id

RAW_DATE = "dt_date"

_PENDING, _MODELLED = "_pending", "_modelled"


@dataclass
class Namespaces:
    """The catalog namespace of each layer. Names are trimmed but otherwise used as given."""

    raw: str = "raw_weather"
    staging: str = "stg_weather"
    mart: str = "mart_weather"

    def __post_init__(self) -> None:
        self.raw, self.staging, self.mart = map(
            str.strip, (self.raw, self.staging, self.mart)
        )
        for name in (self.raw, self.staging, self.mart):
            if not (name.isascii() and name.isidentifier()):
                raise ValueError(f"{name!r} can't be the name of a namespace")

    @property
    def legacy_mart(self) -> str:
        """The mart namespace used by older builds, which prefixed it with the staging namespace."""
        return f"{self.staging}_{self.mart}"


def with_raw_date(df: DataFrame) -> DataFrame:
    """Add the date partition column used by the raw tables."""
    return df.withColumn(RAW_DATE, epoch_to_date("dt"))


@dataclass(frozen=True)
class RawTable(AppendOnlyTable):
    """A raw table partitioned by the date of `dt_utc`.

    `history` points to Parquet data that predates the first load. It is read in place, so a large
    existing table can be adopted without copying it.
    """

    history: Location | None = None

    @property
    def raw_columns(self) -> schemas.Columns:
        """The table's columns, excluding the partition column."""
        return {name: dtype for name, dtype in self.columns.items() if name != RAW_DATE}

    def exists(self) -> bool:
        return self.history is not None or super().exists()

    def read(self) -> DataFrame:
        if self.history is None:
            return super().read()
        reader = self.location.spark.read.schema(schemas.to_ddl(self.raw_columns))
        return with_raw_date(reader.parquet(self.history.uri)).unionByName(
            super().read()
        )

    def read_days(self, days: Iterable[date | str]) -> DataFrame:
        """Read the rows for the given days, pruning all other days from the scan."""
        return self.read().filter(date_predicate(days, RAW_DATE, "dt"))

    def append(self, df: DataFrame, load_id: str | None = None) -> str:
        load_id = load_id or new_load_id()
        if not self.has_load(load_id):
            (self.location / _PENDING / load_id).make_folder()
        return super().append(with_raw_date(df), load_id)

    def pending_loads(self) -> list[str]:
        """Return the IDs of loads not yet processed by the models, without listing all loads."""
        return list(filter(self.has_load, (self.location / _PENDING).names()))

    def was_modelled(self) -> bool:
        """Return whether `tick_off` has ever been called."""
        return (self.location / _MODELLED).exists()

    def tick_off(self, load_ids: Iterable[str]) -> None:
        """Mark the given pending loads as processed by the models."""
        (self.location / _MODELLED).make_folder()
        for load_id in load_ids:
            (self.location / _PENDING / load_id).rename(
                self.location / _MODELLED / load_id
            )


class Warehouse:
    """The tables under `root`, each stored in a `namespace/name` directory.

    If `history` points to a dataset directory, the raw tables start with that dataset's rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespaces: Namespaces | None = None,
        history: str | None = None,
    ) -> None:
        self.spark = configure_session(spark)
        self.root = Location(spark, root).absolute()
        self.namespaces = namespaces or Namespaces()
        self._history = Location(spark, history).absolute().uri if history else None

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, history: str | None = None
    ) -> Self:
        """Create a scratch warehouse with unique namespaces in the shared workspace."""
        suffix = uuid.uuid4().hex[:12]
        namespaces = Namespaces(
            *(f"{layer}_{suffix}" for layer in ("raw", "stg", "mart"))
        )
        return cls(spark, workspace(spark, label), namespaces, history)

    def raw_location(self, name: str) -> Location:
        """Return the location of a table in the raw layer."""
        return self.root / self.namespaces.raw / name

    def raw(self, endpoint: str) -> RawTable:
        """Return an endpoint's raw table, sorted by city within each date partition."""
        name = f"{endpoint}_weather"
        return RawTable(
            self.raw_location(name),
            schemas.RAW_COLUMNS[endpoint] | {RAW_DATE: "date"},
            partition_by=(RAW_DATE,),
            sort_by=("city_name",),
            history=self._history
            and Location(self.spark, table_path(self._history, name)),
        )

    def append_raw(
        self, endpoint: str, df: DataFrame, load_id: str | None = None
    ) -> str:
        """Append to a raw table, make the rows visible in SQL, and return the load ID."""
        table = self.raw(endpoint)
        load_id = table.append(df, load_id)
        table.publish([load_id])
        return load_id

    @property
    def quarantine(self) -> AppendOnlyTable:
        """The table of lake files quarantined during loading, including their original bytes."""
        metadata_columns = dict.fromkeys(("file_path", "endpoint", "reason"), "string")
        columns = metadata_columns | {"content": "binary"}
        return AppendOnlyTable(self.raw_location("quarantined_files"), columns)

    @property
    def refusals(self) -> AppendOnlyTable:
        """The table of API responses that pipeline runs rejected instead of landing."""
        metadata_columns = {
            name: dtype
            for name, dtype in schemas.API_RESPONSES.items()
            if name != "body"
        }
        columns = metadata_columns | dict.fromkeys(
            ("city", "verdict", "absent_keys"), "string"
        )
        return AppendOnlyTable(self.raw_location("refused_responses"), columns)

    def mart_table(self, name: str, schema: str, *partition_by: str) -> VersionedTable:
        """Return a versioned table in the mart layer."""
        location = self.root / self.namespaces.mart / name
        return VersionedTable(location, schemas.parse_columns(schema), partition_by)

    def write_report(
        self, name: str, as_of: datetime, records: DataFrame, keep_nulls: bool = True
    ) -> str:
        """Write records as JSON Lines to a new directory and return its URI."""
        report_id = f"{as_utc(as_of):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        output_uri = (self.root / "reports" / name / report_id).uri
        records.write.json(
            output_uri, ignoreNullFields=not keep_nulls, timestampFormat=ISO_FORMAT
        )
        return output_uri
