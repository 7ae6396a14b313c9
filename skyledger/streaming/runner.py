"""Helpers for running streams with the `availableNow` trigger and replaying tables as streams."""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import run_concurrently, workspace
from skyledger.sources.folders import Location
from skyledger.sources.tables import VersionedTable
from skyledger.sources.warehouse import Warehouse

REPLAY_BATCH_COUNT = 3
MAX_BYTES_PER_TRIGGER = 64 * 1024**3


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Process the data that has arrived since stream `name` last ran, then stop.

    `write_batch` receives each micro-batch with a load ID. An interrupted batch is retried with the
    same ID, and tables commit each load only once, which gives exactly-once semantics.
    """
    checkpoint = warehouse.root / "streams" / name

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads((checkpoint / "metadata").read_text())["id"]
        write_batch(batch_df, f"stream-{stream_id}-{batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=checkpoint.uri).awaitTermination()


def upsert_available_aggregates(
    aggregates: DataFrame,
    warehouse: Warehouse,
    table: VersionedTable,
    keys: Sequence[str],
) -> None:
    """Upsert the updated groups of a streaming aggregation into `table`, then stop."""
    writer = (
        aggregates.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: table.upsert(batch_df, keys))
        .trigger(availableNow=True)
    )
    checkpoint = warehouse.root / "streams" / table.name
    writer.start(checkpointLocation=checkpoint.uri).awaitTermination()


def replay(
    tables: Sequence[DataFrame],
    arrived_at: str,
    job: Callable[..., object],
    num_batches: int = REPLAY_BATCH_COUNT,
) -> None:
    """Replay historical data through a streaming job in its original arrival order.

    Rows land unchanged in one input directory per table, in batches of similar size. After each
    batch, `job` is restarted with one stream per table, rate-limited by `MAX_BYTES_PER_TRIGGER`.
    """
    spark = tables[0].sparkSession
    batch_column = _assign_time_bucket(tables[0], arrived_at, num_batches).alias(
        "delivery"
    )
    replay_dirs = [Location(spark, workspace(spark, "replay")) for _ in tables]
    write_tasks = [
        partial(
            df.select("*", batch_column).write.parquet,
            replay_dir.uri,
            partitionBy="delivery",
        )
        for df, replay_dir in zip(tables, replay_dirs)
    ]
    run_concurrently(spark, *write_tasks)

    for batch_index in range(num_batches):
        streams = []
        for df, replay_dir in zip(tables, replay_dirs):
            input_dir = replay_dir / "inbox"
            partition_dir = replay_dir / f"delivery={batch_index}"
            input_dir.make_folder()
            if partition_dir.exists():
                partition_dir.rename(input_dir / f"delivery-{batch_index}")
            reader = spark.readStream.schema(df.schema).option(
                "maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER
            )
            streams.append(reader.parquet(input_dir.uri, recursiveFileLookup=True))
        job(*streams)


def _assign_time_bucket(df: DataFrame, time_column: str, num_buckets: int) -> Column:
    """Return each row's time bucket index, using approximate quantiles of `df` as boundaries."""
    seconds_df = df.select(F.unix_seconds(time_column).alias("second"))
    boundaries = seconds_df.approxQuantile(
        "second", [i / num_buckets for i in range(1, num_buckets)], 0.01
    )
    return sum(
        (
            (F.unix_seconds(time_column) >= boundary).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
