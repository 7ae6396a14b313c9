"""Helpers for passing size-bounded text batches and fitted models to Python workers."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.arrays import slice_by_size

Batches = Iterator[pa.RecordBatch]

# Keep batches small: intermediate arrays are tens of times larger than the input text.
MAX_BATCH_BYTES = 1024**2

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def portions(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES, row_bytes: int = 512
) -> Iterator[slice]:
    """Slice rows into chunks of at most `max_bytes`. An oversized text gets its own chunk.

    Each row adds `row_bytes` of overhead, so chunks of short texts are also bounded.
    """
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes, max_bytes
    )


def rebatch_by_bytes(batches: Batches, max_bytes: int = MAX_BATCH_BYTES) -> Batches:
    """Split batches so that each holds up to about `max_bytes` of `text`."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in portions(batch["text"], max_bytes)
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `func` to chunks of `text` as an Arrow UDF. It must return one value per text.

    Sending a batch to Python creates several off-heap copies, so the Arrow batch size is capped at
    a few chunks unless the session already sets a limit.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, 4 * MAX_BATCH_BYTES)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in portions(texts)])

    return F.arrow_udf(apply, result_type)(text)


def to_struct_array(**fields: Any) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its class, which executors may not have."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    def __init__(self, model: object) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
