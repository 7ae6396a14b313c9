"""Count tokens per document in flat, unindexed token files with a separator after each document.

Files are split into blocks that tasks read and scan independently. A document may span any number
of blocks, so a prefix scan over per-block summaries gives each block the start offset of its first
document and the number of preceding documents. Token data is never shuffled.
"""

import posixpath
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.tasks import Batches
from skyledger.session import SHUFFLE_PARTITIONS_CONF, materialize
from skyledger.sources.file_tasks import open_root

BLOCK_TOKENS = 4 * 1024**2

_DOCUMENT_ENDS_SCHEMA = "path string, block bigint, place bigint, start bigint, end bigint, terminated boolean"


def list_token_files(
    spark: SparkSession, input_dir: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list matching files, returning their `path` and `length` in bytes."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(input_dir, "binaryFile").select("path", "length")


def count_tokens(
    files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document: `path`, `ordinal` in its file, `start` offset and `n_tokens`.

    `files` has `path` and `length` in bytes, and `token_type` is a NumPy dtype. Separators aren't
    counted, so consecutive separators produce an empty document. Tokens after the last separator
    form a document with `terminated` set to false; a trailing partial token is ignored. Empty
    files and rows containing nulls are skipped, and duplicate paths are read once.
    """
    kind = np.dtype(token_type)
    if not np.iinfo(kind).min <= separator <= np.iinfo(kind).max:
        raise ValueError(f"A token of type {token_type} can't be {separator}")
    num_tokens = F.floor(F.max("length") / kind.itemsize).alias("tokens")
    file_sizes = (
        files.dropna(subset="path").groupBy("path").agg(num_tokens).filter("tokens > 0")
    )
    offsets = F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))
    # Rows are tiny but expensive to process, so Spark must not coalesce these partitions.
    partitions = int(files.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    blocks = file_sizes.withColumn("block", F.explode(offsets)).repartition(
        partitions, "path", "block"
    )
    ends = materialize(
        blocks.mapInArrow(
            partial(_scan_token_blocks, separator, kind, block_tokens),
            _DOCUMENT_ENDS_SCHEMA,
        )
    )

    preceding = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = ends.groupBy("path", "block").agg(
        F.coalesce(F.sum(F.count("*")).over(preceding), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max(F.max("end")).over(preceding) + 1, F.lit(0)).alias(
            "open_since"
        ),
    )
    start = F.coalesce("start", "open_since")
    return ends.join(prefix_stats, ["path", "block"]).select(
        "path",
        (F.col("documents_before") + F.col("place")).alias("ordinal"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        "terminated",
    )


def _scan_token_blocks(
    separator: int, kind: np.dtype, block_tokens: int, batches: Batches
) -> Batches:
    """Yield the documents that end in each block. The first in each block has a null `start`."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        offset = block["block"]
        size = min(block_tokens, block["tokens"] - block["block"])
        parent_dir, name = posixpath.split(block["path"])
        with open_root(parent_dir).open_input_file(name) as file:
            data = file.read_at(size * kind.itemsize, offset * kind.itemsize)
        tokens = np.frombuffer(data, kind, size)
        ends = offset + np.flatnonzero(tokens == separator)
        if offset + size == block["tokens"] and tokens[-1] != separator:
            ends = np.append(ends, block["tokens"])
        doc_indices = np.arange(len(ends))
        yield pa.record_batch(
            {
                "path": pa.repeat(block["path"], len(ends)),
                "block": np.full(len(ends), offset),
                "place": doc_indices,
                "start": pa.array(np.roll(ends, 1) + 1, mask=doc_indices == 0),
                "end": ends,
                "terminated": ends < block["tokens"],
            }
        )
