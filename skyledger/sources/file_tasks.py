"""Executor-side functions that list, read and write lake files using PyArrow file systems."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

LISTING_SCHEMA = "location string, is_folder boolean, size_bytes bigint"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"location": pa.string(), "is_folder": pa.bool_(), "size_bytes": pa.int64()}
)

_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 256
_MAX_CONCURRENT_REQUESTS = 16


def write_files(root: str, batches: Batches) -> Batches:
    """Write each `document` to its `location` under `root`, yielding a `files` count per batch."""
    filesystem = open_root(root)

    def write(location: str, document: str) -> None:
        with filesystem.open_output_stream(location, compression=None) as stream:
            stream.write(document.encode())

    def write_and_rename(location: str, document: str) -> None:
        parent_dir = posixpath.dirname(location)
        temp_path = f"{parent_dir}/{uuid.uuid4().hex}.tmp"
        filesystem.create_dir(parent_dir)
        write(temp_path, document)
        filesystem.move(temp_path, location)

    # Object store writes are atomic; local and HDFS writes need a temporary file and a rename.
    write_atomic = (
        write_and_rename if filesystem.base_fs.type_name in ("local", "hdfs") else write
    )
    for batch in _split_batches(batches):
        results = _map_requests(
            filesystem, write_atomic, batch["location"], batch["document"]
        )
        yield pa.record_batch({"files": [len(results)]})


def read_files(root: str, batches: Batches) -> Batches:
    """Read the file at each `location` under `root` into a new binary `content` column."""
    filesystem = open_root(root)

    def read(location: str) -> bytes:
        with filesystem.open_input_file(location) as stream:
            return stream.read()

    for batch in _split_batches(batches):
        contents = _map_requests(filesystem, read, batch["location"])
        yield batch.append_column("content", pa.array(contents, pa.binary()))


def list_folders(
    root: str, levels: int | None, date_folders: frozenset[str], batches: Batches
) -> Batches:
    """Expand each directory `levels` deep, pruning date partitions to `date_folders` if given."""
    filesystem = open_root(root)

    def matches_date_filter(name: str) -> bool:
        is_date_partition = name.startswith(("year=", "month=", "day="))
        return name in date_folders or not (date_folders and is_date_partition)

    def walk(entry: dict, depth: int) -> Iterator[dict]:
        if not entry["is_folder"] or depth == levels:
            yield entry
            return
        for info in filesystem.get_file_info(
            fs.FileSelector(entry["location"], allow_not_found=True)
        ):
            if info.is_file or matches_date_filter(info.base_name):
                child = dict(
                    zip(
                        _LISTING_ARROW_SCHEMA.names,
                        (info.path, not info.is_file, info.size),
                    )
                )
                yield from walk(child, depth + 1)

    entries = (entry for batch in batches for entry in batch.to_pylist())
    descendants = (descendant for entry in entries for descendant in walk(entry, 0))
    for chunk in batched(descendants, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _LISTING_ARROW_SCHEMA)


def _split_batches(batches: Batches) -> Batches:
    return (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_FILES_PER_BATCH)
    )


def _map_requests(
    files: fs.SubTreeFileSystem, request_fn: Callable, *columns: pa.Array
) -> list:
    """Apply `request_fn` to each row. Remote requests are I/O-bound, so they run concurrently."""
    arguments = [column.to_pylist() for column in columns]
    if files.base_fs.type_name == "local":
        return list(map(request_fn, *arguments))
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(request_fn, *arguments))


def open_root(root: str) -> fs.SubTreeFileSystem:
    """Return a file system rooted at an absolute path or URI."""
    if root.startswith("file:"):
        return fs.SubTreeFileSystem(root.removeprefix("file:"), fs.LocalFileSystem())
    filesystem, base_path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(base_path, filesystem)
