"""Read and write ``dataset/split/label/file`` directory trees as DataFrames with the ``image_files`` schema."""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sporeprint.operators.partitioning import get_parallelism
from sporeprint.sources.locations import Location, PathLike, resolve_location
from sporeprint.sources.tables import Table, resolve_current_version
from sporeprint.workspace import resolve_output_dir

_LISTING = pa.schema(
    {"file_path": pa.string(), "modified_at": pa.timestamp("us"), "size": pa.int64()}
)
_LISTING_DDL = "file_path string, modified_at timestamp_ntz, size bigint"
_CLASS_DEPTH = 3
_ROWS_PER_BATCH = 10_000
_BYTES_PER_TASK = 128 << 20


def read_image_tree(spark: SparkSession, root: PathLike) -> DataFrame:
    """Read a directory tree as ``file_path`` (relative to ``root``), ``modified_at`` and ``content``.

    Each folder produces a row whose path ends in ``/``, so empty classes are preserved. Tasks list the class folders
    once and write the listing to shared storage. A file is opened only if its ``content`` is used, and files are
    repartitioned by path so that a large class does not cause skew. Spark's ``binaryFile`` source is unsuitable: it
    holds the whole listing in one process, and skips empty files and names that start with an underscore.
    """
    root_dir = resolve_current_version(resolve_location(spark, root))
    if not root_dir.exists():
        raise FileNotFoundError(f"No image folder at {root_dir.uri}")

    def list_class_folders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _expand_descendants(root_dir, batches, range(1, _CLASS_DEPTH))

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _expand_descendants(root_dir, batches, range(_CLASS_DEPTH, sys.maxsize))

    def read_contents(paths: pa.Array) -> pa.Array:
        files = (
            None if path.endswith("/") else root_dir / path
            for path in paths.to_pylist()
        )
        return pa.array([file and file.read_bytes() for file in files], pa.binary())

    datasets_df = spark.createDataFrame(
        pa.Table.from_batches(_list_children(root_dir, [""]), _LISTING), _LISTING_DDL
    )
    classes_df = datasets_df.mapInArrow(list_class_folders, _LISTING_DDL).repartition(
        get_parallelism(spark), "file_path"
    )
    listing_table = Table(spark, resolve_output_dir(spark, None, "listing"))
    listing_df = listing_table.replace(classes_df.mapInArrow(list_files, _LISTING_DDL))
    num_partitions = max(
        get_parallelism(spark),
        math.ceil((listing_df.agg(F.sum("size")).first()[0] or 0) / _BYTES_PER_TASK),
    )
    content = arrow_udf(read_contents, "binary")("file_path")
    return listing_df.repartition(num_partitions, "file_path").select(
        "file_path", "modified_at", content.alias("content")
    )


def write_image_tree(files_df: DataFrame, root: Location) -> None:
    """Write each row's ``content`` to its ``file_path`` under ``root``. A path ending in ``/`` creates a folder."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["content"].to_pylist()
            ):
                if path.endswith("/"):
                    (root / path[:-1]).make_folder()
                else:
                    (root / path).write_bytes(content or b"")
        yield from ()

    root.make_folder()
    files_df.select("file_path", "content").mapInArrow(
        write_partition, "file_path string"
    ).collect()


def _expand_descendants(
    root_dir: Location, batches: Iterator[pa.RecordBatch], depths: range
) -> Iterator[pa.RecordBatch]:
    """Yield the input entries and recursively list the folders whose depth is in ``depths``."""
    for batch in batches:
        yield batch
        paths = batch["file_path"].to_pylist()
        if folders := [
            path for path in paths if path.endswith("/") and path.count("/") in depths
        ]:
            yield from _expand_descendants(
                root_dir, _list_children(root_dir, folders), depths
            )


def _list_children(root_dir: Location, folders: list[str]) -> Iterator[pa.RecordBatch]:
    rows = []
    for folder in folders:
        for info in _iter_folder_entries(
            root_dir.filesystem, f"{root_dir.path}/{folder}".rstrip("/")
        ):
            if info.type in (FileType.File, FileType.Directory):
                path = folder + info.base_name + ("" if info.is_file else "/")
                rows.append(
                    {
                        "file_path": path,
                        "modified_at": (info.mtime_ns or 0) // 1000,
                        "size": info.size,
                    }
                )
            if len(rows) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _LISTING)
                rows = []
    yield pa.RecordBatch.from_pylist(rows, _LISTING)


def _iter_folder_entries(filesystem: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield the entries of a folder.

    Local and mounted folders are scanned lazily, so task memory stays bounded for a class of any size. Other
    filesystems can only return the full listing at once.
    """
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(FileSelector(folder))
