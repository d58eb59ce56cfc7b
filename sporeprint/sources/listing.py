"""A versioned manifest of an output's committed Parquet folders, updated with optimistic concurrency control."""

from __future__ import annotations

import json
import os
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import count

from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sporeprint.sources.locations import Location, get_hadoop_path

MANIFEST_DIR = "_listings"
LOAD_ID_COLUMN = "load_id"
# Image bytes rarely repeat, so dictionary encoding would only slow down writes.
WRITE_OPTIONS = {
    "parquet.enable.dictionary#content": "false",
    "parquet.enable.dictionary#body": "false",
}


class Manifest:
    """A log of immutable snapshots (``_listings/1.json``, ``2.json``, ...) in which the latest version is current.

    Each snapshot holds the table's ``schema`` and its ``folders``, which are records whose ``name`` starts with
    ``load_id=``. A writer commits the next version with an atomic put-if-absent, so a failed write is never visible.
    """

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark, self.location = spark, location

    def exists(self) -> bool:
        return not self.location.is_file() and self._file(1).exists()

    def current(self) -> dict:
        return self.content(self.last_number())

    def update(self, update_fn: Callable[[dict], dict | None]) -> dict:
        """Commit ``update_fn(snapshot)`` unless it is None. On a write conflict, retry against the latest snapshot."""
        while True:
            version = self.last_number()
            snapshot = self.content(version)
            new_snapshot = update_fn(snapshot)
            if new_snapshot is None or self._claim(version + 1, new_snapshot):
                return new_snapshot or snapshot

    def read(self, snapshot: dict, folders: Iterable[dict] | None = None) -> DataFrame:
        """Read ``folders`` (by default all in the snapshot), adding the ``load_id`` of the write that added each row."""
        paths = [
            (self.location / folder["name"]).pattern
            for folder in folders or snapshot["folders"]
        ]
        reader = self.spark.read.schema(
            StructType.fromJson(snapshot["schema"]).add(LOAD_ID_COLUMN, "string")
        )
        return reader.option("basePath", self.location.uri).parquet(*paths)

    def content(self, version: int) -> dict:
        return (
            json.loads(self._file(version).read_text()) if version else {"folders": []}
        )

    def last_number(self) -> int:
        """Find the latest version by binary search, since a streaming query writes a file for every micro-batch."""
        upper_bound = next(
            1 << exponent
            for exponent in count()
            if not self._file(1 << exponent).exists()
        )
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda version: not self._file(version).exists(),
        )

    def _file(self, version: int) -> Location:
        return self.location / f"{MANIFEST_DIR}/{version}.json"

    def _claim(self, version: int, snapshot: dict) -> bool:
        """Try to commit ``snapshot`` as ``version``, returning False if another writer committed that version first.

        A temporary file is published atomically, by a hard link on a local filesystem and by Hadoop's rename otherwise.
        """
        version_file = self._file(version)
        is_local = isinstance(self.location.filesystem, LocalFileSystem)
        temp_file = version_file.parent / f".{uuid.uuid4().hex}.json"
        temp_file.write_json(snapshot)
        try:
            if is_local:
                os.link(temp_file.path, version_file.path)
            else:
                (hadoop_fs, source), (_, target) = (
                    get_hadoop_path(self.spark, file.uri)
                    for file in (temp_file, version_file)
                )
                if not hadoop_fs.rename(source, target):
                    raise OSError(f"Could not publish {version_file.uri}")
            return True
        except Exception:
            if not version_file.exists():
                raise
            # On network storage a commit can succeed even if its response is lost. Retrying it would duplicate rows.
            return (
                os.path.samefile(temp_file.path, version_file.path)
                if is_local
                else not temp_file.exists()
            )
        finally:
            if temp_file.exists():
                temp_file.filesystem.delete_file(temp_file.path)
