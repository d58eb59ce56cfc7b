"""Versioned outputs that a rerun replaces atomically, without deleting data.

Each version is written to a new subdirectory, and the one-line pointer file ``_CURRENT`` is updated afterwards.
A job that fails midway therefore leaves the previous version readable, and a job can read the table that it
overwrites. Cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sporeprint.sources.listing import (
    MANIFEST_DIR,
    LOAD_ID_COLUMN,
    WRITE_OPTIONS,
    Manifest,
)
from sporeprint.sources.locations import (
    Location,
    PathLike,
    resolve_location,
    generate_unique_name,
)

_VERSION_POINTER_FILE = "_CURRENT"


def resolve_current_version(output: Location) -> Location:
    """Return the published version of an output, or the path itself if it is not versioned."""
    if output.is_file() or not (output / _VERSION_POINTER_FILE).exists():
        return output
    return output / (output / _VERSION_POINTER_FILE).read_text().strip()


@contextmanager
def new_version(output: Location) -> Iterator[Location]:
    """Yield a new version directory and publish it if the block exits without an error."""
    version = output / f"v{generate_unique_name()}"
    yield version
    (output / _VERSION_POINTER_FILE).write_text(version.name + "\n")
    logging.getLogger(__name__).info("published %s", output.uri)


def is_parquet(location: Location) -> bool:
    """Return whether a file or directory is Parquet, based on its name or the names of its contents."""
    if location.name.endswith(".parquet") or MANIFEST_DIR in location.entries():
        return True
    visible_names = (
        name for name in location.entries() if not name.startswith(("_", "."))
    )
    return any(
        is_parquet(location / name)
        for name in visible_names
        if "=" in name or name.endswith(".parquet")
    )


class Table:
    """A versioned Parquet table. Each write goes to its own partition directory, so writes never conflict."""

    def __init__(self, spark: SparkSession, location: PathLike) -> None:
        self.spark = spark
        self.location = resolve_location(spark, location)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return (self.location / _VERSION_POINTER_FILE).exists()

    def read(self) -> DataFrame:
        """Return a snapshot unaffected by later writes. Also reads plain and manifest-based Parquet directories."""
        if (manifest := Manifest(self.spark, self.location)).exists():
            return manifest.read(manifest.current()).drop(LOAD_ID_COLUMN)
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(resolve_current_version(self.location).pattern).drop(
            LOAD_ID_COLUMN
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        with new_version(self.location) as version:
            self._write(df, version)
        return self.read()

    def append(self, df: DataFrame) -> None:
        if self.exists():
            self._write(df, resolve_current_version(self.location))
        else:
            self.replace(df)

    def _write(self, df: DataFrame, version: Location) -> None:
        df.write.options(**WRITE_OPTIONS).parquet(
            (version / f"{LOAD_ID_COLUMN}={generate_unique_name()}").uri
        )
        self._schema = df.schema
