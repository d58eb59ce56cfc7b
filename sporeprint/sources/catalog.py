"""Resolve and read a job's input tables by name.

A job's ``data`` argument is either a directory containing ``<name>.parquet``, ``<name>`` or ``<name>.tsv`` for
each table, or a mapping from table name to a path or a DataFrame. In a mapping, the key ``"*"`` gives the
default directory for all other tables.

Any table may be stored as Parquet. In addition, ``occurrences`` and ``multimedia`` may be TSV files,
``image_files`` may be a directory tree, and ``meta_files`` may be JSON files named ``<dataset>.json``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from sporeprint.sources.image_tree import read_image_tree
from sporeprint.sources.locations import Location, PathLike, resolve_location
from sporeprint.sources.schemas import CORE_COLUMNS, MEDIA_COLUMNS, require_columns
from sporeprint.sources.tables import Table, resolve_current_version, is_parquet
from sporeprint.sources.tsv import read_tsv

Inputs = PathLike | Mapping[str, PathLike | DataFrame]

OTHER_TABLES = "*"

_EXPORT_COLUMNS = {
    "occurrences": ("line_no", *CORE_COLUMNS),
    "multimedia": ("line_no", *MEDIA_COLUMNS),
}


def resolve_table_source(
    spark: SparkSession, data: Inputs, table_name: str
) -> Location | DataFrame:
    """Resolve a table name to its location or DataFrame.

    Plain paths are accepted on a cluster too, because a task that cannot access the path fails with an error.
    """
    sources = data if isinstance(data, Mapping) else {OTHER_TABLES: data}
    if isinstance(sources.get(table_name), DataFrame):
        return sources[table_name]
    if table_name in sources:
        candidates = [resolve_location(spark, sources[table_name], is_shared=True)]
    elif OTHER_TABLES in sources:
        default_dir = resolve_location(spark, sources[OTHER_TABLES], is_shared=True)
        candidates = [
            default_dir / f"{table_name}{suffix}" for suffix in (".parquet", "", ".tsv")
        ]
    else:
        raise FileNotFoundError(f"No location was given for the table {table_name}")
    for candidate in candidates:
        if candidate.exists():
            return resolve_current_version(candidate)
    raise FileNotFoundError(
        f"The table {table_name} is not at {' or '.join(candidate.uri for candidate in candidates)}"
    )


def read_table(spark: SparkSession, data: Inputs, table_name: str) -> DataFrame:
    source = resolve_table_source(spark, data, table_name)
    df = (
        source
        if isinstance(source, DataFrame)
        else _read_source(spark, source, table_name)
    )
    require_columns(
        df.columns, _EXPORT_COLUMNS.get(table_name, ()), f"The table {table_name}"
    )
    return df


def read_meta_files(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read a species metadata file, or a directory of them, as ``dataset`` (name without ``.json``) and ``content``."""
    files_df = spark.read.text(
        resolve_current_version(resolve_location(spark, path)).pattern, wholetext=True
    )
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files_df.select(
        regexp_replace(file_name, r"\.json$", "").alias("dataset"),
        col("value").alias("content"),
    )


def _read_source(spark: SparkSession, source: Location, table_name: str) -> DataFrame:
    if not is_parquet(source):
        if table_name in _EXPORT_COLUMNS:
            # Preserve missing-value markers, as a Parquet table does: the curation rules decide which count as null.
            export_df = read_tsv(
                spark, source, _EXPORT_COLUMNS[table_name], missing_markers=()
            )
            return export_df.withColumn("gbif_id", col("gbif_id").try_cast("bigint"))
        if table_name == "image_files":
            return read_image_tree(spark, source)
        if table_name == "meta_files":
            return read_meta_files(spark, source)
    return Table(spark, source).read()
