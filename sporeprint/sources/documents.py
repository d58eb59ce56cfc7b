"""Write named text and JSON files on the executors, from one row per line or entry."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat_ws,
    create_map,
    isnotnull,
    isnull,
    lead,
    lit,
    regexp_extract,
    row_number,
    struct,
    to_json,
    when,
)

from sporeprint.operators.partitioning import colocate_by_key
from sporeprint.sources.locations import Location, generate_unique_name

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def write_text_files(
    df: DataFrame,
    output_dir: Location,
    *,
    name: Column,
    order: Sequence[str],
    line: Column,
) -> None:
    """Write one text file per ``name``, with one line per row, sorted by ``order``."""
    _write_documents(df, output_dir, name, order, line, ("", "\n", "\n"))


def write_json_objects(
    df: DataFrame,
    output_dir: Location,
    *,
    name: Column,
    order: Sequence[str],
    key: str,
    value: str | Column,
    expected: DataFrame | None = None,
) -> None:
    """Write one JSON object per ``name``, mapping ``key`` to ``value``.

    A file is written for every name in ``expected``, even if it has no entries.
    """
    json_member = regexp_extract(
        to_json(create_map(key, value), _KEEP_NULLS_OPTIONS), r"(?s)\{(.*)\}", 1
    )
    _write_documents(
        df, output_dir, name, order, json_member, ("{\n", ",\n", "\n}\n"), expected
    )


def write_json_arrays(
    df: DataFrame,
    output_dir: Location,
    *,
    name: Column,
    order: Sequence[str],
    record: Column,
    expected: DataFrame | None = None,
) -> None:
    """Write one JSON array of records per ``name``. See :func:`write_json_objects` for ``expected``."""
    _write_documents(
        df,
        output_dir,
        name,
        order,
        to_json(record, _KEEP_NULLS_OPTIONS),
        ("[\n", ",\n", "\n]\n"),
        expected,
    )


def write_json_lines(df: DataFrame, output_dir: Location) -> None:
    """Write one JSON record per row, including null fields, as a directory of part files."""
    df.write.options(**_KEEP_NULLS_OPTIONS).json(output_dir.uri)


def write_json_series(
    df: DataFrame, output_dir: Location, *, key: str, order: str, series: Sequence[str]
) -> None:
    """Write one JSON record per integer ``key``, with each ``series`` column as an array sorted by ``order``.

    Values are streamed to the part files, so a record does not have to fit in memory.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        with (
            output_dir / f"part-{TaskContext.get().partitionId():05}.json"
        ).writer() as stream:
            for key_value, key_rows in groupby(rows, key=itemgetter(0)):
                stream.write(f'{{"{key}":{key_value}'.encode())
                for series_name, series_rows in groupby(key_rows, key=itemgetter(1)):
                    for index, (_, _, value) in enumerate(series_rows):
                        stream.write(
                            (
                                f",{value}" if index else f',"{series_name}":[{value}'
                            ).encode()
                        )
                    stream.write(b"]")
                stream.write(b"}\n")
        yield from ()

    unpivoted_df = colocate_by_key(df, key).unpivot(
        [key, order], list(series), "series", "value"
    )
    json_value = btrim(to_json(array("value")), lit("[]")).alias("value")
    sorted_df = unpivoted_df.sortWithinPartitions(key, "series", order).select(
        key, "series", json_value
    )
    sorted_df.mapInArrow(write_partition, "name string").collect()


def _write_documents(
    df: DataFrame,
    output_dir: Location,
    name: Column,
    order: Sequence[str],
    fragment: Column,
    delimiters: tuple[str, str, str],
    expected: DataFrame | None = None,
) -> None:
    """Sort the fragments in Spark and stream them to one file per ``name``, never holding a whole file in memory."""
    prefix, separator, suffix = (text.encode() for text in delimiters)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["piece"].to_pylist())
        )
        for file_name, file_rows in groupby(rows, key=itemgetter(0)):
            with (output_dir / file_name).writer() as stream:
                stream.write(prefix)
                for index, text in enumerate(
                    text for _, text in file_rows if text is not None
                ):
                    stream.write(separator + text if index else text)
                stream.write(suffix)
        yield from ()

    fragments_df = df.select(
        name.alias("name"),
        struct(*order).alias("place"),
        fragment.cast("binary").alias("piece"),
    )
    if expected is not None:
        fragments_df = fragments_df.unionByName(
            expected.select(name.alias("name")), allowMissingColumns=True
        )
    if output_dir.opens_in_tasks:
        sorted_df = (
            colocate_by_key(fragments_df, "name")
            .sortWithinPartitions("name", "place")
            .drop("place")
        )
        sorted_df.mapInArrow(write_partition, "name string").collect()
    else:
        _write_as_partitions(fragments_df, output_dir, delimiters)


def _write_as_partitions(
    fragments_df: DataFrame, output_dir: Location, delimiters: tuple[str, str, str]
) -> None:
    """Write the documents with Spark's text writer, partitioned by name, then rename each partition's only part file."""
    prefix, separator, suffix = delimiters
    file_window = Window.partitionBy("name").orderBy(isnull("piece"), "place")
    is_first = col("line_no") == 1
    is_last = isnull(lead("piece").over(file_window))
    # The text writer appends the newline itself.
    line_suffix = when(is_last, suffix.removesuffix("\n")).otherwise(
        separator.removesuffix("\n")
    )
    line = concat_ws(
        "", when(is_first, prefix), col("piece").cast("string"), line_suffix
    )
    lines_df = fragments_df.withColumn(
        "line_no", row_number().over(file_window)
    ).withColumn("line", line)
    sorted_df = lines_df.filter(is_first | isnotnull("piece")).sortWithinPartitions(
        "name", "line_no"
    )
    staging_dir = output_dir / f"_drafts-{generate_unique_name()}"
    staging_dir.make_folder()
    try:
        writer = (
            sorted_df.select("name", "line")
            .write.mode("append")
            .option("maxRecordsPerFile", 0)
        )
        writer.partitionBy("name").text(staging_dir.uri, compression="none")
        for partition_dir in (
            staging_dir / entry
            for entry in staging_dir.entries()
            if entry.startswith("name=")
        ):
            [part_file] = (
                partition_dir / entry
                for entry in partition_dir.entries()
                if entry.startswith("part-")
            )
            target_file = output_dir / unquote(partition_dir.name.removeprefix("name="))
            target_file.parent.make_folder()
            output_dir.filesystem.move(part_file.path, target_file.path)
    finally:
        staging_dir.filesystem.delete_dir(staging_dir.path)
