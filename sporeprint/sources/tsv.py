"""Read and write TSV files with a header row.

Values containing a tab, line break or double quote are enclosed in double quotes, with inner quotes doubled. A
backslash is an ordinary character and an empty field is null. Records end at an unquoted LF or CRLF; any other CR
is treated as data.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from sporeprint.functions.missing import MISSING_MARKERS, null_if_missing
from sporeprint.functions.numbers import parse_finite_number, parse_whole_number
from sporeprint.sources.locations import Location, PathLike, resolve_location
from sporeprint.sources.schemas import HEADER_ALIASES, require_columns
from sporeprint.sources.tables import resolve_current_version, new_version
from sporeprint.sources.tsv_records import QUOTED_CONTENT_PATTERN, read_records
from sporeprint.workspace import create_local_df

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Below this gap size, skipping unused columns costs more than parsing them.
_MIN_COLUMN_GAP = 8
# Above this file count, headers are read on the executors instead of the driver.
_FEW_FILES_THRESHOLD = 32

# Numeric columns of a curated list, which the export stores as text.
NUMERIC_COLUMNS = {
    "obs_year": "int",
    "obs_month": "int",
    "decimal_latitude": "double",
    "decimal_longitude": "double",
    "taxon_id": "bigint",
    "taxon_key": "bigint",
    "species_key": "bigint",
}
_ID_COLUMNS = ("line_no", "media_line_no", "gbif_id")


def write_tsv(df: DataFrame, output: Location) -> None:
    """Overwrite ``output`` with a directory of TSV files, each with a header row."""
    with new_version(output) as version:
        df.write.options(**_TSV_OPTIONS, extension="tsv").csv(version.uri)


def read_tsv(
    spark: SparkSession,
    path: PathLike,
    columns: Sequence[str],
    *,
    missing_markers: Sequence[str] = MISSING_MARKERS,
    split_bytes: int = 64 << 20,
    max_record_bytes: int = 64 << 20,
) -> DataFrame:
    """Read ``columns`` as strings from a file or directory, converting missing-value markers to null.

    Columns are resolved by name against each file's header. ``line_no`` is the only numeric column. If any file
    lacks it, it is generated as the 1-based record position, with files ordered by name.

    Each task reads at most ``split_bytes``, or one compressed file; the split size does not affect the result. Only
    the column ranges that contain ``columns`` are parsed. A quote that is never closed, or that stays open for more
    than ``max_record_bytes``, raises an error.
    """
    location = resolve_current_version(resolve_location(spark, path))
    if location.is_file():
        directory = location.parent
        file_names = [location.name]
    else:
        directory = location
        file_names = [
            name for name in location.entries() if not name.startswith(("_", "."))
        ]
    sizes_by_header = _group_file_sizes_by_header(spark, directory, file_names)
    if not sizes_by_header:
        raise FileNotFoundError(f"No tab-separated files at {location.uri}")
    generate_line_no = not all("line_no" in header for header in sizes_by_header)
    source_columns = [
        name for name in columns if not (generate_line_no and name == "line_no")
    ]
    for header, files in sizes_by_header.items():
        require_columns(header, source_columns, (directory / min(files)).uri)
    file_sizes = {
        name: size for files in sizes_by_header.values() for name, size in files.items()
    }
    records = read_records(spark, location, file_sizes, split_bytes, max_record_bytes)

    column_ranges = {
        header: _get_column_ranges(sorted(map(header.index, source_columns)))
        for header in sizes_by_header
    }

    def dispatch_by_header(build_expr: Callable[[tuple[str, ...]], Column]) -> Column:
        most_common_header, *other_headers = sorted(
            sizes_by_header, key=lambda header: -len(sizes_by_header[header])
        )
        expr = build_expr(most_common_header)
        for header in other_headers:
            expr = when(
                col("file").isin(*sizes_by_header[header]), build_expr(header)
            ).otherwise(expr)
        return expr

    def get_value(name: str, header: tuple[str, ...]) -> Column:
        return F.expr(
            f"get(values, {[header[index] for index in chain(*column_ranges[header])].index(name)})"
        )

    # Use a generator so each record is parsed once, however the optimizer pushes down later filters and projections.
    values = explode(
        array(
            dispatch_by_header(
                lambda header: _extract_values("text", column_ranges[header])
            )
        )
    )
    column_exprs = {
        name: dispatch_by_header(partial(get_value, name)) for name in source_columns
    }
    df = records.select("file", "record_no", values.alias("values")).withColumns(
        column_exprs
    )
    df = df.withColumns(
        {name: null_if_missing(name, missing_markers) for name in source_columns}
    )
    if "line_no" in columns:
        df = df.withColumn(
            "line_no",
            col("record_no" if generate_line_no else "line_no").cast("bigint"),
        )
    return df.select(*(f"`{name}`" for name in columns))


def read_curated_list(
    spark: SparkSession, path: PathLike, columns: Sequence[str]
) -> DataFrame:
    """Read a curated list with numeric types for years, months, coordinates and IDs.

    Values that cannot be parsed as their column's type become null. ``n_unreadable`` counts the nulls in each row's
    ``NUMERIC_COLUMNS``.
    """
    numeric_types = {
        name: dtype for name, dtype in NUMERIC_COLUMNS.items() if name in columns
    }
    typed_df = read_tsv(spark, path, columns).withColumns(
        {name: col(name).try_cast("bigint") for name in _ID_COLUMNS if name in columns}
        | {
            name: (
                parse_finite_number(col(name))
                if dtype == "double"
                else parse_whole_number(col(name), dtype)
            )
            for name, dtype in numeric_types.items()
        }
    )
    return typed_df.withColumn(
        "n_unreadable",
        sum((isnull(name).cast("int") for name in numeric_types), lit(0)),
    )


def _get_column_ranges(indices: Sequence[int]) -> list[range]:
    """Return ranges covering the sorted column ``indices``, skipping gaps of at least ``_MIN_COLUMN_GAP`` columns."""
    column_ranges = [range(0)]
    for index in indices:
        if index - column_ranges[-1].stop < _MIN_COLUMN_GAP:
            column_ranges[-1] = range(column_ranges[-1].start, index + 1)
        else:
            column_ranges.append(range(index, index + 1))
    return [column_range for column_range in column_ranges if column_range] or [
        range(1)
    ]


def _extract_values(record_col: str, column_ranges: Sequence[range]) -> Column:
    """Extract and unquote a record's values in ``column_ranges``. Records without quotes are simply split on tabs."""
    padded = concat(record_col, repeat(lit("\t"), column_ranges[-1].stop))

    def split_range(column_range: range) -> Column:
        prefix = substring_index(padded, "\t", column_range.stop)
        return split(
            (
                substring_index(prefix, "\t", -len(column_range))
                if column_range.start
                else prefix
            ),
            "\t",
        )

    def unquote(field: Column) -> Column:
        content, suffix = (
            regexp_extract(field, rf'(?s)\A"({QUOTED_CONTENT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        unescaped = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(
        padded, lit(rf'((?:"{QUOTED_CONTENT_PATTERN}")?+[^\t]*+)\t'), 1
    )
    selected_fields = F.filter(
        fields,
        lambda _, index: reduce(
            or_, (index.between(r[0], r[-1]) for r in column_ranges)
        ),
    )
    split_values = (
        concat(*map(split_range, column_ranges))
        if column_ranges[-1].start
        else split(record_col, "\t", column_ranges[-1].stop + 1)
    )
    return when(
        col(record_col).contains('"'), transform(selected_fields, unquote)
    ).otherwise(split_values)


def _group_file_sizes_by_header(
    spark: SparkSession, directory: Location, file_names: Sequence[str]
) -> dict[tuple, dict[str, int]]:
    """Return file sizes grouped by header. Each task emits one row per distinct header."""

    def scan_headers(names: Iterable[str]) -> dict[tuple, dict[str, int]]:
        grouped_sizes = defaultdict(dict)
        for file in (directory / name for name in names):
            if header := tuple(
                HEADER_ALIASES.get(column, column) for column in _read_header(file)
            ):
                grouped_sizes[header][file.name] = file.filesystem.get_file_info(
                    file.path
                ).size
        return grouped_sizes

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for header, sizes in scan_headers(
            name for batch in batches for name in batch["name"].to_pylist()
        ).items():
            yield pa.record_batch(
                {
                    "header": [list(header)],
                    "names": [list(sizes)],
                    "sizes": [list(sizes.values())],
                }
            )

    if len(file_names) <= _FEW_FILES_THRESHOLD:
        return scan_headers(file_names)
    files_df = create_local_df(spark, [(name,) for name in file_names], "name string")
    sizes_by_header = defaultdict(dict)
    for row in files_df.mapInArrow(
        scan_partition, "header array<string>, names array<string>, sizes array<long>"
    ).collect():
        sizes_by_header[tuple(row.header)].update(zip(row.names, row.sizes))
    return sizes_by_header


def _read_header(file: Location) -> list[str]:
    with io.TextIOWrapper(
        file.filesystem.open_input_stream(file.path), "utf-8-sig", "replace", newline=""
    ) as stream:
        header = next(csv.reader(stream, delimiter="\t"), [])
        if not header and any(line.strip("\r\n") for line in stream):
            raise ValueError(
                f"{file.uri} starts with an empty line instead of its header"
            )
        return header
