"""Reassemble TSV records, including those with multiline quoted values, from Spark's text scan.

Spark's CSV reader either reads a whole file in one task or treats every line break as a record delimiter. Here, a
first pass encodes each line's effect on the quote state in bitmasks, with one bit per line, and window functions
propagate that state across input splits. Single-line records stay in their partition; only the lines of multiline
records are shuffled and merged. The result is independent of split boundaries, and no Python UDFs are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    format_string,
    max_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    sort_array,
    struct,
    when,
)

from sporeprint.operators.ranking import OrderedSeries
from sporeprint.sources.locations import Location
from sporeprint.workspace import create_local_df, materialize

QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
MAX_BROADCAST_ROWS = 1_000_000

# Matches zero or more complete fields followed by a quoted field that is still open at the end of the line.
_OPEN_QUOTE_PATTERN = (
    rf'\A(?:(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^\t]*+\t)*+"{QUOTED_CONTENT_PATTERN}\z'
)
_QUOTE_CONTINUATION_PATTERN = rf'\A{QUOTED_CONTENT_PATTERN}(?:\z|"(?:\t|\r?\z))'
_SPLIT_KEY = ("file", "start")
# Up to this many splits, the bitmasks are small enough to propagate the quote state in a single task.
_SPLITS_PER_TASK = 32


class UnclosedQuoteError(ValueError):
    """Raised when a quoted value is never closed and would consume all subsequent rows."""


def read_records(
    spark: SparkSession,
    source: Location,
    file_sizes: Mapping[str, int],
    split_bytes: int,
    max_record_bytes: int,
) -> DataFrame:
    """Return ``file``, ``record_no`` and ``text`` for every non-header record in a file or directory.

    ``file_sizes`` lists the files that have a header. Records are numbered from 1 across all files, and empty lines
    are skipped.
    """
    lines = _lines(spark, source, split_bytes)
    groups = materialize(
        _with_quote_state(
            _build_line_masks(lines),
            is_long=sum(file_sizes.values()) > _SPLITS_PER_TASK * split_bytes,
        )
    )
    needs_adjustment = expr("(skipped | joined | skipped_before) != 0")
    n_files, n_splits, n_adjustments, has_multiline_records, has_unclosed_quote = (
        groups.agg(
            count_if(col("is_last") & (col("start") == 0)),
            count_if("is_last"),
            count_if(needs_adjustment),
            bool_or(col("joined") != 0),
            bool_or(col("is_last") & (col("open_after") < 0)),
        ).first()
    )
    if n_files < len(file_sizes):
        raise FileNotFoundError(
            f"Spark's text scan passes over some of {source.uri}, such as names that start with _"
        )
    if has_unclosed_quote:
        _require_closed_quotes(groups, source)

    def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
        return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint("merge")

    adjustments = groups.filter(needs_adjustment).select(
        "first_id", "group", "skipped", "skipped_before", "joined", "open_before"
    )
    n_skipped_sql = (
        "coalesce(skipped_before + bit_count(shiftleft(skipped, 63 - bit)), 0)"
    )
    numbered_lines = (
        lines.select("id", "group", "bit", "value")
        .join(
            with_join_hint(_compute_split_offsets(groups), n_splits),
            expr("id >> 33 = task AND id >= first_id AND id <= last_id"),
        )
        .join(with_join_hint(adjustments, n_adjustments), ["first_id", "group"], "left")
        .selectExpr("*", f"id + shift - {n_skipped_sql} AS record_no")
        .filter("record_no > header_no")
    )
    records = numbered_lines.filter("NOT getbit(joined | skipped, bit) <=> 1").select(
        "file", "record_no", "value"
    )
    if has_multiline_records:
        records = records.union(
            _merge_record_fragments(
                numbered_lines.filter("getbit(joined, bit) = 1"), max_record_bytes
            )
        )
    strip_cr_sql = r"if(endswith(value, '\r'), string(substr(binary(value), 1, octet_length(value) - 1)), value)"
    return records.selectExpr("file", "record_no", f"{strip_cr_sql} AS text")


def _lines(spark: SparkSession, source: Location, split_bytes: int) -> DataFrame:
    """Return each line with its split, a deterministic ``id``, and its ``bit`` position in a ``group`` of 64 lines.

    Spark derives input splits from the reading session's configuration, falling back on the executors available at
    the time. An isolated session with fixed settings keeps the splits stable across scans. The union with an empty
    DataFrame binds the result to the caller's session.
    """
    scan_session = spark.newSession()
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    scan_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    storage_options = {
        name: value
        for name, value in spark.conf.getAll.items()
        if not name.startswith("spark.")
    }
    text_df = scan_session.read.options(**storage_options).text(
        source.pattern, lineSep="\n"
    )
    lines = text_df.select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
        "*",
    )
    empty_df = create_local_df(
        spark, [], "file string, start long, id long, value string"
    )
    return empty_df.union(lines).selectExpr(
        "*", "id >> 6 AS group", "int(id & 63) AS bit"
    )


def _build_line_masks(lines: DataFrame) -> DataFrame:
    """Build bitmasks for each group, with one bit per line, marking the ``present`` and ``blank`` lines.

    ``opens`` marks the lines that end inside a quote, assuming the group starts outside one. If it starts inside a
    quote, those bits are inverted up to the first line whose end state is independent of the initial state.
    ``settled`` marks that line and all later ones.
    """
    has_quote = """contains(value, '"')"""
    flags = lines.selectExpr(
        *_SPLIT_KEY,
        "id",
        "group",
        "shiftleft(1L, bit) AS line",
        r"value IN ('', '\r') AS blank",
        f"""if({has_quote}, int(value RLIKE r'{_OPEN_QUOTE_PATTERN}')
            + 2 * int('"' || value RLIKE r'{_OPEN_QUOTE_PATTERN}'), 2) AS open_after""",
    )
    mask_conditions = {
        "present": "true",
        "blank": "blank",
        "opens": "open_after IN (1, 3)",
        "settled": "open_after IN (0, 3)",
    }
    masks = flags.groupBy(*_SPLIT_KEY, "group").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        *(
            expr(f"bit_or(if({condition}, line, 0L)) AS {name}")
            for name, condition in mask_conditions.items()
        ),
    )
    # Prefix scan: each step doubles the number of preceding lines that a bit accounts for.
    prefix_scan_sql = """aggregate(array(1, 2, 4, 8, 16, 32), (opens, settled), (so_far, step) -> named_struct(
        'opens', so_far.opens ^ (~so_far.settled & shiftleft(so_far.opens, step)),
        'settled', so_far.settled | shiftleft(so_far.settled, step))) AS composed"""
    passthrough_cols = ("start", "group", "first_id", "last_id", "present", "blank")
    file_name_sql = "url_decode(replace(file, '+', '%2B'))"
    return masks.selectExpr(
        f"{file_name_sql} AS file", *passthrough_cols, prefix_scan_sql
    ).select("file", *passthrough_cols, "composed.*")


def _with_quote_state(masks: DataFrame, is_long: bool) -> DataFrame:
    """Add bitmasks for the lines that start or end inside a quote, are ``skipped`` in record numbering, or must be
    ``joined`` with others. A group starts inside a quote if an odd number of groups open one, counting from the last
    settled group.
    """
    ordered_groups = OrderedSeries([], "group", is_long, slices=_SPLIT_KEY)
    split_window = "PARTITION BY file, start ORDER BY group"
    with_flips = ordered_groups.preceding(
        masks, F.sum, flips=expr("int(opens < 0)")
    ).fillna(0, ["flips"])
    with_resets = ordered_groups.preceding(
        with_flips, F.max, forgotten=expr("if(settled < 0, flips, 0)")
    )
    return (
        with_resets.selectExpr(
            "*", "(flips - coalesce(forgotten, 0)) % 2 AS begins_open"
        )
        .selectExpr("*", "opens ^ (~settled & -begins_open) AS open_after")
        .selectExpr("*", "shiftleft(open_after, 1) | begins_open AS open_before")
        .selectExpr(
            "*",
            "(open_before | blank) & present AS skipped",
            "(open_before | open_after) & present AS joined",
        )
        .selectExpr(
            *(
                *_SPLIT_KEY,
                "group",
                "last_id",
                "open_before",
                "open_after",
                "skipped",
                "joined",
            ),
            f"min(first_id) OVER ({split_window}) AS first_id",
            f"sum(bit_count(skipped)) OVER ({split_window}) - bit_count(skipped) AS skipped_before",
            f"lead(group) OVER ({split_window}) IS NULL AS is_last",
        )
    )


def _compute_split_offsets(groups: DataFrame) -> DataFrame:
    """Return each split's ID range, its ID-to-record-number offset (``shift``) and its file header's record number."""
    n_records_sql = (
        "last_id - first_id + 1 - skipped_before - bit_count(skipped) - int(start = 0)"
    )
    split_counts = groups.filter("is_last").selectExpr(
        "*", f"{n_records_sql} AS n_records"
    )
    return split_counts.selectExpr(
        "*", "sum(n_records) OVER (ORDER BY file, start) - n_records AS n_before"
    ).selectExpr(
        *(*_SPLIT_KEY, "first_id >> 33 AS task", "first_id", "last_id"),
        "n_before - first_id + int(start > 0) AS shift",
        "min(n_before) OVER (PARTITION BY file) AS header_no",
    )


def _require_closed_quotes(groups: DataFrame, source: Location) -> None:
    end_states = (
        groups.filter("is_last")
        .groupBy("file")
        .agg(max_by("open_after", "start").alias("open_after"))
    )
    if file_name := end_states.filter("open_after < 0").agg(F.min("file")).first()[0]:
        raise UnclosedQuoteError(
            f"{file_name} at {source.uri} ends inside a quoted value"
        )


def _merge_record_fragments(fragments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Merge multiline records, checking their size first so an unclosed quote fails instead of causing an OOM."""
    record_bytes = F.sum(octet_length("value") + 1).over(
        Window.partitionBy("record_no")
    )
    is_well_formed = expr("getbit(open_before, bit) = 0") | col("value").rlike(
        _QUOTE_CONTINUATION_PATTERN
    )
    error_message = format_string(
        "Record %s, in %s, has an unclosed quote", "record_no", "file"
    )
    validated_value = when(
        is_well_formed & (record_bytes <= max_record_bytes), col("value")
    ).otherwise(raise_error(error_message))
    lines = sort_array(collect_list(struct("start", "id", "checked")))["checked"]
    return (
        fragments.withColumn("checked", validated_value)
        .groupBy("file", "record_no")
        .agg(array_join(lines, "\n"))
    )
