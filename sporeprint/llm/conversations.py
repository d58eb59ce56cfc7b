"""Repair conversation structure with minimum-cost edits, using checkpointed dynamic programming.

Faults are detected and edits applied in the JVM. Only one character per row is sent to the solver in ``turn_order``,
which checkpoints its backward cost vectors and recomputes the blocks between checkpoints during the forward pass.

A conversation that is too long for one row is split into parts, and the same scheme is applied across them: the parts
compute their transition cost matrices in parallel, the matrices are combined into a checkpoint after each part, and
each part then runs its own forward pass. No task holds more than about the square root of such a conversation's rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    greatest,
    left,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    translate,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sporeprint.llm.columns import let, null_to_empty, record, text_digest
from sporeprint.llm.turn_order import FORCED_DELETE, START, STATES, EditCosts
from sporeprint.operators.joins import broadcast_if_small
from sporeprint.operators.partitioning import get_parallelism, colocate_by_key
from sporeprint.operators.ranking import with_row_numbers
from sporeprint.workspace import materialize

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_PART_KEYS = ["key", "part"]
_EDITS_SCHEMA = "struct<audit: string, cost: long, kept: array<struct<row: int, role: string>>, state: int>"


def repair_conversations(
    df: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    part_rows: int = 1024,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Repair each conversation to an optional system turn plus complete user/assistant exchanges, or to no turns.

    Rows are ordered by turn (nulls first), role and text. Roles are identified by their first letter. Only a row's
    first fault is counted: ``blank`` (whitespace only), ``duplicate`` (same role and text as an earlier row) or
    ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank rows and duplicates are always deleted.

    Returns the id, the repaired ``turns`` (``turn``, ``role`` and ``text``; inserted turns have a null turn number and
    empty text), the fault counts, ``gaps`` (skipped turn numbers), ``illegal`` (invalid role transitions between
    adjacent rows), ``cost`` and ``audit``: one letter per edit, for Delete, Insert, Keep and Rerole. Cost ties go to
    the first audit in ASCII order. A conversation with more than ``part_rows`` rows is returned as ``n_parts`` rows,
    numbered by ``part``; summing their counts and concatenating their audits and turns gives the unsplit result.

    A null role or text is treated as empty, all null ids form one conversation, and a repeated row is a duplicate.
    Other columns are not read, and empty input gives empty output. Texts may have any length, provided that the texts
    of one part fit in a single row.
    """
    # Wrap the id in a struct so that null ids join and group like any other value.
    turns = df.select(
        record(id=col(id_column)).alias("key"),
        col(turn_column).cast("long").alias("turn"),
        null_to_empty(role_column).alias("role"),
        null_to_empty(text_column).alias("text"),
    )
    long_keys = materialize(
        turns.groupBy("key").count().where(col("count") > part_rows).select("key")
    )
    if long_keys.isEmpty():
        repaired = _apply_repairs(_group_short_conversations(turns), costs)
    else:
        long_keys = broadcast_if_small(long_keys)
        short_df, long_df = (
            turns.join(long_keys, "key", how) for how in ("left_anti", "left_semi")
        )
        repaired = _apply_repairs(_group_short_conversations(short_df), costs).union(
            _apply_repairs(_split_long_conversations(long_df, part_rows, costs), costs)
        )
    return repaired.withColumnRenamed("id", id_column)


def audit_repairs(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Return each conversation's counts, ``audit`` and ``repaired_sha256``, the hash of its ``role:text`` lines.

    SHA-256 is sequential, so the parts of a long conversation are streamed through a single task, one at a time.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    parts = repaired.withColumn("lines", array_join(lines, "\n").cast("binary")).drop(
        "turns"
    )
    single_part_df = parts.where("n_parts = 1").withColumn(
        "repaired_sha256", sha2("lines", 256)
    )
    single_part_df = single_part_df.select(
        id_column, *COUNT_COLUMNS, "audit", "repaired_sha256"
    )

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                (part,) = batch.slice(index, 1).to_pylist()
                if part["part"] == 0:
                    counts = Counter()
                    audits = []
                    digest = hashlib.sha256()
                    separator = b""
                counts.update({name: part[name] or 0 for name in COUNT_COLUMNS})
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update(separator + part["lines"])
                    separator = b"\n"
                if part["part"] == part["n_parts"] - 1:
                    values = [*counts.values(), "".join(audits), digest.hexdigest()]
                    yield pa.record_batch(
                        [
                            batch[id_column].slice(index, 1),
                            *([value] for value in values),
                        ],
                        output_columns,
                    )

    output_columns = single_part_df.columns
    multi_part_df = colocate_by_key(parts.where("n_parts > 1"), id_column)
    return single_part_df.union(
        multi_part_df.sortWithinPartitions(id_column, "part").mapInArrow(
            merge_parts, single_part_df.schema.toNullable()
        )
    )


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Group each short conversation into a single part, using one shuffle."""
    numbered = turns.withColumn(
        "place",
        row_number().over(Window.partitionBy("key").orderBy("turn", "role", "text")),
    )
    is_first = col("place") == F.min("place").over(
        Window.partitionBy("key", "role", "text")
    )
    parts = (
        numbered.withColumn("is_first", is_first)
        .groupBy("key")
        .agg(_collect_marks(), _collect_texts())
    )
    return parts.withColumns(
        {
            "part": lit(0),
            "n_parts": lit(1),
            "earlier": array(),
            "state": lit(START),
            "ahead": lit(None).cast("array<double>"),
        }
    )


def _split_long_conversations(
    turns: DataFrame, part_rows: int, costs: EditCosts
) -> DataFrame:
    """Split long conversations into parts that can be repaired independently.

    Each part carries the preceding row's mark (``earlier``), its entry ``state`` and the backward cost vector at its
    end (``ahead``).
    """
    # The partition id is a tiebreaker that lets the sort split up fully identical rows.
    salted = turns.withColumn("lane", spark_partition_id())
    sort_columns = ["turn", "role", "text", "lane"]
    part_size = greatest(lit(part_rows), ceil(sqrt("n_rows")))
    numbered = with_row_numbers(
        salted, ["key"], sort_columns, "place", totals={"n_rows": lit(1)}
    ).withColumns(
        {
            "part": floor(col("place") / part_size).cast("int"),
            "n_parts": ceil(col("n_rows") / part_size).cast("int"),
        }
    )
    first_occurrences = numbered.groupBy("key", "role", text_digest("text")).agg(
        F.min("place").alias("place")
    )
    first_occurrences = first_occurrences.select(
        "key", "place", lit(True).alias("is_first")
    )
    last_chars = numbered.withColumn("text", _last_character())
    flagged = last_chars.join(first_occurrences, ["key", "place"], "left").fillna(
        False, ["is_first"]
    )
    # Repartition explicitly: marks are small, so adaptive query execution underestimates their compute cost.
    parts = (
        flagged.repartition(get_parallelism(turns.sparkSession), *_PART_KEYS)
        .groupBy(*_PART_KEYS, "n_parts")
        .agg(_collect_marks())
    )
    parts = materialize(parts)

    def scan_parts(
        df: DataFrame,
        summary: Column,
        scan_fn: Callable,
        output_column: str,
        output_type: str,
    ) -> DataFrame:
        """Apply ``scan_fn`` to each conversation's ordered part summaries, adding one value per part."""
        summaries = df.select(*_PART_KEYS, summary.alias("summary")).groupBy("key")
        summaries = summaries.agg(
            sort_array(collect_list(struct("part", "summary")))["summary"].alias(
                "summaries"
            )
        )
        values = posexplode(
            _apply_solver(scan_fn, f"array<{output_type}>", col("summaries"))
        ).alias("part", output_column)
        return materialize(df.join(summaries.select("key", values), _PART_KEYS))

    def compute_exit_states(signature: str, remaining_costs: tuple | None) -> list[int]:
        return [
            costs.cheapest_edits(signature, state, remaining_costs).state
            for state in STATES
        ]

    def compute_entry_states(exit_states: tuple) -> list[int]:
        return list(
            accumulate(
                exit_states[:-1],
                lambda state, transitions: transitions[state],
                initial=START,
            )
        )

    transition_costs = _apply_solver(
        costs.crossing, "array<array<double>>", _turn_signature()
    )
    solved = scan_parts(
        parts, transition_costs, costs.checkpoints, "ahead", "array<double>"
    )
    solved = solved.repartition(get_parallelism(turns.sparkSession), *_PART_KEYS)
    solved = scan_parts(
        solved,
        _apply_solver(
            compute_exit_states, "array<int>", _turn_signature(), col("ahead")
        ),
        compute_entry_states,
        "state",
        "int",
    )
    previous_marks = parts.select(
        "key", (col("part") + 1).alias("part"), F.slice("marks", -1, 1).alias("earlier")
    )
    solved = solved.join(previous_marks, _PART_KEYS, "left").withColumn(
        "earlier", coalesce("earlier", array())
    )
    return numbered.groupBy(_PART_KEYS).agg(_collect_texts()).join(solved, _PART_KEYS)


def _last_character() -> Column:
    return right(rtrim("text", lit(_WHITE_SPACE)), lit(1))


def _collect_marks() -> Column:
    fault = (
        when(_last_character() == "", "blank")
        .when(~col("is_first"), "duplicate")
        .when(~_last_character().isin(*".!?"), "truncated")
    )
    mark = record(
        place=col("place"), turn=col("turn"), initial=left("role", lit(1)), fault=fault
    )
    return sort_array(collect_list(mark)).alias("marks")


def _collect_texts() -> Column:
    return sort_array(collect_list(struct("place", "turn", "role", "text"))).alias(
        "texts"
    )


def _turn_signature() -> Column:
    def encode_mark(mark: Column) -> Column:
        role_code = when(mark["initial"].isin(*"sua"), mark["initial"]).otherwise("o")
        valid_case = when(mark["fault"].isNull(), role_code)
        return valid_case.when(
            mark["fault"] == "truncated", translate(role_code, "suao", "SUAO")
        ).otherwise(FORCED_DELETE)

    return array_join(transform("marks", encode_mark), "")


def _apply_solver(solver_fn: Callable, result_type: str, *arguments: Column) -> Column:
    """Apply a solver function as an Arrow UDF. Signatures repeat often, so results are cached within each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def to_hashable(value: object) -> object:
        return tuple(map(to_hashable, value)) if isinstance(value, list) else value

    def solve_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(
                cache(solver_fn),
                *(map(to_hashable, column.to_pylist()) for column in columns),
            ),
            arrow_type,
        )

    return arrow_udf(solve_batch, result_type)(*arguments)


def _apply_repairs(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def count_gaps(turn_numbers: Column) -> Column:
        n_missing = try_subtract(
            array_max(turn_numbers) - (size(turn_numbers) - 1), array_min(turn_numbers)
        )
        return when(size(turn_numbers) > 0, n_missing).otherwise(0)

    def count_illegal_transitions(initials: Column) -> Column:
        pairs = transform(
            initials, lambda initial, index: concat(get(initials, index - 1), initial)
        )
        return size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast(
            "long"
        )

    def count_faults(fault: str) -> Column:
        return (
            size(F.filter("marks", lambda mark: mark["fault"] == fault))
            .cast("long")
            .alias(fault)
        )

    def build_turn(edit: Column) -> Column:
        row = get("texts", edit["row"])
        return record(
            turn=row["turn"],
            role=coalesce(edit["role"], row["role"]),
            text=null_to_empty(row["text"]),
        )

    marks_with_previous = concat("earlier", "marks")
    return parts.withColumn(
        "edits",
        _apply_solver(
            costs.cheapest_edits, _EDITS_SCHEMA, _turn_signature(), "state", "ahead"
        ),
    ).select(
        "key.id",
        "part",
        "n_parts",
        transform("edits.kept", build_turn).alias("turns"),
        let(
            array_distinct(array_compact(marks_with_previous["turn"])), count_gaps
        ).alias("gaps"),
        *map(count_faults, FAULTS),
        let(marks_with_previous["initial"], count_illegal_transitions).alias("illegal"),
        "edits.cost",
        "edits.audit",
    )
