"""Document fingerprints that identify changed paragraphs, based on invertible Bloom lookup tables (IBLTs).

The digest of each distinct paragraph is added to three cells of a small table. A cell holds a count, the XOR of its
digests and the XOR of their checksums. Subtracting two tables cancels all shared paragraphs. Decoding works by peeling:
a pure cell holds a single digest, and removing that digest from its other cells exposes more pure cells (Goodrich and
Mitzenmacher, 2011; Eppstein et al., 2011). The table size therefore depends on the difference, not on document size.

A paragraph is a non-blank line, or a chunk from a splitter such as ``split_line_chunks``; order and duplicates are
ignored. Sketching and peeling are built from Spark array functions, so they need no shuffle or Python UDF and read no
other row or column. Memory use is a few times the size of the text, plus a kilobyte per paragraph.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    flatten,
    get,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from sporeprint.llm.columns import BROADCAST_BYTES, filled_lines, let, record, words
from sporeprint.operators.joins import lookup_join
from sporeprint.workspace import materialize

ParagraphSplitter = Callable[[str | Column], Column]

DEFAULT_WIDTH = 16
LONG_LINE_BYTES, PIECE_WORDS = 1024, 64

_N_HASHES = 3
_PEELING_ROUNDS = 32
_GROWTH, _ATTEMPTS = 4, 16
_CELL_SCHEMA = "struct<cell: long, count: long, digests: long, checksums: long>"
_PEELING_STATE_SCHEMA = f"struct<cells: array<{_CELL_SCHEMA}>, first: array<long>, second: array<long>, stuck: boolean>"
_DIFF_SCHEMA = "struct<only_first: array<long>, only_second: array<long>, likeness: double, width: long, complete: boolean>"


def split_line_chunks(text: str | Column) -> Column:
    """Split a text into lines, and its first line and long lines into chunks. Use for texts that may lack line breaks.

    Chunking is content-defined: a chunk ends at a word whose checksum is below a threshold, so an edit preserves all
    earlier boundaries and most later ones. The boundary probability decreases with each word until it reaches one in
    ``PIECE_WORDS``, so even a short text has several chunks.
    """

    def append_separator(word: Column, index: Column) -> Column:
        is_boundary = crc32(word) * least(index + 1, lit(PIECE_WORDS)) < 1 << 32
        return concat(word, when(is_boundary, "\n").otherwise(" "))

    def chunk_line(line: Column, line_index: Column) -> Column:
        chunks = filled_lines(array_join(transform(words(line), append_separator), ""))
        return when(
            (line_index == 0) | (octet_length(line) > LONG_LINE_BYTES), chunks
        ).otherwise(array(line))

    return flatten(transform(filled_lines(text), chunk_line))


def paragraph_digests(
    text: str | Column, splitter: ParagraphSplitter = filled_lines
) -> Column:
    return array_distinct(
        transform(splitter(text), lambda paragraph: xxhash64(paragraph))
    )


def fingerprint(
    text: str | Column,
    width: int = DEFAULT_WIDTH,
    splitter: ParagraphSplitter = filled_lines,
) -> Column:
    """Serialize the full text's IBLT of 3 x ``width`` cells, enough to decode about 1.5 x ``width`` differences.

    The string contains the width, a slash, and the non-empty cells as ``cell:count:digests:checksums`` in hex. A
    null, empty or blank text has no cells.
    """
    return sketch(paragraph_digests(text, splitter), width)


def sketch(digests: str | Column, width: int = DEFAULT_WIDTH) -> Column:
    """Build a ``fingerprint`` from precomputed ``paragraph_digests``."""

    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ":",
            *(
                F.hex(cell[field])
                for field in ("cell", "count", "digests", "checksums")
            ),
        )

    cells = _sum_by_cell(_cell_entries(digests, 1, lit(width)))
    return concat(lit(f"{width}/"), array_join(transform(cells, serialize_cell), ","))


def diff_fingerprints(first: str | Column, second: str | Column) -> Column:
    """Compare two fingerprints of the same width without reading their texts.

    Returns a struct of ``only_first`` and ``only_second`` (sorted paragraph digests), ``likeness`` (Jaccard similarity
    of the paragraph sets; 1 for two blank texts), ``width`` and ``complete``. If the difference exceeds the table's
    capacity, ``complete`` is false, the lists hold the digests that could be recovered and ``likeness`` is null.
    """
    return _decode_by_peeling(
        concat(_parse_cells(first, 1), _parse_cells(second, -1)), _parse_width(first)
    )


def reconcile(
    first: str | Column,
    second: str | Column,
    first_digests: str | Column,
    second_digests: str | Column,
) -> Column:
    """Like ``diff_fingerprints``, but retry with sketches four times wider each time peeling fails.

    Only the retries read the texts' ``paragraph_digests``. Pass the expression if few pairs will need a retry, or a
    precomputed column if many will, to avoid splitting a text into paragraphs twice.
    """
    width = _parse_width(first)

    def try_decode(attempt_width: Column) -> Column:
        stored_entries = concat(_parse_cells(first, 1), _parse_cells(second, -1))
        rebuilt_entries = concat(
            _cell_entries(first_digests, 1, attempt_width),
            _cell_entries(second_digests, -1, attempt_width),
        )
        return _decode_by_peeling(
            when(attempt_width == width, stored_entries).otherwise(rebuilt_entries),
            attempt_width,
        )

    def try_next_width(previous: Column) -> Column:
        return let(coalesce(previous["width"] * _GROWTH, width), try_decode)

    return _iterate_until(
        "complete", lit(None).cast(_DIFF_SCHEMA), try_next_width, _ATTEMPTS
    )


def compare_snapshots(
    old: DataFrame,
    new: DataFrame,
    *,
    width: int = DEFAULT_WIDTH,
    splitter: ParagraphSplitter = filled_lines,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and the ``diff_fingerprints`` fields, always complete, for each document in both snapshots.

    Text is never shuffled: only fingerprints, and the digests of documents whose fingerprints failed to decode. Null
    ids never match. If an id has several texts, one is chosen deterministically. Other columns are not read, and an
    empty snapshot gives empty output.
    """
    snapshots = [
        df.select(col(id_column).alias("id"), col(text_column).alias("text"))
        for df in (old, new)
    ]

    def join_snapshots(dfs: list[DataFrame], value: Column) -> DataFrame:
        projected = (
            df.select("id", value.alias("value"), xxhash64("text").alias("draw"))
            for df in dfs
        )
        first, second = (
            df.groupBy("id").agg(min_by("value", "draw")) for df in projected
        )
        return first.toDF("id", "first").join(second.toDF("id", "second"), "id")

    fingerprint_pairs = join_snapshots(snapshots, fingerprint("text", width, splitter))
    diffs = materialize(
        fingerprint_pairs.select(
            "id", diff_fingerprints("first", "second").alias("found")
        )
    )
    failed_ids = diffs.filter("NOT found.complete").select("id")
    retry_snapshots = [
        lookup_join(df, failed_ids, ["id"], "left_semi", max_bytes=BROADCAST_BYTES)
        for df in snapshots
    ]
    wider_sketches = (sketch(name, width * _GROWTH) for name in ("first", "second"))
    reconciled = reconcile(*wider_sketches, "first", "second").alias("found")
    retried_diffs = join_snapshots(
        retry_snapshots, paragraph_digests("text", splitter)
    ).select("id", reconciled)
    return (
        diffs.filter("found.complete")
        .union(retried_diffs)
        .select(col("id").alias(id_column), "found.*")
    )


def _iterate_until(
    stop_field: str,
    initial_state: Column,
    step: Callable[[Column], Column],
    max_steps: int,
) -> Column:
    """Apply ``step`` to a struct until its ``stop_field`` is true. ``max_steps`` must be a multiple of four.

    A fold cannot exit early and copies its state at every element. Nesting two folds skips the no-op iterations a
    quarter at a time.
    """

    def fold(
        initial: Column, n_steps: int, step_fn: Callable[[Column], Column]
    ) -> Column:
        iterations = array_repeat(lit(0), n_steps)
        return aggregate(
            iterations,
            initial,
            lambda state, _: when(state[stop_field], state).otherwise(step_fn(state)),
        )

    return fold(initial_state, 4, lambda state: fold(state, max_steps // 4, step))


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _cell_indices(digest: Column, width: Column) -> list[Column]:
    return [
        pmod(xxhash64(lit(hash_index), digest), width) * _N_HASHES + hash_index
        for hash_index in range(_N_HASHES)
    ]


def _cell_entries(digests: str | Column, count: int, width: Column) -> Column:
    """Return the entries that add each digest ``count`` times to its three cells."""

    def build_entries(digest: Column) -> Column:
        fields = {
            "count": lit(count).cast("long"),
            "digests": digest,
            "checksums": _checksum(digest),
        }
        return array(
            *(record(cell=cell, **fields) for cell in _cell_indices(digest, width))
        )

    return flatten(transform(digests, build_entries))


def _parse_width(serialized: str | Column) -> Column:
    return substring_index(serialized, "/", 1).cast("long")


def _parse_cells(serialized: str | Column, sign: int) -> Column:
    def parse_cell(fields: Column) -> Column:
        cell, count, digests, checksums = (
            conv(fields[index], 16, -10).cast("long") for index in range(4)
        )
        return record(
            cell=cell, count=count * sign, digests=digests, checksums=checksums
        )

    cells = regexp_extract_all(serialized, lit("(?<=[/,])[^,]+"), 0)
    return transform(transform(cells, lambda cell: split(cell, ":")), parse_cell)


def _sum_by_cell(entries: Column) -> Column:
    """Sum the entries of each cell with a sort-based aggregation, and drop cells that sum to zero."""

    def add_entry(acc: Column, entry: Column) -> Column:
        xors = {
            field: acc[field].bitwiseXOR(entry[field])
            for field in ("digests", "checksums")
        }
        return record(cell=acc["cell"], count=acc["count"] + entry["count"], **xors)

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def sum_runs(run_starts: Column) -> Column:
            def sum_run(start: Column, run_index: Column) -> Column:
                last = (
                    coalesce(get(run_starts, run_index + 1), size(sorted_entries)) - 1
                )
                # A slice would copy the whole array for every run.
                remaining = transform(
                    sequence(start + 1, last), lambda index: sorted_entries[index]
                )
                return when(start == last, sorted_entries[start]).otherwise(
                    aggregate(remaining, sorted_entries[start], add_entry)
                )

            return transform(run_starts, sum_run)

        def mark_run_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry["cell"].eqNullSafe(get(sorted_entries, index - 1)["cell"]), index
            )

        return let(
            F.filter(
                transform(sorted_entries, mark_run_start),
                lambda index: index.isNotNull(),
            ),
            sum_runs,
        )

    return F.filter(let(sort_array(entries), aggregate_sorted), _is_nonzero_cell)


def _is_nonzero_cell(cell: Column) -> Column:
    return (cell["count"] != 0) | (cell["digests"] != 0) | (cell["checksums"] != 0)


def _is_pure_cell(cell: Column, *counts: int) -> Column:
    return cell["count"].isin(*counts) & (
        cell["checksums"] == _checksum(cell["digests"])
    )


def _subtract_digests(cells: Column, pure_digests: Column, width: Column) -> Column:
    """Remove ``pure_digests``, a pair of digest arrays for the first and second table, from the sorted ``cells``.

    Only packed integer keys are sorted. The upper 32 bits hold the cell index, and the lower 32 bits hold a digest's
    position in ``pure_digests``, or 0 for the cell itself. Each cell is thus followed by the digests to remove from it.
    """

    def extract_tag(key: Column) -> Column:
        return key.bitwiseAND((1 << 32) - 1).cast("int")

    def build_sort_keys(digests: Column, side: Column) -> Column:
        def pack_keys(digest: Column, index: Column) -> Column:
            tag = 2 * index + side + 1
            return array(
                *(shiftleft(cell, 32) + tag for cell in _cell_indices(digest, width))
            )

        return flatten(transform(digests, pack_keys))

    def subtract_sorted(keys: Column) -> Column:
        def subtract_digest(acc: Column, index: Column) -> Column:
            tag = extract_tag(keys[index]) - 1
            side = tag.bitwiseAND(1)
            digest = pure_digests[side][shiftright(tag, 1)]
            updated = record(
                cell=acc["cell"],
                count=acc["count"] + (2 * side - 1),
                digests=acc["digests"].bitwiseXOR(digest),
                checksums=acc["checksums"].bitwiseXOR(_checksum(digest)),
            )
            return when(shiftright(keys[index], 32) == acc["cell"], updated).otherwise(
                acc
            )

        def update_cells(run_starts: Column) -> Column:
            def update_cell(start: Column, run_index: Column) -> Column:
                cell = cells[run_index]
                last = coalesce(get(run_starts, run_index + 1), size(keys)) - 1
                return when(start == last, cell).otherwise(
                    aggregate(sequence(start + 1, last), cell, subtract_digest)
                )

            return transform(run_starts, update_cell)

        return let(
            F.filter(
                sequence(lit(0), size(keys) - 1),
                lambda index: extract_tag(keys[index]) == 0,
            ),
            update_cells,
        )

    cell_keys = transform(cells, lambda cell: shiftleft(cell["cell"], 32))
    return F.filter(
        let(
            sort_array(
                concat(cell_keys, flatten(transform(pure_digests, build_sort_keys)))
            ),
            subtract_sorted,
        ),
        _is_nonzero_cell,
    )


def _decode_by_peeling(entries: Column, width: Column) -> Column:
    """Decode the difference of two tables from the first table's entries and the second table's negated entries."""

    def get_pure_digests(cells: Column, count: int) -> Column:
        return array_distinct(
            F.filter(cells, lambda cell: _is_pure_cell(cell, count))["digests"]
        )

    def peel(state: Column) -> Column:
        # A pure cell is empty once its digest is removed, so only mixed cells need updating.
        def remove_pure_digests(classified: Column) -> Column:
            pure_digests = classified["lone"]
            mixed_cells = classified["mixed"]
            is_finished = (size(mixed_cells) == 0) | (
                size(mixed_cells) == size(state["cells"])
            )
            return record(
                cells=when(is_finished, mixed_cells).otherwise(
                    _subtract_digests(mixed_cells, pure_digests, width)
                ),
                first=concat(state["first"], pure_digests[0]),
                second=concat(state["second"], pure_digests[1]),
                stuck=is_finished,
            )

        pure_digests = array(
            get_pure_digests(state["cells"], 1), get_pure_digests(state["cells"], -1)
        )
        return let(
            record(
                lone=pure_digests,
                mixed=F.filter(
                    state["cells"], lambda cell: ~_is_pure_cell(cell, 1, -1)
                ),
            ),
            remove_pure_digests,
        )

    def decode(bound_entries: Column) -> Column:
        total_size = (
            aggregate(
                bound_entries["count"], lit(0.0), lambda acc, count: acc + F.abs(count)
            )
            / _N_HASHES
        )

        def build_result(state: Column) -> Column:
            is_complete = size(state["cells"]) == 0
            diff_size = size(state["first"]) + size(state["second"])
            similarity = when(diff_size == 0, 1.0).otherwise(
                (total_size - diff_size) / (total_size + diff_size)
            )
            diff_fields = {
                "only_first": sort_array(state["first"]),
                "only_second": sort_array(state["second"]),
            }
            return record(
                **diff_fields,
                likeness=when(is_complete, similarity),
                width=width,
                complete=is_complete,
            ).cast(_DIFF_SCHEMA)

        initial_state = record(
            cells=_sum_by_cell(bound_entries),
            first=array(),
            second=array(),
            stuck=lit(False),
        )
        return let(
            _iterate_until(
                "stuck",
                initial_state.cast(_PEELING_STATE_SCHEMA),
                peel,
                _PEELING_ROUNDS,
            ),
            build_result,
        )

    return let(entries, decode)
