"""Split a corpus into balanced shards along a Hilbert curve, enabling data skipping on several columns.

Each dimension is quantised into order-preserving, roughly equal-frequency bins. Consecutive cells on the curve are
always adjacent, so a contiguous range of Hilbert indices has a compact bounding box, whereas a lexicographic sort
would only cluster its first column. Uses only built-in Spark functions (no UDFs).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    getbit,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from sporeprint.llm.columns import let, null_to_empty, record
from sporeprint.workspace import materialize

ROW_OVERHEAD_BYTES = 16
MAX_DIMENSIONS = 8


def stored_size(text: str | Column) -> Column:
    """Return a row's size in bytes: the UTF-8 length of its text (0 if null) plus a fixed overhead."""
    return octet_length(null_to_empty(text)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    weight: Column | None = None,
    ties: Sequence[str | Column] = ("doc_id",),
    bits: int = 7,
) -> DataFrame:
    """Add ``curve`` (Hilbert index), ``shard`` (0-based) and ``slot`` (contiguous 0-based position in the shard).

    ``dimensions`` are numeric, string or temporal columns, each split into 2 ** ``bits`` equal-frequency bins, nulls
    first. Rows in the same cell are ordered by the tie-breakers in ``ties`` and may span shards, so shards stay
    balanced even if a third of the rows are identical. Shard row counts differ by at most one. Given a ``weight``, such
    as ``stored_size("text")``, each shard's weight is instead within one row's weight of the mean. The minimum row
    weight is 1.

    The result is independent of input order, except that rows with equal dimensions and tie-breakers may swap
    positions. All rows are preserved, empty input gives empty output, and existing columns named like an added column
    are overwritten. Rows are shuffled once, regardless of text length, and are returned in Hilbert order.
    """
    if (
        n_shards < 1
        or not 1 <= len(dimensions) <= MAX_DIMENSIONS
        or not 1 <= bits <= min(16, 63 // len(dimensions))
    ):
        raise ValueError(
            f"Give a shard, 1 to {MAX_DIMENSIONS} dimensions, and up to 16 bits each and 63 in all."
        )
    sort_keys = {
        f"tie_{i}": col(key) if isinstance(key, str) else key
        for i, key in enumerate(ties)
    }
    # The input partition id acts as a salt, so range partitioning can split even identical rows.
    sort_keys |= {"values": struct(*dimensions), "lane": spark_partition_id()}
    keyed_df = docs.select(
        struct("*").alias("row"),
        hilbert_index(_quantise_dimensions(docs, dimensions, bits), bits).alias(
            "curve"
        ),
        greatest(lit(weight), lit(1)).cast("long").alias("weight"),
        *(value.alias(name) for name, value in sort_keys.items()),
    )
    sorted_df = _sort_with_cumulative_weight(keyed_df, ["curve", *sort_keys])
    ((shard_starts, shard_ids),) = _bucket_lower_bounds(
        _assign_weighted_buckets(sorted_df, n_shards), ["place"]
    )
    bucketed_df = sorted_df.withColumn(
        "found", _binary_search_floor(shard_starts, col("place"), n_shards)
    )
    new_columns = {
        "curve": col("curve"),
        "shard": get(shard_ids, "found"),
        "slot": col("place") - get(shard_starts, "found"),
    }
    output_row = reduce(
        lambda row, name: row.withField(name, new_columns[name]),
        new_columns,
        col("row"),
    )
    return bucketed_df.select(output_row.alias("row")).select("row.*")


def write_shards(
    sharded_df: DataFrame, path: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory without reshuffling it, and return the manifest.

    ``rows`` is partitioned by shard. ``manifest`` holds each shard's ``n_rows`` and its per-dimension minimum
    (``low``) and maximum (``high``).
    """
    if sharded_df.isEmpty():
        sharded_df.drop("shard").write.parquet(f"{path}/rows/shard=0")
    else:
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(f"{path}/rows")
    low, high = (
        struct(*(agg_fn(name).alias(name) for name in dimensions))
        for agg_fn in (F.min, F.max)
    )
    by_shard = sharded_df.sparkSession.read.parquet(f"{path}/rows").groupBy("shard")
    by_shard.agg(
        count("*").alias("n_rows"), low.alias("low"), high.alias("high")
    ).write.parquet(f"{path}/manifest")
    return sharded_df.sparkSession.read.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple[object, object]]
) -> DataFrame:
    """Read the rows whose dimensions lie within the inclusive ``bounds``, using the manifest to prune shards."""
    manifest_df, rows_df = (
        spark.read.parquet(f"{path}/{name}") for name in ("manifest", "rows")
    )
    for name, (low, high) in bounds.items():
        manifest_df = manifest_df.filter(
            (col("high")[name] >= low) & (col("low")[name] <= high)
        )
        rows_df = rows_df.filter(col(name).between(low, high))
    return rows_df.filter(
        col("shard").isin([row.shard for row in manifest_df.select("shard").collect()])
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates have ``bits`` bits each (Hamilton, 2006).

    Starting at the most significant bit, the point's corner of the current hypercube is reflected and rotated into the
    frame in which the curve visits the corners in Gray code order. Its rank in that order is the next digit of the
    index, and determines the entry point and exit axis of the corner's subcube.
    """
    n = len(coordinates)
    gray_codes = [rank ^ rank >> 1 for rank in range(1 << n)]
    rank_lookup = lit([gray_codes.index(corner) for corner in range(1 << n)])
    entry_lookup = lit([gray_codes[max(rank - 1, 0) & ~1] for rank in range(1 << n)])
    # The axis is the Gray code bit that flips after the nearest odd rank at or below this one.
    odd_ranks = [max((rank - 1) | 1, 0) for rank in range(1 << n)]
    rotation_lookup = lit([(rank ^ rank + 1).bit_length() for rank in odd_ranks])

    def rotate_right(corner: Column, shift: Column) -> Column:
        return call_function("shiftright", corner * ((1 << n) + 1), shift) % (1 << n)

    def encode_point(point: Column) -> Column:
        def process_bit(state: Column, bit: Column) -> Column:
            def next_state(rank: Column) -> Column:
                return record(
                    index=state["index"] * (1 << n) + rank,
                    entry=state["entry"].bitwiseXOR(
                        rotate_right(entry_lookup[rank], n - state["turn"])
                    ),
                    turn=(state["turn"] + rotation_lookup[rank]) % n,
                )

            corner = sum(
                getbit(point[axis], bit).cast("int") * (1 << axis) for axis in range(n)
            )
            return let(
                rank_lookup[
                    rotate_right(corner.bitwiseXOR(state["entry"]), state["turn"])
                ],
                next_state,
            )

        initial_state = record(index=lit(0).cast("long"), entry=lit(0), turn=lit(0))
        return aggregate(
            sequence(lit(bits - 1), lit(0)),
            initial_state,
            process_bit,
            lambda state: state["index"],
        )

    return let(array(*coordinates), encode_point)


def _quantise_dimensions(
    docs: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Return a bin index expression per dimension. All dimensions' distinct values are counted and binned in one pass."""
    value_columns = [f"value_{axis}" for axis in range(len(dimensions))]
    n_bins = 1 << bits
    exploded_df = (
        docs.select(*dimensions)
        .toDF(*value_columns)
        .withColumn("axis", explode(lit(value_columns)))
    )
    axis_values = (
        when(col("axis") == name, col(name)).alias(name) for name in value_columns
    )
    counts_df = exploded_df.groupBy("axis", *axis_values).agg(
        count("*").alias("weight")
    )
    # Every dimension has the same total weight, so each gets its own contiguous range of buckets.
    bin_lookups = _bucket_lower_bounds(
        _assign_weighted_buckets(
            _sort_with_cumulative_weight(counts_df, ["axis", *value_columns]),
            len(value_columns) * n_bins,
        ),
        value_columns,
    )
    return [
        coalesce(
            get(bucket_ids, _binary_search_floor(lower_bounds, col(name), n_bins))
            % n_bins,
            lit(0),
        )
        for name, (lower_bounds, bucket_ids) in zip(dimensions, bin_lookups)
    ]


def _sort_with_cumulative_weight(
    df: DataFrame, sort_columns: Sequence[str]
) -> DataFrame:
    """Sort rows and add their global index (``place``), the ``total`` weight and the weight ``before`` their partition."""
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    # Range partition boundaries are resampled on every evaluation, so materialize the rows before counting them.
    materialized_df = materialize(
        sorted_df.withColumns(
            {"slice": spark_partition_id(), "seq": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.orderBy("slice")
    offsets_df = materialized_df.groupBy("slice").agg(
        (F.sum(count("*")).over(cumulative_window) - 1 - F.max("seq")).alias("shift"),
        (F.sum(F.sum("weight")).over(cumulative_window) - F.sum("weight")).alias(
            "before"
        ),
        F.sum(F.sum("weight")).over(Window.partitionBy()).alias("total"),
    )
    # The offsets have only one row per shuffle partition, so they are safe to broadcast.
    return materialized_df.join(broadcast(offsets_df), "slice").withColumn(
        "place", col("seq") + col("shift")
    )


def _assign_weighted_buckets(sorted_df: DataFrame, n_buckets: int) -> DataFrame:
    """Add ``run``, the index of the equal-weight bucket that contains the midpoint of the row's weight interval."""
    cumulative_weight = col("before") + F.sum("weight").over(
        Window.partitionBy("slice").orderBy("seq")
    )
    doubled_midpoint = (2 * cumulative_weight - col("weight")).cast("decimal(20, 0)")
    return sorted_df.withColumn(
        "run",
        call_function("div", doubled_midpoint * n_buckets, 2 * col("total")).cast(
            "int"
        ),
    )


def _bucket_lower_bounds(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[Column, Column]]:
    """Return two constant arrays per column: its minimum in each bucket with a non-null value, and those bucket ids."""
    minimums_df = df.groupBy("run").agg(*(F.min(name).alias(name) for name in columns))
    sorted_bounds = (
        sort_array(collect_list(when(isnotnull(name), struct("run", name))))
        for name in columns
    )
    lookups = (
        from_json(lit(bounds_json), ArrayType(minimums_df.select("run", name).schema))
        for name, bounds_json in zip(
            columns, minimums_df.agg(*map(to_json, sorted_bounds)).first()
        )
    )
    return [(lookup[name], lookup["run"]) for name, lookup in zip(columns, lookups)]


def _binary_search_floor(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Binary search for the index of the last element that is at most ``value``; return -1 if there is none."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(
        lit([1 << bit for bit in reversed(range(max_size.bit_length()))]),
        lit(-1),
        advance,
    )
