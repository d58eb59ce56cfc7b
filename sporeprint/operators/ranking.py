"""Order-dependent operators, such as first rows, row numbers and running totals, for groups of any size.

A plain window sends a whole group to one task. These operators either reduce groups before the shuffle or
process a group in slices and then combine one summary row per slice. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from sporeprint.workspace import materialize

SortOrder = Sequence[str | Column]


def keep_first_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str | Column,
    **aggregates: Column,
) -> DataFrame:
    """Return each group's row with the lowest ``order_by`` value, plus named ``aggregates`` over the whole group.

    Rows of a group that tie on ``order_by`` must be identical. This is an aggregation, so it combines map-side.
    """
    agg_exprs = {
        name: min_by(name, order_by) for name in df.columns if name not in group_cols
    } | aggregates
    return df.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows in the total order ``order_by``, ranked from 1 in ``rank_col``."""
    # Up to this threshold, Spark already applies the per-group limit map-side.
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked = with_row_numbers(df, group_cols, order_by, rank_col, start=1)
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    *,
    start: int = 0,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group in the total order ``order_by``, using a distributed sort.

    ``totals`` adds columns that hold the sum of an expression over the row's group.
    """
    sort_keys = [*group_cols, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range boundaries are resampled on every evaluation, so materialize the sorted rows before reusing them.
    position_cols = {
        "_slice": spark_partition_id(),
        "_seq": monotonically_increasing_id(),
    }
    sliced = materialize(sorted_df.withColumns(position_cols))
    return number_sorted_slices(
        sliced, group_cols, output_col, start=start, totals=totals
    )


def number_sorted_slices(
    sliced: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    *,
    start: int = 0,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add row numbers to rows that are ordered by ``_slice`` and have consecutive ``_seq`` values within each slice."""
    totals = totals or {}
    keys = [*group_cols, "_slice"]
    group_window = Window.partitionBy(*group_cols)
    slice_stats = sliced.groupBy(*keys).agg(
        count("*").alias("_rows"),
        F.max("_seq").alias("_last"),
        *(F.sum(expr).alias(total_col) for total_col, expr in totals.items()),
    )
    offsets = slice_stats.select(
        *keys,
        (
            F.sum("_rows").over(group_window.orderBy("_slice"))
            + (start - 1)
            - col("_last")
        ).alias("_shift"),
        *(F.sum(total_col).over(group_window).alias(total_col) for total_col in totals),
    )
    return (
        sliced.join(offsets, keys)
        .withColumn(output_col, col("_seq") + col("_shift"))
        .drop("_slice", "_seq", "_shift")
    )


@dataclass(frozen=True)
class OrderedSeries:
    """Cumulative aggregates over groups ordered by an integer ``step`` unique within each, such as the epochs of runs.

    If ``is_long`` is false, every group fits in one slice of steps and a plain window is used. Otherwise groups are split
    into slices; with 32-bit steps, neither a slice nor a group's list of slices exceeds 65,536 rows. If the rows are
    already in bounded slices, ``slices`` names the columns that order them, and ``step`` is the position within a slice.
    """

    group: Sequence[str]
    step: str
    is_long: bool
    steps_per_slice: int = 1 << 16
    slices: Sequence[str] = ()

    @classmethod
    def measured(
        cls, df: DataFrame, group_cols: Sequence[str], step_col: str
    ) -> OrderedSeries:
        """Create a series, inferring ``is_long`` from the range of steps in ``df``. This scans the step column."""
        min_step, max_step = df.agg(F.min(step_col), F.max(step_col)).first()
        return cls(
            group_cols,
            step_col,
            min_step is not None and max_step - min_step >= cls.steps_per_slice,
        )

    def running(
        self, df: DataFrame, agg_fn: Callable[[str], Column], **values: str | Column
    ) -> DataFrame:
        """Add the running ``F.sum``, ``F.min`` or ``F.max`` of each named value per group, including the current row."""
        return self._folded(df, agg_fn, values, Window.currentRow)

    def preceding(
        self, df: DataFrame, agg_fn: Callable[[str], Column], **values: str | Column
    ) -> DataFrame:
        """Like :meth:`running`, but excluding the current row, so the result is null in a group's first row."""
        return self._folded(df, agg_fn, values, -1)

    def _folded(
        self,
        df: DataFrame,
        agg_fn: Callable,
        values: Mapping[str, str | Column],
        frame_end: int,
    ) -> DataFrame:
        df = df.withColumns(
            {name: col(v) if isinstance(v, str) else v for name, v in values.items()}
        )

        def apply_window(
            input_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], end: int
        ) -> DataFrame:
            window = (
                Window.partitionBy(*keys)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, end)
            )
            return input_df.withColumns(
                {name: agg_fn(name).over(window) for name in values}
            )

        if not self.is_long:
            return apply_window(df, self.group, [*self.slices, self.step], frame_end)
        slice_cols = self.slices or ["_slice"]
        keys = [*self.group, *slice_cols]
        sliced = materialize(
            df.withColumn("_slice", floor(col(self.step) / self.steps_per_slice))
        )
        summaries = sliced.groupBy(*keys).agg(
            *(agg_fn(name).alias(name) for name in values)
        )
        # Seed each slice with a leading null-step row that holds the aggregate of all preceding slices.
        seeded = sliced.unionByName(
            apply_window(summaries, self.group, slice_cols, -1),
            allowMissingColumns=True,
        )
        return (
            apply_window(seeded, keys, [self.step], frame_end)
            .filter(isnotnull(self.step))
            .drop("_slice")
        )
