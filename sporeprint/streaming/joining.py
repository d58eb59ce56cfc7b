"""A stream-stream inner join that adapts to key skew.

Spark's built-in stream-stream join permanently assigns each key to one state partition. Here, state is stored in a
table sorted by join key, and each micro-batch is planned separately: it reads the key ranges that the batch
references, counts their rows, and salts the current hot keys to spread them across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit

from sporeprint.operators.joins import (
    two_sided_salted_join,
    find_hot_keys,
    is_broadcastable,
)
from sporeprint.sources.change_log import ChangeLog
from sporeprint.workspace import materialize

_MAX_KEY_RANGES = 32
# Salt buckets are hash-partitioned, so several small buckets balance better than one task-sized bucket.
_SALT_BUCKET_FACTOR = 8


def join_micro_batch(
    batch_df: DataFrame,
    batch_id: int,
    state_table: ChangeLog,
    key: str,
    side_columns: Sequence[Sequence[str]],
    compact_every: int,
) -> DataFrame:
    """Return a micro-batch's new join matches and append its rows to ``state_table``. Replays are idempotent.

    ``batch_df`` contains rows from both streams with an integer join ``key``. ``side_columns`` lists each stream's
    other columns, the first of which is a row ID that is null in the other stream's rows.
    """
    all_rows = new_rows = materialize(
        batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
    )
    if key_predicate := _build_key_range_predicate(new_rows, key):
        if (state_df := state_table.read()) is not None:
            prior_rows = state_df.filter(col("batch_id") < batch_id).filter(
                key_predicate
            )
            batch_keys = new_rows.select(key)
            prior_rows = (
                prior_rows.join(broadcast(batch_keys), key, "left_semi")
                if is_broadcastable(batch_keys)
                else prior_rows
            )
            all_rows = new_rows.unionByName(materialize(prior_rows))
        state_table.write(new_rows.sortWithinPartitions(key), batch_id, compact_every)

    row_id_cols = tuple(side[0] for side in side_columns)
    salt_count_cols, with_salt_counts = [
        f"{row_id_col}_lanes" for row_id_col in row_id_cols
    ], all_rows
    for row_id_col, salt_count_col in zip(row_id_cols, salt_count_cols):
        hot_keys = find_hot_keys(all_rows.filter(isnotnull(row_id_col)), key).select(
            "key", col("lanes") * _SALT_BUCKET_FACTOR
        )
        with_salt_counts = with_salt_counts.join(
            broadcast(hot_keys.toDF(key, salt_count_col)), key, "left"
        )
    with_salt_counts = with_salt_counts.fillna(1, salt_count_cols)
    left, right = (
        with_salt_counts.filter(isnotnull(side[0])).select(
            key, *side, *salt_count_cols, "batch_id"
        )
        for side in side_columns
    )
    is_new = col("batch_id") == batch_id
    join_inputs = (left.filter(is_new), right), (
        left.filter(~is_new),
        right.filter(is_new),
    )
    joined_dfs = (
        two_sided_salted_join(
            *inputs, [key], row_id_cols, tuple(map(col, salt_count_cols))
        )
        for inputs in join_inputs
    )
    return reduce(
        DataFrame.union,
        (df.select(key, *side_columns[0], *side_columns[1]) for df in joined_dfs),
    )


def _build_key_range_predicate(df: DataFrame, key: str) -> str:
    """Return a predicate of a few ranges covering all keys, for Parquet pushdown, or "" if ``df`` is empty."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return ""
    key_ranges = df.groupBy(
        expr(f"{key} DIV {(max_key - min_key) // _MAX_KEY_RANGES + 1}")
    ).agg(F.min(key), F.max(key))
    return " OR ".join(
        f"({key} >= {low} AND {key} <= {high})"
        for _, low, high in sorted(key_ranges.collect())
    )
