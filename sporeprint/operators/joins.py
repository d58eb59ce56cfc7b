"""Skew-resistant joins, for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from sporeprint.operators.partitioning import get_parallelism
from sporeprint.workspace import materialize

BROADCAST_BYTES = 64 << 20

_ROWS_PER_SALT_BUCKET = 256
_SALT_BUCKETS_PER_TASK = 4


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    lanes: int = 16,
) -> DataFrame:
    """Join ``facts`` to a much smaller ``lookup`` table, spreading each key's facts over ``lanes`` salt buckets.

    The lookup table is replicated once per bucket, and the salt is a hash of the fact column ``spread_by``. ``how``
    must not preserve unmatched lookup rows. Adaptive query execution (AQE) can still broadcast a lookup table
    that turns out to be small, or split a bucket that turns out to be large.
    """
    salted = facts.withColumn("_lane", _hash_salt(lanes, spread_by))
    replicated = lookup.withColumn("_lane", _explode_salts(lanes))
    return salted.join(replicated, [*on, "_lane"], how).drop("_lane")


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the most frequent values of a column as ``key``, each with its number of salt buckets as ``lanes``.

    There is at most one hot key per task, so the result can be broadcast, and any other key holds less than one
    task's share of the rows.
    """
    num_tasks = get_parallelism(df.sparkSession)
    counts = (
        df.groupBy(col(key).alias("key"))
        .count()
        .filter(col("count") > _ROWS_PER_SALT_BUCKET)
    )
    num_buckets = least(
        ceil(col("count") / _ROWS_PER_SALT_BUCKET),
        lit(_SALT_BUCKETS_PER_TASK * num_tasks),
    ).cast("int")
    return materialize(
        counts.orderBy(desc("count"), "key")
        .limit(num_tasks)
        .select("key", num_buckets.alias("lanes"))
    )


def salted_hot_key_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like :func:`salted_join` for a lookup table of any size: count the facts first and salt only the hot keys.

    This also splits keys whose rows are too small, or compress too well, for AQE to detect the skew. The salt is
    derived from the fact's partition ID, which is stable across task retries and separates even identical rows.
    """
    salt_col = unique_column_name(facts, "_lane")
    hot_keys = broadcast(find_hot_keys(facts, key).toDF(key, salt_col))
    num_buckets = coalesce(salt_col, lit(1))
    salted = facts.join(hot_keys, key, "left").withColumn(
        salt_col, _hash_salt(num_buckets, spark_partition_id())
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        salt_col, _explode_salts(num_buckets)
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_ids: tuple[str, str],
    lanes: tuple[Column, Column],
) -> DataFrame:
    """Inner join on keys that may be hot on either side, where a few small rows can produce a very large output.

    ``lanes`` gives each side's number of salt buckets as an expression of the key. Each side is salted by its row
    ID and replicated for every bucket of the other side, so each pair of rows matches in exactly one pair of buckets.
    """
    left = left.withColumn("_row", _hash_salt(lanes[0], row_ids[0])).withColumn(
        "_column", _explode_salts(lanes[1])
    )
    right = right.withColumn("_column", _hash_salt(lanes[1], row_ids[1])).withColumn(
        "_row", _explode_salts(lanes[0])
    )
    join_keys = [*on, "_row", "_column"]
    num_tasks = get_parallelism(left.sparkSession)
    return (
        left.repartition(num_tasks, *join_keys)
        .join(right.repartition(num_tasks, *join_keys), join_keys)
        .drop("_row", "_column")
    )


def adaptive_skew_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a per-key aggregate that is too large to replicate.

    AQE splits a skewed partition only if both sides come directly from a shuffle, but an aggregate on the
    join key would reuse its existing partitioning. A single salt bucket replicates nothing and changes the
    join key just enough to force that shuffle.
    """
    return salted_join(facts, lookup, on, how, spread_by=on[0], lanes=1)


def is_broadcastable(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    row_bytes = octet_length(struct("*").cast("string")) + 16 * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Measure a materialized table and hint a broadcast join up to ``max_bytes``, or a sort-merge join above that."""
    return broadcast(df) if is_broadcastable(df, max_bytes) else df.hint("merge")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join large ``facts``, such as images, to ``lookup``, which is materialized eagerly and broadcast if small.

    Broadcasting avoids shuffling the facts. Otherwise both sides come directly from a shuffle, so AQE can split
    hot keys.
    """
    return facts.join(broadcast_if_small(materialize(lookup), max_bytes), list(on), how)


def apply_bloom_filter(
    facts: DataFrame, keys: DataFrame, key: str, n_words: int = 1 << 21
) -> DataFrame:
    """Filter large ``facts`` to those whose ``key`` may be in ``keys``, without shuffling the facts.

    Any number of keys is aggregated into a blocked Bloom filter of at most ``n_words`` rows, which is broadcast. The
    default gives a 2% false positive rate at ten million keys. More keys raise it, but there are no false negatives.
    """
    word_col, mask_col = (
        unique_column_name(facts, name) for name in ("_word", "_mask")
    )
    word_idx = pmod(xxhash64(key), lit(n_words))
    bits = expr(
        " | ".join(f"shiftleft(1L, hash({seed}, `{key}`) & 63)" for seed in range(3))
    )
    bloom_filter = materialize(
        keys.groupBy(word_idx.alias(word_col)).agg(bit_or(bits).alias(mask_col))
    )
    return facts.join(
        broadcast(bloom_filter),
        (word_idx == col(word_col)) & (col(mask_col).bitwiseAND(bits) == bits),
        "left_semi",
    )


def build_name_pairs(
    df: DataFrame, name_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Return every pair of distinct values of ``name_col``, with the lower value in ``first_col``.

    Intended for the handful of dataset or checkpoint names that a report compares, never for their contents.
    """
    names = df.agg(sort_array(collect_set(name_col)).alias("names"))
    later_names = F.slice("names", col("place") + 2, size("names"))
    exploded = names.select("names", posexplode("names").alias("place", first_col))
    return exploded.select(first_col, explode(later_names).alias(second_col))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def _hash_salt(lanes: int | Column, spread_by: str | Column) -> Column:
    # A non-nullable salt needs no null check, so an inner and an outer join can reuse the same shuffle.
    return coalesce(pmod(xxhash64(spread_by), lit(lanes)).cast("int"), lit(0))


def _explode_salts(lanes: int | Column) -> Column:
    return explode(sequence(lit(0), lit(lanes - 1)))
