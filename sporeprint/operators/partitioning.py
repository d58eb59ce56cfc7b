"""Explicit partitioning for work whose requirements the Spark optimizer cannot infer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the session's number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def colocate_by_key(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Shuffle so that rows with the same ``key`` share a partition, using ``num_partitions`` partitions if given.

    ``repartition(key)`` does not guarantee that. After a join on the key, Spark removes it as redundant, and AQE may
    then split or broadcast that join. No join is partitioned by the key's hash, so this shuffle is never removed.
    """
    return (
        df.repartition(num_partitions, xxhash64(key))
        if num_partitions
        else df.repartition(xxhash64(key))
    )


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition a freshly scanned DataFrame by a unique ``key`` if it has too few input splits to use all cores.

    A large input already has enough splits and is returned unchanged, so its payload is never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if (
        num_splits > num_cores
        or not 0 < min(num_splits, len(df.inputFiles())) < num_cores
    ):
        return df
    return df.repartition(num_cores, key)
