"""Helpers for reading tables as streams and writing micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sporeprint.sources.catalog import Inputs, resolve_table_source
from sporeprint.sources.change_log import ChangeLog
from sporeprint.sources.locations import Location
from sporeprint.sources.tables import Table
from sporeprint.workspace import create_local_df

# Per-URL or per-sample state is too large for the heap, so use RocksDB unless the session overrides it.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Execution settings for a streaming query.

    files_per_batch: maximum number of new files read from a table per micro-batch.
    follow: keep waiting for new files instead of stopping once the available ones are processed.
    compact_every: number of same-size output directories that triggers their compaction into one.
    """

    files_per_batch: int = 1000
    follow: bool = False
    compact_every: int = 16


def read_stream(
    spark: SparkSession, data: Inputs, name: str, config: StreamConfig
) -> DataFrame:
    """Read a Parquet table as a file stream. A streaming DataFrame passed in ``data`` is returned unchanged."""
    source = resolve_table_source(spark, data, name)
    if isinstance(source, DataFrame):
        return source
    # The file source requires a directory or a glob, so a single file is read through a glob that matches only it.
    path = (
        f"{source.parent.pattern}/{{{source.name}}}"
        if source.is_file()
        else source.pattern
    )
    reader = spark.readStream.schema(Table(spark, source).read().schema)
    return reader.options(
        maxFilesPerTrigger=config.files_per_batch, recursiveFileLookup=True
    ).parquet(path)


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key, from the first micro-batch that contains the key.

    Spark's streaming deduplication shuffles every row, so each Arrow batch is deduplicated locally first. A hot key
    with a third of all rows then sends only one row per batch to its state partition.
    """
    keys = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(range(len(batch)), pa.int32())
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )["row_min"]
            yield batch.take(first_indices.combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def write_append_stream(
    stream: DataFrame, location: Location, config: StreamConfig
) -> DataFrame:
    """Write a stream in append mode to Spark's transactional Parquet sink and return the resulting table."""
    _run_query(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", location.uri),
        location,
        config,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(location.uri)


def write_change_log(
    stream: DataFrame,
    change_log: ChangeLog,
    config: StreamConfig,
    transform: Callable[[DataFrame, int], DataFrame] = lambda df, _: df,
) -> DataFrame:
    """Write a stream in update mode to a change log and return the log's rows.

    ``transform(batch_df, batch_id)`` returns the rows to upsert for a micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= change_log.next_batch:
            change_log.write(
                transform(batch_df, batch_id), batch_id, config.compact_every
            )
        else:
            # This batch was written before a crash, but Spark must still evaluate it to update the state store.
            batch_df.write.format("noop").mode("append").save()

    spark = stream.sparkSession
    _run_query(
        spark,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        change_log.location,
        config,
    )
    return (
        change_log.read()
        if change_log.folders
        else transform(create_local_df(spark, [], stream.schema.toDDL()), 0)
    )


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    location: Location,
    config: StreamConfig,
) -> None:
    writer = writer.option("checkpointLocation", f"{location.uri}_checkpoint")
    defaults = {
        name: value
        for name, value in _STATE_STORE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    # A query copies the session config when it starts, so the defaults can be unset right afterwards.
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        query = (writer if config.follow else writer.trigger(availableNow=True)).start()
    finally:
        for name in defaults:
            spark.conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()
