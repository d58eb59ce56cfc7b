"""Read, write and distribute network checkpoints, stored as rows in the ``head_weights`` schema."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, size

from sporeprint.learning.network import Network
from sporeprint.sources.catalog import Inputs, read_table
from sporeprint.sources.locations import Location, PathLike, resolve_location
from sporeprint.workspace import resolve_output_dir

# Called inside a task; returns the networks keyed and sorted by checkpoint name.
CheckpointLoader = Callable[[], dict[str, Network]]

MAX_BROADCAST_ROWS = 20_000
BROADCAST_BYTES = 64 << 20


def distribute_checkpoints(
    head_weights: DataFrame,
    name: str | None = None,
    *,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> CheckpointLoader:
    """Make all checkpoints in a table, or only the one called ``name``, available to tasks.

    Weights within the row and byte limits are broadcast. Larger ones are written to shared storage and read
    by each task.
    """
    spark = head_weights.sparkSession
    selected_df = (
        head_weights
        if name is None
        else head_weights.filter(col("checkpoint_name") == name)
    )
    n_rows, n_bytes = selected_df.agg(
        count("*"), F.sum(4 * size("weights") + octet_length("class_name"))
    ).first()
    if name is not None and not n_rows:
        raise LookupError(f"There is no checkpoint named {name!r}")
    if n_rows <= max_rows and (n_bytes or 0) <= BROADCAST_BYTES:
        broadcast_rows = spark.sparkContext.broadcast(selected_df.toArrow())
        return lambda: _networks_from_rows(broadcast_rows.value)
    staging_dir = resolve_output_dir(spark, None, "checkpoints")
    selected_df.write.parquet(staging_dir.uri)
    return make_checkpoint_loader(staging_dir)


def make_checkpoint_loader(location: Location) -> CheckpointLoader:
    """Return a loader for the checkpoints in a Parquet file or directory that is accessible to tasks."""
    return lambda: _networks_from_rows(
        pq.read_table(location.path, filesystem=location.filesystem)
    )


def read_network(spark: SparkSession, path: PathLike) -> Network:
    location = resolve_location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"There is no checkpoint at {location.uri}")
    networks = make_checkpoint_loader(location)()
    if len(networks) != 1:
        raise ValueError(
            f"{location.uri} should hold one checkpoint, not {len(networks)}"
        )
    return networks.popitem()[1]


def resolve_checkpoint_file(
    spark: SparkSession,
    data: Inputs,
    table: str,
    name: str,
    file: PathLike | None,
    output_dir: Location,
) -> Location:
    """Resolve ``file`` if given; otherwise export checkpoint ``name`` from ``table`` to a file in ``output_dir``."""
    if file is not None:
        return resolve_location(spark, file)
    return write_network(
        distribute_checkpoints(read_table(spark, data, table), name)()[name],
        output_dir,
        name,
    )


def write_network(network: Network, output_dir: Location, name: str) -> Location:
    file = output_dir / f"{name}.parquet"
    with file.writer() as stream:
        pq.write_table(network.to_rows(name), stream)
    return file


def _networks_from_rows(rows: pa.Table) -> dict[str, Network]:
    names = sorted(pc.unique(rows["checkpoint_name"]).to_pylist())
    return {
        name: Network.from_rows(rows.filter(pc.equal(rows["checkpoint_name"], name)))
        for name in names
    }
