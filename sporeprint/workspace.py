"""Helpers for the shared checkpoint directory, where intermediate results survive executor loss."""

from __future__ import annotations

import logging
import reprlib
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sporeprint.sources.locations import (
    Location,
    PathLike,
    resolve_location,
    generate_unique_name,
)

log = logging.getLogger("sporeprint")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sporeprint-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, which is far smaller for many narrow rows and allows column pruning."""
    path = f"{get_checkpoint_dir(df.sparkSession)}/rows-{generate_unique_name()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def resolve_output_dir(
    spark: SparkSession, output_dir: PathLike | None, job_name: str
) -> Location:
    """Return ``output_dir`` as a location if given, otherwise a unique path under the checkpoint directory."""
    if output_dir is not None:
        return resolve_location(spark, output_dir)
    return (
        resolve_location(spark, get_checkpoint_dir(spark), is_shared=True)
        / f"{job_name}-{generate_unique_name()}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Create a temporary directory under the checkpoint directory and delete it on exit."""
    scratch_dir = resolve_output_dir(spark, None, purpose)
    scratch_dir.make_folder()
    try:
        yield scratch_dir
    finally:
        scratch_dir.filesystem.delete_dir(scratch_dir.path)


def report(output_dir: Location, **metrics: object) -> None:
    """Log a job's summary metrics and write them to ``report.json`` in its output directory."""
    log.info(
        "%s: %s",
        output_dir.uri,
        ", ".join(f"{name}={reprlib.repr(value)}" for name, value in metrics.items()),
    )
    (output_dir / "report.json").write_json(metrics)
