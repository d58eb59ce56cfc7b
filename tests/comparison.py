"""Helpers for comparing a job's result with its reference SQL."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb

from sporeprint.operators import pictures

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def run_sql(folder, sql):
    """Run a DuckDB query over the Parquet tables in ``folder``; return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return [
            (name, _to_spark_type(str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ], result.fetchall()


def fetch_sql_rows(folder, sql):
    return run_sql(folder, sql)[1]


def assert_matches_sql(df, folder, sql):
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing doubles with a small tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def as_cluster(spark, shared):
    """The local session reports a cluster's master, and the plain path ``shared`` as its ``spark.checkpoint.dir``."""
    with (
        patch.object(spark.sparkContext, "master", "yarn"),
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.checkpoint.dir": str(shared)}),
    ):
        yield


@contextmanager
def on_remote_storage(spark, folder):
    """A new session whose ``spark.checkpoint.dir`` is ``folder``, under a URI that only that session can open."""
    session = spark.newSession()
    mount_table = uuid.uuid4().hex
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", folder.as_uri()
    )
    with as_cluster(session, f"viewfs://{mount_table}/shared"):
        yield session


@contextmanager
def picture_rows_below(max_bytes):
    """Assert that image operators called in the block pass only rows smaller than ``max_bytes`` to Python."""
    with patch.object(pictures, "flat_map_rows", wraps=pictures.flat_map_rows) as spy:
        yield
    input_tables = [
        call.args[0].select(call.kwargs["using"]).toArrow()
        for call in spy.call_args_list
    ]
    assert (
        max(
            table.slice(i, 1).nbytes
            for table in input_tables
            for i in range(len(table))
        )
        < max_bytes
    )


def _to_spark_type(dtype):
    return (
        f"array<{_to_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype.lower())
    )


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, (float, list))]


def _values_match(got, wanted):
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
