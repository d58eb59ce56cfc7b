"""Check that each job with a reference SQL query of the same name returns the same rows and column types."""

import importlib
import importlib.util

import numpy as np
import pyarrow.parquet as pq
import pytest

from sporeprint.cli import JOBS
from tests.builders import TABLE_NAMES
from tests.comparison import assert_matches_sql, settings

# Disable automatic broadcast joins and make AQE treat nearly every partition as skewed.
FORCE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
}


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(scope="module")
def scattered(small, tmp_path_factory):
    """Return a data directory in which each table's rows are shuffled across several Parquet files."""
    data_dir = tmp_path_factory.mktemp("scattered")
    for name in TABLE_NAMES:
        arrow_table = pq.read_table(f"{small}/{name}.parquet")
        (data_dir / f"{name}.parquet").mkdir()
        for part_index, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(arrow_table)), 5)
        ):
            pq.write_table(
                arrow_table.take(row_indices),
                data_dir / f"{name}.parquet/{part_index}.parquet",
            )
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, tables, name):
    assert_matches_sql(JOBS[name](spark, tables), tables, get_reference_sql(JOBS[name]))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_with_forced_skew_joins(spark, scattered, name):
    with settings(spark, FORCE_SKEW_JOIN_CONF):
        assert_matches_sql(
            JOBS[name](spark, scattered), scattered, get_reference_sql(JOBS[name])
        )
