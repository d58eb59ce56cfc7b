"""Test incremental writes and partition pruning for the image table. All file contents are synthetic."""

import pytest

from sporeprint.operators.folders import SamplingConfig
from sporeprint.plans import datasets
from sporeprint.sources.catalog import read_table
from tests.builders import files, table, make_tables


def make_class_files(class_sizes):
    return files(
        {
            f"{folder}/{i}.jpg": f"{folder} {i}".encode()
            for folder, size in class_sizes.items()
            for i in range(size)
        }
    )


def get_written_partitions(action, output_dir):
    """Run `action` and return the partitions in which it wrote new Parquet files."""
    existing_files = set(output_dir.rglob("*.parquet"))
    action()
    new_files = set(output_dir.rglob("*.parquet")) - existing_files
    return sorted(
        {tuple(part.split("=")[1] for part in file.parts[-4:-1]) for file in new_files}
    )


def count_scanned_partitions(df):
    return (
        df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .selectedPartitions()
        .partitionCount()
    )


def test_split_rerun_writes_only_changed_partitions(spark, tmp_path):
    def make_split_action(class_sizes):
        data = make_tables(spark, image_files=make_class_files(class_sizes))
        return lambda: datasets.split_train_test(
            spark, data, tmp_path, sampling=SamplingConfig(cap=3, ratio=1)
        )

    class_sizes = {"d/train/a": 5, "d/val/a": 2, "e/train/a": 5}
    table_path = tmp_path / "image_files"
    assert len(get_written_partitions(make_split_action(class_sizes), table_path)) == 5
    assert get_written_partitions(make_split_action(class_sizes), table_path) == []
    assert get_written_partitions(
        make_split_action(class_sizes | {"d/train/a": 50}), table_path
    ) == [("d", "test", "0"), ("d", "train", "0")]


def test_merge_rerun_writes_only_changed_partitions(spark, tmp_path):
    data = make_tables(
        spark, image_files=make_class_files({"a/train/x": 2, "b/test/y": 2})
    )

    def make_merge_action(dataset_names):
        return lambda: datasets.merge_earlier_datasets(
            spark, data, tmp_path, datasets=dataset_names, name="all"
        )

    written_partitions = [
        get_written_partitions(make_merge_action(dataset_names), tmp_path)
        for dataset_names in ("a", "a", "a, b")
    ]
    assert written_partitions == [[("all", "train", "0")], [], [("all", "test", "0")]]
