import hashlib
import json
import os
import pickle
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import col, concat, expr, lit, raise_error, struct, when

from sporeprint.operators.folders import build_file_inventory
from sporeprint.sources import image_tree, locations
from sporeprint.sources.catalog import read_table
from sporeprint.sources.documents import (
    write_json_arrays,
    write_json_objects,
    write_text_files,
)
from sporeprint.sources.image_tree import read_image_tree, write_image_tree
from sporeprint.sources.listing import Manifest
from sporeprint.sources.locations import Location, resolve_location
from sporeprint.sources.tables import Table
from sporeprint.workspace import resolve_output_dir, get_checkpoint_dir
from tests.builders import files, table
from tests.comparison import on_remote_storage, settings


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_supports_replace_from_itself_and_append(spark, tmp_path):
    numbers_table = Table(spark, tmp_path / "numbers")
    original_df = numbers_table.replace(spark.range(3))
    numbers_table.replace(original_df.select((col("id") + 10).alias("id")))
    numbers_table.append(spark.range(1))
    assert ids(original_df) == [0, 1, 2]
    assert ids(read_table(spark, tmp_path, "numbers")) == [0, 10, 11, 12]


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    numbers_table = Table(spark, tmp_path)
    numbers_table.replace(spark.range(3))
    with pytest.raises(Exception, match="half-way"):
        numbers_table.replace(
            spark.range(9).select(
                when(col("id") < 8, col("id")).otherwise(raise_error("half-way"))
            )
        )
    assert ids(Table(spark, tmp_path).read()) == [0, 1, 2]


@pytest.mark.parametrize(
    "is_mounted", [True, False], ids=["hard_link", "hadoop_rename"]
)
def test_manifest_update_retries_on_commit_conflict(spark, tmp_path, is_mounted):
    filesystem = (
        LocalFileSystem() if is_mounted else SubTreeFileSystem("/", LocalFileSystem())
    )
    manifest = Manifest(
        spark, Location(tmp_path.as_uri(), filesystem, str(tmp_path)[not is_mounted :])
    )

    def update_with_conflict(state):
        if not state["folders"]:
            manifest.update(lambda _: {"folders": ["fast"]})
        return {"folders": [*state["folders"], "slow"]}

    assert (
        manifest.update(update_with_conflict)
        == manifest.current()
        == {"folders": ["fast", "slow"]}
    )
    assert sorted(file.name for file in (tmp_path / "_listings").iterdir()) == [
        "1.json",
        "2.json",
    ]


def test_manifest_update_retries_on_commit_conflict_on_hadoop_only_storage(
    spark, tmp_path
):
    def update_with_conflict(state):
        if not state["folders"]:
            manifest.update(lambda _: {"folders": ["fast"]})
        return {"folders": [*state["folders"], "slow"]}

    with on_remote_storage(spark, tmp_path) as session:
        session.conf.set("fs.viewfs.impl.disable.cache", "true")
        manifest = Manifest(
            session, resolve_location(session, get_checkpoint_dir(session))
        )
        assert (
            manifest.update(update_with_conflict)
            == manifest.current()
            == {"folders": ["fast", "slow"]}
        )
    assert sorted(file.name for file in (tmp_path / "_listings").glob("*.json")) == [
        "1.json",
        "2.json",
    ]


def test_commit_is_not_duplicated_when_acknowledgement_is_lost(
    spark, tmp_path, monkeypatch
):
    manifest = Manifest(spark, resolve_location(spark, tmp_path))
    original_link = os.link

    def link_then_time_out(src, dst):
        monkeypatch.undo()
        original_link(src, dst)
        raise TimeoutError

    monkeypatch.setattr(os, "link", link_then_time_out)
    manifest.update(lambda state: {"folders": [*state["folders"], "once"]})
    assert manifest.current() == {"folders": ["once"]}


def test_concurrent_manifest_updates_are_applied_exactly_once(spark, tmp_path):
    manifest = Manifest(spark, resolve_location(spark, tmp_path))
    start_barrier = Barrier(8)

    def append_entries(writer_id):
        start_barrier.wait()
        for entry in range(writer_id, 200, 8):
            manifest.update(
                lambda state, entry=entry: {"folders": [*state["folders"], entry]}
            )

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(append_entries, range(8)))
    assert sorted(manifest.current()["folders"]) == list(range(200))


def test_reads_tables_on_hadoop_only_storage(spark, tmp_path):
    Table(spark, tmp_path / "versioned").replace(spark.range(3))
    spark.range(2).write.parquet(str(tmp_path / "plain.parquet"))
    with settings(
        spark, {"fs.viewfs.mounttable.store.link./tables": tmp_path.as_uri()}
    ):
        actual = [
            ids(read_table(spark, "viewfs://store/tables", name))
            for name in ("versioned", "plain")
        ]
    assert actual == [[0, 1, 2], [0, 1]]


def test_replaces_table_on_hadoop_only_storage(spark, tmp_path):
    with on_remote_storage(spark, tmp_path) as session:
        remote_table = Table(session, f"{get_checkpoint_dir(session)}/numbers")
        assert ids(remote_table.replace(session.range(3))) == [0, 1, 2]
        assert ids(remote_table.replace(remote_table.read().filter("id > 0"))) == [1, 2]
        with pytest.raises(OSError, match="storage that PyArrow can open"):
            pickle.dumps(remote_table.location)
    assert ids(Table(spark, tmp_path / "numbers").read()) == [1, 2]
    assert not list(tmp_path.rglob("*.draft*"))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="head_weights"):
        read_table(spark, tmp_path, "head_weights")


@pytest.mark.parametrize("name", ["../x", "a/../../x", "/etc/x", "a//b", "."])
def test_location_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a path inside"):
        resolve_location(spark, tmp_path) / name


def test_document_can_span_multiple_arrow_batches(spark, tmp_path):
    df = spark.range(500).withColumn("key", concat(lit('k"\n'), "id"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        file_name = concat(col("id") % 2, lit(".json"))
        write_json_objects(
            df,
            resolve_location(spark, tmp_path),
            name=file_name,
            order=["id"],
            key="key",
            value=col("id"),
        )
    assert list(json.loads((tmp_path / "1.json").read_text()).items()) == [
        (f'k"\n{i}', i) for i in range(1, 500, 2)
    ]


def test_documents_are_byte_identical_on_hadoop_only_storage(spark, tmp_path):
    def write_documents(session, output_dir, n_rows):
        df = session.range(n_rows).selectExpr(
            "id % 2 AS file", "-id AS place", "concat('k\"\\né', id) AS key"
        )
        file_name = concat(lit("sub/a+b %41=[c]"), "file")
        all_files_df = session.range(3).toDF("file")
        write_json_objects(
            df,
            output_dir / "objects",
            name=file_name,
            order=["place"],
            key="key",
            value="place",
        )
        write_json_arrays(
            df,
            output_dir / "arrays",
            name=file_name,
            order=["place"],
            record=struct("key"),
            expected=all_files_df,
        )
        write_text_files(
            df,
            output_dir / "texts",
            name=file_name,
            order=["place"],
            line=expr("if(place < -2, key, null)"),
        )

    def read_contents(directory):
        data_files = (
            file
            for file in directory.rglob("*")
            if file.is_file() and file.suffix != ".crc"
        )
        return {file.relative_to(directory): file.read_bytes() for file in data_files}

    write_documents(spark, resolve_location(spark, tmp_path / "mounted"), 50)
    with on_remote_storage(spark, tmp_path) as session:
        session.conf.set("spark.sql.files.maxRecordsPerFile", "7")
        for n_rows in (2, 50):
            write_documents(
                session,
                resolve_location(session, get_checkpoint_dir(session)) / "remote",
                n_rows,
            )
    assert (
        read_contents(tmp_path / "remote") == read_contents(tmp_path / "mounted")
        and len(read_contents(tmp_path / "remote")) == 7
    )


def test_image_tree_round_trips_special_characters_and_empty_entries(spark, tmp_path):
    contents = {
        "d/train/a b+c%20é/x:1 [2].jpg.gz": b"1",
        "d/train/_under/_score": b"2",
        "d/train/k=v/empty.jpg": b"",
        "d/train/no files/": None,
        "d/stray.txt": b"3",
        "d/train/a/deeper/still/4.jpg": b"4",
    }
    write_image_tree(
        table(spark, "image_files", files(contents)),
        resolve_location(spark, tmp_path / "root dir"),
    )
    actual = {
        row.file_path: row.content
        for row in read_image_tree(spark, tmp_path / "root dir").collect()
    }
    assert contents.items() <= actual.items()
    assert all(path.endswith("/") for path in actual.keys() - contents.keys())
    inventory = build_file_inventory(
        read_image_tree(spark, tmp_path / "root dir")
    ).collect()
    assert sorted(inventory) == sorted(
        (path, *path.split("/"), len(content), hashlib.md5(content).hexdigest())
        for path, content in list(contents.items())[:3]
    )


def test_mounted_class_directory_is_listed_lazily_in_batches(tmp_path, monkeypatch):
    requested_paths = []

    class SpyFileSystem(LocalFileSystem):
        def get_file_info(self, path):
            requested_paths.append(path)
            return super().get_file_info(path)

    for i in range(10):
        (tmp_path / f"{i}.jpg").touch()
    monkeypatch.setattr(image_tree, "_ROWS_PER_BATCH", 4)
    batches = image_tree._list_children(
        Location(tmp_path.as_uri(), SpyFileSystem(), str(tmp_path)), [""]
    )
    assert [(len(batch), len(requested_paths)) for batch in batches] == [
        (4, 4),
        (4, 8),
        (2, 10),
    ]


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first, second = (resolve_output_dir(spark, None, "job") for _ in range(2))
    assert first != second
    assert first.parent == resolve_location(spark, get_checkpoint_dir(spark))


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_requires_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {})[0])
    session, checkpoint_dirs = make_fake_session("local[2]", {})
    assert [get_checkpoint_dir(session)] == checkpoint_dirs


def test_cluster_with_local_default_filesystem_requires_explicit_uris(monkeypatch):
    monkeypatch.setattr(locations, "_default_filesystem", lambda spark: "file:///")
    session, _ = make_fake_session("yarn", {})
    assert resolve_location(session, "file:///mnt/shared").path == "/mnt/shared"
    with pytest.raises(ValueError, match="shared mount"):
        resolve_location(session, "/mnt/shared")
