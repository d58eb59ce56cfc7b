import json
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from sporeprint.imaging.codec import decode
from sporeprint.operators.folders import SamplingConfig
from sporeprint.plans import datasets, datasets_sql
from sporeprint.plans.datasets_sql import FILES_AND_FOLDERS
from tests.builders import (
    DEFAULT_TIMESTAMP,
    files,
    make_noise_image,
    png,
    published,
    resize_to_uint8,
    save_tables,
    read_output_rows,
    make_tables,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    fetch_sql_rows,
)

EDGE_CASE_FILES = {
    "photos_spring/train/A/1.jpg": b"one",
    "photos_spring/train/A/1.tar.gz": b"one",
    "photos_spring/train/A/.hidden": b"one",
    "photos_spring/train/A/deeper/2.jpg": b"two",
    "photos_spring/train/Only deeper/x/2.jpg": b"two",
    "photos_spring/train/.thumbs/1.jpg": b"one",
    "photos_spring/train//1.jpg": b"one",
    "photos_spring/train/Empty/": None,
    "photos_spring/train/\uffff/no ending": b"",
    "photos_spring/train/\U0001f344/line\nbreak.jpg": None,
    "photos_spring/train/stray.jpg": b"one",
    "photos_spring/val/A/1.JPG": b"one",
    "photos_spring/val/a/1.jpg": b"one",
    "photos_spring/test/Test only/no ending": b"",
    "photos_summer/test/A/1.jpg": b"other",
}
META_JSON = """[
    {"species": "A", "genus": "Old"}, {"species": "a", "genus": "Low"}, {"species": "A", "genus": "New"},
    {"species": "Empty", "genus": "Dropped"}, {"species": "Empty"}, {"genus": "Nameless"}
]"""


def make_class_files(dataset, split, label, n_files):
    return {
        f"{dataset}/{split}/{label}/{i}.jpg": f"{split} {i}".encode()
        for i in range(n_files)
    }


def read_file_contents(spark, table_path):
    rows = read_output_rows(spark, table_path)
    assert len({row.file_path for row in rows}) == len(rows)
    return {row.file_path: row.content for row in rows}


@pytest.mark.parametrize(
    "name", [name for name in datasets.__all__ if hasattr(datasets_sql, name.upper())]
)
def test_edge_case_folders_match_sql(spark, tmp_path, name):
    meta_rows = [
        {"dataset": "photos_spring", "content": META_JSON},
        {"dataset": "no folders", "content": META_JSON},
    ]
    data_dir = save_tables(
        make_tables(spark, image_files=files(EDGE_CASE_FILES), meta_files=meta_rows),
        tmp_path,
    )
    assert_matches_sql(
        getattr(datasets, name)(spark, data_dir),
        data_dir,
        getattr(datasets_sql, name.upper()),
    )


def test_split_moves_excess_files_idempotently_and_overwrites_test_files(
    spark, tmp_path
):
    contents = (
        make_class_files("d", "train", "big", 30)
        | make_class_files("d", "test", "big", 30)
        | make_class_files("d", "train", "full", 7)
    )
    contents |= make_class_files("d", "val", "big", 9) | {
        "d/train/big/.hidden": b"h",
        "d/train/empty/": None,
        "d/notes": b"n",
    }
    data = make_tables(spark, image_files=files(contents))
    sampling = SamplingConfig(cap=10, ratio=0.75)
    rows = datasets.split_train_test(spark, data, tmp_path, sampling=sampling).collect()
    moved_paths = {
        row.file_path: row.new_path for row in rows if row.new_split != row.old_split
    }
    assert len(rows) == 76 and {(row.label, row.class_moved) for row in rows} == {
        ("big", 23),
        ("full", 0),
    }
    assert len(moved_paths) == 23
    assert all(
        new == old.replace("d/train/big", "d/test/big") != old
        for old, new in moved_paths.items()
    )

    expected = {
        path: content for path, content in contents.items() if path not in moved_paths
    }
    expected |= {new: contents[old] for old, new in moved_paths.items()}
    assert read_file_contents(spark, tmp_path / "image_files") == expected
    class_sizes = {
        (row.split, row.label): row.n_files
        for row in read_output_rows(spark, tmp_path / "class_sizes")
    }
    assert (
        class_sizes["train", "big"],
        class_sizes["test", "big"],
        class_sizes["train", "empty"],
    ) == (7, 30, 0)

    rerun_rows = datasets.split_train_test(
        spark, data, tmp_path, sampling=sampling
    ).collect()
    assert all(row.new_path == row.file_path for row in rerun_rows)
    assert read_file_contents(spark, tmp_path / "image_files") == expected


def test_split_rerun_includes_new_input_files(spark, tmp_path):
    def run_split(n_files):
        data = make_tables(
            spark, image_files=files(make_class_files("d", "train", "a", n_files))
        )
        rows = datasets.split_train_test(
            spark, data, tmp_path, sampling=SamplingConfig(cap=3, ratio=1)
        ).collect()
        assert (
            len(rows)
            == len(read_output_rows(spark, tmp_path / "image_files"))
            == n_files
        )
        return {row.file_path for row in rows if row.new_split == "test"}

    before, after = run_split(5), run_split(300)
    assert (len(before), len(after)) == (2, 297) and before < after


def test_split_depends_on_seed_but_not_row_order(spark):
    source_df = make_tables(
        spark, image_files=files(make_class_files("d", "train", "a", 400))
    )["image_files"]

    def get_moved_paths(df, **options):
        result_df = datasets.split_train_test(
            spark, {"image_files": df}, sampling=SamplingConfig(**options)
        )
        return {row.file_path for row in result_df.collect() if row.new_split == "test"}

    baseline = get_moved_paths(source_df)
    assert len(baseline) == 220
    assert (
        get_moved_paths(source_df.repartition(5))
        == baseline
        != get_moved_paths(source_df, seed=2)
    )
    assert len(get_moved_paths(source_df, ratio=0)) == 400


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    later_timestamp = DEFAULT_TIMESTAMP + timedelta(microseconds=1)
    rows = files(
        {
            "a/train/x/1": b"old",
            "a/train/x/2": b"first path",
            "b/test/x/2": b"tie",
            "b/train/y/1": None,
        }
    )
    data = make_tables(
        spark,
        image_files=[
            *rows,
            {
                "file_path": "b/test/x/1",
                "content": b"new",
                "modified_at": later_timestamp,
            },
        ],
    )
    expected = {
        "all/test/x/1": b"new",
        "all/train/x/2": b"first path",
        "all/train/y/1": None,
    }
    for i, merge_steps in enumerate([["a, b, a"], ["a", "b", "a"], ["b", "a"]]):
        for dataset_names in merge_steps:
            datasets.merge_earlier_datasets(
                spark, data, tmp_path / str(i), datasets=dataset_names, name="all"
            )
        assert read_file_contents(spark, tmp_path / str(i) / "image_files") == expected


def test_exports_example_images_and_overwrites_on_rerun(spark, tmp_path):
    def export_and_read(contents):
        datasets.export_example_images(
            spark, make_tables(spark, image_files=files(contents)), tmp_path
        )
        root = published(spark, tmp_path / "examples")
        return {
            str(file.relative_to(root)): file.read_bytes() for file in root.glob("*/*")
        }

    contents = {
        "d/train/é +/b": b"2",
        "d/train/é +/B": b"1",
        "d/test/t/a": b"3",
        "e/train/x/a": None,
    }
    assert export_and_read(contents) == {"d/é +.jpg": b"1", "e/x.jpg": b""}
    assert export_and_read({"d/train/new/a": b"4"}) == {"d/new.jpg": b"4"}


def test_exported_folders_produce_same_index_as_source_table(spark, tiny, tmp_path):
    datasets.export_image_folders(spark, tiny, tmp_path)
    samples_df = datasets.index_image_dataset(
        spark, {"*": tiny, "image_files": tmp_path / "images"}, tmp_path
    )
    assert_matches_sql(samples_df, tiny, datasets_sql.INDEX_IMAGE_DATASET)

    rows = samples_df.collect()
    label_maps = {
        file.stem: json.loads(file.read_text())
        for file in published(spark, tmp_path / "label_maps").iterdir()
    }
    assert all(
        label_maps[row.dataset].get(row.species) == row.species_idx for row in rows
    )
    assert {row.file_path for row in read_output_rows(spark, tmp_path / "index")} == {
        r.file_path for r in rows if r.status == "ok"
    }
    assert_same_rows(
        read_output_rows(spark, tmp_path / "rejected"),
        [row for row in rows if row.status != "ok"],
    )
    assert_same_rows(
        read_output_rows(spark, tmp_path / "split_sizes"),
        [r[:4] for r in fetch_sql_rows(tiny, datasets_sql.DATASET_SIZES)],
    )


def test_previews_are_sampled_from_test_split_and_tiled(spark, tmp_path):
    source_images = {
        f"big/test/c{i % 3}/{i}.jpg": make_noise_image(2 + i, 3, seed=i)
        for i in range(40)
    }
    contents = {
        path: png(pixels) for path, pixels in source_images.items()
    } | make_class_files("big", "train", "c", 30)
    data = make_tables(
        spark, image_files=files(contents | make_class_files("small", "test", "c", 2))
    )
    rows = sorted(datasets.sample_preview_images(spark, data).collect())
    assert [tuple(row)[:3] for row in rows] == [
        *(("big", i, 40) for i in range(1, 17)),
        ("small", 1, 2),
        ("small", 2, 2),
    ]
    assert len({row.file_path for row in rows}) == 18 and rows[-1].width is None
    assert all(
        (row.height, row.width) == source_images[row.file_path].shape[:2]
        for row in rows[:16]
    )
    repartitioned_data = {"image_files": data["image_files"].repartition(3)}
    assert (
        sorted(datasets.sample_preview_images(spark, repartitioned_data).collect())
        == rows
    )

    captions = {
        row.dataset: row.labels
        for row in datasets.preview_sheets(spark, data, tmp_path, size=8).collect()
    }
    assert captions == {"big": [row.label for row in rows[:16]], "small": ["c", "c"]}
    sheet = decode((published(spark, tmp_path / "sheets") / "big.png").read_bytes()).rgb
    np.testing.assert_array_equal(
        sheet[8:16, 16:24], resize_to_uint8(source_images[rows[6].file_path], 8)
    )


def test_batches_include_every_file_exactly_once(spark, tables):
    def collect_batches_by_split(**options):
        rows_by_split = defaultdict(list)
        for row in sorted(
            datasets.epoch_batches(
                spark, tables, batch_size=50, eval_batch_size=20, **options
            ).collect()
        ):
            rows_by_split[row.dataset, row.split].append(row)
        return rows_by_split

    first_epoch = collect_batches_by_split()
    second_epoch = collect_batches_by_split(epoch=2)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_batches_by_split() == first_epoch
    paths = [(row.file_path,) for rows in first_epoch.values() for row in rows]
    assert_same_rows(
        paths,
        fetch_sql_rows(tables, f"WITH {FILES_AND_FOLDERS} SELECT file_path FROM files"),
    )
    for key, rows in first_epoch.items():
        is_train = key[1] == "train"
        batch_size = 50 if is_train else 20
        rows_per_batch = Counter(i // batch_size for i in range(len(rows)))
        assert [tuple(row)[2:5] for row in rows] == [
            (i, i // batch_size, rows_per_batch[i // batch_size])
            for i in range(len(rows))
        ]
        assert (
            (rows == sorted(rows, key=lambda row: row.file_path))
            == (rows == second_epoch[key])
            != is_train
        )
