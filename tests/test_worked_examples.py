"""Tests that run the reports on small inputs and compare them with hand-computed expected rows."""

import hashlib
import math

import pytest

from sporeprint.plans import (
    curation,
    datasets,
    evaluation,
    logged_outputs,
    runs,
    species_meta,
)
from tests.builders import files, make_tables, make_vector
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def exports(spark):
    occurrences = [
        {"gbif_id": 1, "species": "B", "taxon_class": "y"},
        {"gbif_id": 2, "species": "A", "taxon_class": "x"},
        {"gbif_id": 2, "species": "A", "obs_year": "2024"},
        {"gbif_id": 3, "species": "B", "country_code": "NA"},
        {"gbif_id": 4, "species": None, "genus": ""},
        {"gbif_id": 5, "species": "null", "phylum": "Other"},
        {"gbif_id": 6, "species": "Test only", "obs_year": "2024"},
    ]
    links = [
        (1, "u"),
        (2, "v"),
        (6, "u"),
        (1, "u"),
        (9, "w"),
        (2, "w"),
        (None, "z"),
        (1, "NA"),
        (6, "U"),
    ]
    multimedia = [{"gbif_id": gbif_id, "identifier": url} for gbif_id, url in links]
    return make_tables(spark, occurrences=occurrences, multimedia=multimedia)


@pytest.fixture(scope="module")
def folders(spark):
    contents = {
        "d/train/A/1.jpg": b"one",
        "d/train/B/2.jpg": b"one",
        "d/train/B/3": b"",
        "d/train/C/": None,
    }
    contents |= {
        "d/val/B/1.png": b"one",
        "d/val/a/3": b"",
        "d/val/B/.2.jpg": b"one",
        "e/test/A/2.jpg": b"one",
    }
    meta = """[{"species": "A", "genus": "Old"}, {"species": "A", "genus": "G"}, {"species": "B", "genus": "G"}]"""
    return make_tables(
        spark,
        image_files=files(contents),
        meta_files=[{"dataset": "d", "content": meta}],
    )


@pytest.fixture(scope="module")
def models(spark):
    """For feature values 1, 0 and -1, ckpt_main predicts B, B and C (always genus G); ckpt_other predicts A, A and C."""
    heads = {
        ("ckpt_main", "species"): {"B": 1.0, "A": 1.0, "C": -1.0},
        ("ckpt_main", "genus"): {"G": 0.0, "H": 0.0},
        ("ckpt_other", "species"): {"A": 1.0, "C": -1.0},
    }
    weights = [
        {
            "checkpoint_name": checkpoint,
            "head": head,
            "class_idx": idx,
            "class_name": name,
            "weights": make_vector(weight),
        }
        for (checkpoint, head), classes in heads.items()
        for idx, (name, weight) in enumerate(classes.items())
    ]
    points = [
        ("A", 1.0),
        ("A", -1.0),
        ("B", 0.0),
        ("C", -1.0),
        ("D", 1.0),
        (None, 1.0),
        ("A", math.nan),
    ]
    samples = [
        {"species": species, "features": make_vector(x)} for species, x in points
    ]
    meta = [
        {
            "content": """{"A": {"genus": "G"}, "B": {"genus": "G"}, "C": {}, "D": {"genus": "H"}}"""
        }
    ]
    return make_tables(
        spark, head_weights=weights, image_features=samples, meta_files=meta
    )


@pytest.fixture(scope="module")
def logs(spark):
    """Logits are tied, so a label's rank is its index plus one and its loss is log(number of classes)."""
    samples = [
        (0, [0.0] * 2, 0),
        (0, [0.0] * 2, 1),
        (5, [0.0] * 16, 5),
        (5, [math.nan], 0),
    ]
    rows = [
        {
            "epoch": 2,
            "sample_id": sample_id,
            "batch_no": batch,
            "species_logits": logits,
            "species_label": label,
        }
        for sample_id, (batch, logits, label) in enumerate(samples, 1)
    ]
    return make_tables(
        spark,
        sample_logits=[
            *rows,
            rows[0],
            {"epoch": 1, "sample_id": 1, "species_logits": [0.0]},
        ],
        training_runs=[{"run_id": 1, "label_map": '{"b": 0, "\\u0061": 0, "c": 1}'}],
        image_features=[{"species": "a"}, {"species": "c"}],
    )


def test_curation_funnel(spark, exports):
    assert sorted(curation.curation_funnel(spark, exports).collect()) == [
        (1, "occurrences", 7, 6),
        (2, "in_phyla", 6, 5),
        (3, "complete", 4, 3),
        (4, "top_species", 3, 2),
        (5, "media", 9, 4),
        (6, "media_complete", 7, 4),
        (7, "media_distinct", 4, 4),
        (8, "curated_train", 2, 2),
        (9, "curated_test", 1, 1),
    ]


def test_missing_value_profile(spark, exports):
    rows = curation.missing_value_profile(spark, exports).collect()
    expected = [("country_code", 0, 1, 1), ("genus", 0, 1, 0), ("species", 1, 0, 0)]
    assert len(rows) == 18 and sorted(row for row in rows if any(row[1:])) == expected


def test_taxon_frequencies(spark, exports):
    rows = (
        curation.taxon_frequencies(spark, exports)
        .filter("taxon_rank = 'species'")
        .drop("taxon_rank")
        .collect()
    )
    expected = [
        (1, "B", 2, 200 / 7),
        (2, "A", 2, 200 / 7),
        (3, None, 2, 200 / 7),
        (4, "Test only", 1, 100 / 7),
    ]
    assert_same_rows(rows, expected)


def test_class_shares_and_metadata_from_exports_or_saved_lists(
    spark, exports, tmp_path
):
    curation.curate_dataset(spark, exports, tmp_path)
    for data, lists_dir in ((exports, None), ({}, tmp_path)):
        shares_df = curation.phylum_class_shares(
            spark, data, list_file=lists_dir and lists_dir / "train"
        )
        assert sorted(shares_df.collect()) == [("x", 1, 50.0, 1), ("y", 1, 50.0, 2)]
        meta_df = species_meta.build_species_meta(spark, data, lists=lists_dir)
        assert meta_df.collect() == [("A", 2, 7, 7, "Ascomycota", "7", "7", "7", "7")]


def test_dedup_media_urls(spark, exports):
    expected = [
        ("U", 9, 6, 1, 1),
        ("u", 1, 1, 3, 2),
        ("v", 2, 2, 1, 1),
        ("w", 5, 9, 2, 2),
    ]
    expected_with_ids = [
        (*row[:3], hashlib.md5(row[0].encode()).hexdigest(), *row[3:])
        for row in expected
    ]
    assert (
        sorted(curation.dedup_media_urls(spark, exports).collect()) == expected_with_ids
    )


def test_urls_across_splits(spark, exports):
    expected = [("u", 1, 1, 1, "train"), ("v", 1, 1, 2, "both"), ("w", 1, 1, 9, "none")]
    assert sorted(curation.urls_across_splits(spark, exports).collect()) == expected


def test_class_parity_check(spark, folders):
    assert sorted(datasets.class_parity_check(spark, folders).collect()) == [
        ("d", "A", "val", True, False, True),
        ("d", "C", "val", True, False, False),
        ("d", "a", "val", False, True, False),
        ("e", "A", "test", False, True, False),
    ]


def test_dataset_sizes(spark, folders):
    assert sorted(datasets.dataset_sizes(spark, folders).collect()) == [
        ("d", "train", 3, 3, 6, 0, 2, 1, 1),
        ("d", "val", 2, 2, 3, 1, 1, 1, 1),
        ("e", "test", 1, 1, 3, 1, 1, 0, 1),
    ]


def test_genus_label_map(spark, folders):
    assert sorted(datasets.genus_label_map(spark, folders).collect()) == [
        ("d", "G", 0, 2, 3),
        ("d", "Old", 1, 0, 0),
    ]


def test_split_overlaps(spark, folders):
    assert sorted(datasets.split_overlap_by_name(spark, folders).collect()) == [
        ("d", "1", ["train", "val"], ["A", "B"], 2),
        ("d", "3", ["train", "val"], ["B", "a"], 2),
    ]
    expected = [("d/val/B/1.png", 2, "d/train/A/1.jpg", False, True)]
    assert datasets.split_overlap_by_content(spark, folders).collect() == expected


def test_confusion_pairs(spark, models):
    expected = [
        ("A", "B", 1, 0.5, True),
        ("A", "C", 1, 0.5, None),
        ("D", "B", 1, 1.0, False),
    ]
    assert sorted(evaluation.confusion_pairs(spark, models).collect()) == expected


def test_genus_accuracy(spark, models):
    assert evaluation.genus_accuracy(spark, models).collect() == [
        ("ckpt_main", 4, 0.75, 0.5, 0.75)
    ]


def test_compare_checkpoints(spark, models):
    assert evaluation.compare_checkpoints(spark, models).collect() == [
        ("ckpt_main", "ckpt_other", 1, 1, 1, 2, 2)
    ]


def test_batch_running_loss(spark, logs):
    rows = (
        logged_outputs.batch_running_loss(spark, logs).drop("run_id", "phase").collect()
    )
    ln2 = math.log(2)
    assert_same_rows(
        rows,
        [
            (1, 0, 1, 0.0, 0.0, 1.0),
            (2, 0, 2, ln2, ln2, 0.5),
            (2, 5, 1, 4 * ln2, 2 * ln2, 1 / 3),
        ],
    )


def test_logged_topk_accuracy(spark, logs):
    rows = logged_outputs.logged_topk_accuracy(spark, logs).collect()
    assert_same_rows(rows, [(1, 1, 1, *[1.0] * 5), (1, 2, 3, 1 / 3, *[2 / 3] * 4)])


def test_pair_predictions(spark, logs):
    expected = [
        (1, 1, 2, 0, "a", "a", True),
        (1, 2, 2, 0, "a", "c", False),
        (1, 3, 2, 0, "a", None, None),
    ]
    assert sorted(logged_outputs.pair_predictions(spark, logs).collect()) == expected


def test_best_runs_by_backbone(spark):
    training_runs = [
        {"run_id": 1, "lr": 0.5},
        {"run_id": 4},
        {"run_id": 5, "model_name": "other"},
    ]
    training_runs += [
        {"run_id": run, "stage": "finetune", "parent_run_id": parent}
        for run, parent in ((2, 1), (3, 9))
    ]
    accuracies = [
        (1, 1, 0.2),
        (3, 1, 0.7),
        (2, 3, 0.7),
        (2, 2, 0.7),
        (4, 1, math.nan),
        (5, 1, 0.0),
        (9, 1, 0.9),
    ]
    metrics = [
        {"run_id": run, "epoch": epoch, "accuracy": accuracy}
        for run, epoch, accuracy in accuracies
    ]
    result_df = runs.best_runs_by_backbone(
        spark, make_tables(spark, training_runs=training_runs, epoch_metrics=metrics)
    )
    expected = [
        ("net", "finetune", 2, 2, 2, 0.7, 0.001, 0.5),
        ("net", "pretrain", 1, 1, 1, 0.2, 0.5, None),
    ]
    assert sorted(result_df.collect()) == expected
