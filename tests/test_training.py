"""Tests for the training jobs: validation accuracy against simple baselines, and the saved artifacts."""

import json
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from sporeprint.imaging.codec import decode
from sporeprint.imaging.scaling import normalise
from sporeprint.learning.backbone import (
    AUGMENTATION_VIEWS,
    extract_features,
    load_pretrained,
)
from sporeprint.learning.checkpoints import read_network
from sporeprint.learning.run_folder import RunFolder
from sporeprint.operators.folders import get_labelled_files
from sporeprint.operators.species_meta import get_dataset_genera
from sporeprint.plans import evaluation, runs, training
from sporeprint.plans.species_meta_sql import META_ENTRIES_CTES
from sporeprint.sources.catalog import read_table
from tests.builders import (
    resize_bilinear,
    files,
    make_noise_image,
    png,
    read_rows,
    read_output_rows,
    table,
    make_tables,
    make_vector,
)
from tests.comparison import assert_same_rows, fetch_sql_rows


def usable(folder, split):
    rows = [
        row
        for row in read_rows(folder, "image_features")
        if row["split"] == split and row["species"] is not None
    ]
    return [
        row
        for row in rows
        if np.isfinite(np.array(row["features"] or [], float)).tolist() == [True] * 32
    ]


def to_feature_matrix(rows):
    return np.array([row["features"] for row in rows])


def nearest_mean_accuracy(folder, get_label=lambda row: row["species"]):
    train, val = (
        [row for row in usable(folder, split) if get_label(row)]
        for split in ("train", "val")
    )
    names = sorted(set(map(get_label, train)))
    means = np.array(
        [
            to_feature_matrix([row for row in train if get_label(row) == name]).mean(
                axis=0
            )
            for name in names
        ]
    )
    nearest = np.linalg.norm(to_feature_matrix(val)[:, None] - means, axis=2).argmin(
        axis=1
    )
    return np.mean([names[i] == get_label(row) for i, row in zip(nearest, val)])


def probabilities(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_from_checkpoint(path, rows):
    """Return the class names and predicted probabilities from a checkpoint file's species head."""
    units = sorted(
        (u for u in pq.read_table(path).to_pylist() if u["head"] == "species"),
        key=lambda u: u["class_idx"],
    )
    logits = to_feature_matrix(rows) @ np.array(
        [unit["weights"] for unit in units]
    ).T + [unit["bias"] for unit in units]
    return [unit["class_name"] for unit in units], probabilities(logits)


def find_run_folder(parent, prefix):
    (folder,) = (
        child
        for child in parent.iterdir()
        if re.fullmatch(rf"{prefix}_\d{{8}}_\d{{6}}", child.name)
    )
    return folder


def read_json(folder, name):
    return json.loads((folder / f"{name}.json").read_text())


def test_species_head_beats_nearest_mean_baseline_and_is_saved(spark, tables, tmp_path):
    rows = {
        row.sample_id: row
        for row in training.train_species_head(spark, tables, tmp_path).collect()
    }
    run_dir = find_run_folder(tmp_path, "species_head")
    val = usable(tables, "val")
    names, all_probs = predict_from_checkpoint(run_dir / "species_head.parquet", val)
    assert len(rows) == len(val)
    for sample, probs in zip(val, all_probs):
        top5 = [names[i] for i in np.argsort(-probs)[:5]]
        expected = (
            sample["species"],
            top5[0],
            approx(probs.max()),
            top5,
            top5[0] == sample["species"],
        )
        assert rows[sample["sample_id"]][1:] == expected
    accuracy = np.mean([row.correct for row in rows.values()])
    assert accuracy > nearest_mean_accuracy(tables)
    assert f"top 1: {accuracy:.4f}" in (run_dir / "log.txt").read_text()
    assert read_json(run_dir, "label_map") == {name: i for i, name in enumerate(names)}
    n_rows = sum(
        row["split"] in ("train", "val") for row in read_rows(tables, "image_features")
    )
    assert (
        read_json(run_dir, "report")["n_left_out"]
        == n_rows - len(val) - len(usable(tables, "train"))
        > 0
    )


def test_species_head_accepts_single_class_and_rejects_empty_train_split(spark):
    rows = [
        {"split": "train", "species": "a", "features": make_vector(1.0)},
        {"species": "b", "features": make_vector()},
    ]
    predictions_df = training.train_species_head(
        spark, make_tables(spark, image_features=rows)
    )
    assert predictions_df.collect() == [(2, "b", "a", 1.0, ["a"], False)]
    with pytest.raises(ValueError, match="no usable"):
        training.train_species_head(spark, make_tables(spark, image_features=rows[1:]))


def test_multitask_heads_beat_nearest_mean_baseline(spark, small, tmp_path):
    genera = dict(
        fetch_sql_rows(
            small,
            f"WITH {META_ENTRIES_CTES} SELECT species, genus FROM genera WHERE dataset = 'photos_main'",
        )
    )
    rows = training.train_multitask_heads(spark, small, tmp_path).collect()
    labelled = [
        (row["sample_id"], row["species"], genera.get(row["species"]))
        for row in usable(small, "val")
    ]
    assert_same_rows([row[:3] for row in rows], [row for row in labelled if row[2]])
    species_baseline = nearest_mean_accuracy(
        small, lambda row: genera.get(row["species"]) and row["species"]
    )
    assert (
        np.mean([row.predicted_species == row.species for row in rows])
        > species_baseline
    )
    genus_baseline = nearest_mean_accuracy(
        small, lambda row: genera.get(row["species"])
    )
    assert np.mean([row.predicted_genus == row.genus for row in rows]) > genus_baseline

    run_dir = find_run_folder(tmp_path, "multitask_heads")
    assert read_network(spark, run_dir / "multitask_heads.parquet").heads == [
        "species",
        "genus",
    ]
    assert {
        row.species
        for row in read_output_rows(spark, run_dir / "species_without_genus")
    } >= {r[1] for r in labelled if not r[2]}
    total_loss, species_loss, genus_loss = map(
        float, re.findall(r"Loss: (\S+)", (run_dir / "log.txt").read_text())[:3]
    )
    assert genus_loss > 0 and total_loss == approx(species_loss + genus_loss, abs=2e-4)


def test_multitask_heads_converge_regardless_of_partition_count(spark, tmp_path):
    features = np.random.default_rng(0).normal(size=(400, 32)).astype(np.float32)
    labels = {
        "species": features[:, :4].argmax(axis=1),
        "genus": features[:, :4].argmax(axis=1) // 2,
    }
    rows = [
        {"split": "train", "species": "abcd"[i], "features": x}
        for i, x in zip(labels["species"], features.tolist())
    ]
    meta = json.dumps(
        [{"species": species, "genus": genus} for species, genus in zip("abcd", "xxyy")]
    )
    data = make_tables(spark, image_features=rows, meta_files=[{"content": meta}])
    inputs = np.c_[features, np.ones(400)]
    variances = np.append(features.var(axis=0, ddof=1), 0)
    for n_partitions in (1, 9):
        repartitioned = data | {
            "image_features": data["image_features"].repartition(n_partitions)
        }
        training.train_multitask_heads(
            spark, repartitioned, tmp_path / str(n_partitions)
        )
        run_dir = find_run_folder(tmp_path / str(n_partitions), "multitask_heads")
        for head, weights in read_network(
            spark, run_dir / "multitask_heads.parquet"
        ).layers.items():
            errors = (
                probabilities(inputs @ weights) - np.eye(weights.shape[1])[labels[head]]
            )
            assert (
                np.abs(inputs.T @ errors + 10 * variances[:, None] * weights).max()
                / 400
                < 1e-4
            )
            loss_history = read_json(run_dir, "multitask_heads_history")[head]
            assert (
                loss_history == sorted(loss_history, reverse=True)
                and len(loss_history) < 300
            )


def test_full_batch_history_matches_reference_adam(spark, tables, tmp_path):
    train = usable(tables, "train")
    names = sorted({row["species"] for row in train})
    phases = {
        "train": train,
        "val": [row for row in usable(tables, "val") if row["species"] in names],
    }
    inputs = {
        phase: np.c_[to_feature_matrix(rows), np.ones(len(rows))]
        for phase, rows in phases.items()
    }
    labels = {
        phase: np.array([names.index(row["species"]) for row in rows])
        for phase, rows in phases.items()
    }
    weights, first_moment, second_moment, expected, state_by_epoch = (
        np.zeros((33, len(names))),
        0,
        0,
        [],
        {},
    )

    def record_metrics_and_get_gradient(epoch, phase):
        probs = probabilities(inputs[phase] @ weights)
        targets = labels[phase]
        loss = -np.log(probs[np.arange(len(targets)), targets]).mean()
        expected.append(
            (epoch, phase, len(targets), loss, (probs.argmax(axis=1) == targets).mean())
        )
        return inputs[phase].T @ (probs - np.eye(len(names))[targets]) / len(targets)

    for epoch in range(1, 21):
        gradient = record_metrics_and_get_gradient(epoch, "train")
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights = weights - 0.005 * first_moment / (1 - 0.9**epoch) / (
            np.sqrt(second_moment / (1 - 0.999**epoch)) + 1e-8
        )
        state_by_epoch[epoch] = weights, first_moment
        record_metrics_and_get_gradient(epoch, "val")
    assert_same_rows(
        training.train_head_full_batch(spark, tables, tmp_path).collect(), expected
    )

    best_epoch = max(expected[1::2], key=lambda row: row[-1])[0]
    run_dir = find_run_folder(tmp_path, "full_batch_head")
    saved = read_network(spark, run_dir / "full_batch_head.parquet")
    state = np.load(run_dir / "full_batch_head_optimiser.npz")
    np.testing.assert_allclose(
        saved.layers["species"], state_by_epoch[best_epoch][0], atol=1e-7
    )
    np.testing.assert_allclose(
        state["mean"], state_by_epoch[best_epoch][1].ravel(), atol=1e-10
    )
    assert state["steps"] == best_epoch


def test_sweep_checkpoints_reproduce_reported_accuracies(spark, small, tmp_path):
    trials = sorted(training.learning_rate_sweep(spark, small, tmp_path).collect())
    val = usable(small, "val")
    assert [row[:3] for row in trials] == [
        (1, 0.0005, len(val)),
        (2, 0.001, len(val)),
        (3, 0.005, len(val)),
    ]
    best = max(trials, key=lambda row: row.top_1_acc)
    assert [row for row in trials if row.chosen] == [
        best
    ] and best.top_1_acc > 0.9 * nearest_mean_accuracy(small)
    for trial in trials:
        names, all_probs = predict_from_checkpoint(
            find_run_folder(tmp_path, "sweep") / f"trial_{trial.trial}.parquet", val
        )
        hits = np.array(names)[np.argsort(-all_probs)] == np.array(
            [[row["species"]] for row in val]
        )
        assert (trial.top_1_acc, trial.top_5_acc) == approx(
            (hits[:, 0].mean(), hits[:, :5].any(axis=1).mean())
        )


def test_dense_head_beats_nearest_mean_baseline_and_restores_best_epoch(
    spark, small, tmp_path
):
    rows = training.train_dense_head(spark, small, tmp_path).collect()
    run_dir = find_run_folder(tmp_path, "dense_head")
    accuracy = np.mean([row.correct for row in rows])
    history = read_json(run_dir, "dense_head_history")
    assert len(rows) == len(usable(small, "val")) and accuracy > nearest_mean_accuracy(
        small
    )
    assert history.keys() == {"train_acc", "val_acc", "train_loss", "val_loss"}
    assert len({len(curve) for curve in history.values()}) == 1
    assert (
        accuracy in history["val_acc"] and accuracy >= max(history["val_acc"]) - 0.005
    )
    network = read_network(spark, run_dir / "dense_head.parquet")
    assert [network.layers[name].shape for name in network.body] == [
        (33, 1024),
        (1025, 1024),
    ]


def test_resume_reduces_loss_and_preserves_source_checkpoint(spark, tables, tmp_path):
    rows = {
        row.sample_id: row
        for row in training.resume_from_checkpoint(spark, tables, tmp_path).collect()
    }
    source_weights = [
        row
        for row in read_rows(tables, "head_weights")
        if row["checkpoint_name"] == "ckpt_main"
    ]
    assert sorted(map(str, read_rows(tmp_path, "ckpt_main"))) == sorted(
        map(str, source_weights)
    )
    known_species = {
        row["class_name"] for row in source_weights if row["head"] == "species"
    }
    samples = [
        row
        for row in usable(tables, "train") + usable(tables, "val")
        if row["species"] in known_species
    ]
    assert len(rows) == len(samples)
    for path, prefix in (
        (tmp_path / "ckpt_main.parquet", "start_"),
        (find_run_folder(tmp_path, "tag") / "resumed_head.parquet", ""),
    ):
        names, all_probs = predict_from_checkpoint(path, samples)
        for sample, probs in zip(samples, all_probs):
            row = rows[sample["sample_id"]]
            assert row[f"{prefix}predicted"] == names[probs.argmax()]
            assert row[f"{prefix}loss"] == approx(
                -np.log(probs[names.index(row.species)])
            )
    assert (
        sum(row.loss - row.start_loss for row in rows.values() if row.split == "train")
        < 0
    )
    val = [row for row in rows.values() if row.split == "val"]
    assert sum(row.predicted == row.species for row in val) > sum(
        row.start_predicted == row.species for row in val
    )


def test_resume_raises_on_missing_checkpoint(spark, tiny, tmp_path):
    with pytest.raises(LookupError):
        training.resume_from_checkpoint(spark, tiny, tmp_path, checkpoint="ckpt_gone")
    with pytest.raises(FileNotFoundError):
        training.resume_from_checkpoint(
            spark, tiny, checkpoint_file=tmp_path / "gone.parquet"
        )
    assert not list(tmp_path.iterdir())


def test_resume_raises_if_no_epoch_reduces_loss(spark, tiny, tmp_path):
    with pytest.raises(RuntimeError, match="No epoch lowered"):
        training.resume_from_checkpoint(
            spark, tiny, tmp_path, recipe=replace(training.RESUMED, epochs=1, lr=1e6)
        )
    run_dir = find_run_folder(tmp_path, "tag")
    assert (run_dir / "log.txt").read_text().count("Train Loss") == 3 and not list(
        run_dir.glob("*.parquet")
    )


def compute_val_accuracies(spark, data, output_dir, checkpoint_file):
    evaluation.classify_image_folder(
        spark, data, output_dir, checkpoint_file=checkpoint_file
    )
    (row,) = (
        row
        for row in read_output_rows(spark, output_dir / "evaluation")
        if row[:2] == ("photos_main", "val")
    )
    return row.n_samples, row.top_1_acc, row.top_5_acc


def test_image_folder_training_supports_additional_genus_head(spark, small, tmp_path):
    rows = training.train_from_image_folder(
        spark, small, tmp_path, genus_head=True
    ).collect()
    genera = dict(
        get_dataset_genera(
            read_table(spark, small, "meta_files"), training.MAIN_DATASET
        ).collect()
    )
    rows_with_genus = [row for row in rows if genera.get(row.species)]
    assert np.mean([row.correct for row in rows]) > 0.75
    assert (
        np.mean([row.predicted_genus == genera[row.species] for row in rows_with_genus])
        > 0.6
    )
    assert read_network(
        spark, find_run_folder(tmp_path, "cosine") / "species_head.parquet"
    ).classes["genus"]


def test_head_trained_on_images_has_same_accuracy_on_extracted_features(
    spark, tables, tmp_path
):
    rows = training.train_from_image_folder(spark, tables, tmp_path).collect()
    run_dir = find_run_folder(tmp_path, "cosine")
    accuracy = np.mean([row.correct for row in rows])
    assert (
        accuracy
        > 0.75
        > 4 * Counter(row.species for row in rows).most_common(1)[0][1] / len(rows)
    )
    assert all(len(set(row.top5)) == 5 and row.predicted == row.top5[0] for row in rows)
    unknown_species = {row.species for row in rows} - read_json(
        run_dir, "label_map"
    ).keys()
    assert read_json(run_dir, "report")["only_in_val"] == sorted(unknown_species)

    features_df = training.extract_backbone_features(
        spark, tables, tmp_path, backbone="cosine"
    )
    undecodable = read_output_rows(spark, tmp_path / "undecodable")
    assert features_df.filter("size(features) = 32").count() == features_df.count()
    assert (
        features_df.count() + len(undecodable)
        == get_labelled_files(read_table(spark, tables, "image_files")).count()
    )
    run_undecodable = [
        row
        for row in undecodable
        if row.file_path.startswith(("photos_main/train/", "photos_main/val/"))
    ]
    assert_same_rows(read_output_rows(spark, run_dir / "undecodable"), run_undecodable)
    (result,) = evaluation.evaluate_checkpoints(
        spark, {"*": tmp_path, "head_weights": run_dir / "species_head.parquet"}
    ).collect()
    assert (result.n_samples, result.top_1_acc) == (len(rows), approx(accuracy))
    assert read_json(run_dir, "species_head_accuracy")["top_5_acc"] == approx(
        result.top_5_acc
    )

    recomputed = compute_val_accuracies(
        spark, tables, tmp_path, run_dir / "species_head.parquet"
    )
    assert recomputed == approx((len(rows), accuracy, result.top_5_acc))


def test_classify_image_folder_matches_onnx_reference(spark, tiny, tmp_path):
    onnxruntime = pytest.importorskip("onnxruntime")
    evaluation.classify_image_folder(spark, tiny, tmp_path)
    rows = sorted(evaluation.classify_image_folder(spark, tiny, tmp_path).collect())
    (model,) = (
        row["onnx_model"]
        for row in read_rows(tiny, "backbones")
        if row["backbone_name"] == "bb_main"
    )
    session = onnxruntime.InferenceSession(model)
    file_rows = read_rows(tiny, "image_files")
    images = {row["file_path"]: decode(row["content"]) for row in file_rows}
    heads = pq.read_table(
        f"{tiny}/backbone_heads.parquet",
        filters=[("checkpoint_name", "=", "ckpt_photos")],
    )
    pq.write_table(heads, tmp_path / "head.parquet")
    sampled = [row for row in rows if images[row.file_path]][::5]
    tensors = [
        normalise(
            np.divide(*resize_bilinear(images[row.file_path].rgb, 224))
        ).transpose(2, 0, 1)
        for row in sampled
    ]
    features = session.run(None, {"pixels": np.array(tensors, np.float32)})[0]
    names, all_probs = predict_from_checkpoint(
        tmp_path / "head.parquet", [{"features": values} for values in features]
    )
    for row, probs in zip(sampled, all_probs):
        ranked = [names[i] for i in np.argsort(-probs)]
        assert row[4:7] == (ranked[0], approx(probs.max(), abs=1e-4), ranked[:5])
        if row.species in names:
            loss = -np.log(probs[names.index(row.species)])
            assert row[7:] == (ranked.index(row.species) + 1, approx(loss, abs=1e-3))

    undecodable = [row for row in rows if not images[row.file_path]]
    assert undecodable and all(row[4:] == (None,) * 5 for row in undecodable)
    assert_same_rows(
        read_output_rows(spark, tmp_path / "undecodable"),
        [row[:1] for row in undecodable],
    )
    unknown_counts = Counter(
        row.species for row in rows if row.predicted and row.species not in names
    )
    assert dict(read_output_rows(spark, tmp_path / "unknown_labels")) == unknown_counts
    logged, latest = (
        read_output_rows(spark, tmp_path / name)
        for name in ("ckpt_photos_evaluation_log", "evaluation")
    )
    assert len(logged) == 2 * len(latest)


def test_rejects_head_trained_on_different_backbone(spark, tiny):
    with pytest.raises(ValueError, match="bb_small, not on bb_main"):
        evaluation.classify_image_folder(
            spark, tiny, checkpoint="ckpt_small", backbone="bb_main"
        )


def test_fine_tuning_updates_backbone_and_beats_frozen_baseline(spark, small, tmp_path):
    rows = training.finetune_full_network(spark, small, tmp_path).collect()
    run_dir = find_run_folder(tmp_path, "tag")
    baseline = evaluation.classify_image_folder(spark, small).filter(
        "dataset = 'photos_main' AND split = 'val'"
    )
    baseline = baseline.filter("predicted IS NOT NULL").collect()
    assert sorted((r.file_path, r.start_predicted) for r in rows) == sorted(
        (r.file_path, r.predicted) for r in baseline
    )
    assert sum(row.predicted_species == row.species for row in rows) > sum(
        row.true_rank == 1 for row in baseline
    )
    tuned = read_network(spark, run_dir / "finetune.parquet")
    for name, initial_weights in load_pretrained(
        spark, small, "bb_main"
    ).layers.items():
        assert not np.allclose(tuned.layers[name], initial_weights)
    with pytest.raises(ValueError, match=f"not on {tuned.backbone}"):
        evaluation.classify_image_folder(
            spark, small, backbone=run_dir / "finetune.parquet"
        )

    n_batches = -(-read_json(run_dir, "report")["n_train"] // 512)
    options = read_json(run_dir, "options")["finetune"]
    assert (
        np.load(run_dir / "finetune_optimiser.npz")["steps"]
        == n_batches * options["best_epoch"]
    )

    zero_lr_recipe = replace(training.FINE_TUNING, epochs=1, lr=0.0)
    original_bytes = (run_dir / "finetune.parquet").read_bytes()
    resumed_df = training.finetune_full_network(
        spark,
        small,
        checkpoint_file=run_dir / "finetune.parquet",
        recipe=zero_lr_recipe,
    )
    assert_same_rows(
        resumed_df.collect(),
        [(*row[:3], row.predicted_species, *row[4:]) for row in rows],
    )
    assert (find_run_folder(run_dir, "tag") / "finetune.parquet").exists() and (
        run_dir / "finetune.parquet"
    ).read_bytes() == original_bytes


def test_interrupted_run_keeps_best_checkpoint(spark, tiny, tmp_path, monkeypatch):
    def fail_on_second_epoch(run, recipe, metrics):
        if metrics.epoch == 2:
            raise InterruptedError("crash made up for the test")

    training.finetune_full_network(
        spark, tiny, tmp_path / "short", recipe=replace(training.FINE_TUNING, epochs=1)
    )
    monkeypatch.setattr(RunFolder, "log_figures", fail_on_second_epoch)
    with pytest.raises(InterruptedError):
        training.finetune_full_network(spark, tiny, tmp_path / "dead")
    one_epoch_dir, interrupted_dir = (
        find_run_folder(tmp_path / name, "tag") for name in ("short", "dead")
    )
    assert read_json(interrupted_dir, "options")["finetune"]["best_epoch"] == 1
    assert pq.read_table(interrupted_dir / "finetune.parquet") == pq.read_table(
        one_epoch_dir / "finetune.parquet"
    )


def test_two_stage_training_matches_lr_schedule_early_stopping_and_checkpoints(
    spark, small, tmp_path
):
    stages = training.train_two_stages(spark, small, tmp_path).collect()
    run_dir = find_run_folder(tmp_path, "bb_main")
    assert 0.5 < stages[0].top_1_acc < stages[1].top_1_acc
    for stage in stages:
        recomputed = compute_val_accuracies(
            spark, small, tmp_path, run_dir / f"{stage.stage}.parquet"
        )
        assert recomputed == approx((stage.n_val, stage.top_1_acc, stage.top_5_acc))
        val_history = enumerate(zip(stage.val_loss, stage.val_acc), 1)
        metrics = [
            {"epoch": epoch, "loss": loss, "accuracy": accuracy}
            for epoch, (loss, accuracy) in val_history
        ]
        logs = make_tables(
            spark,
            epoch_metrics=metrics,
            training_runs=[{"run_id": 1, "lr": stage.lr[0], "patience": 3}],
        )
        assert [
            row.next_lr
            for row in sorted(runs.lr_plateau_on_loss(spark, logs).collect())
        ][:-1] == stage.lr[1:]
        early_stop = runs.early_stop_on_loss(spark, logs).first()
        assert early_stop.best_epoch == stage.best_epoch and len(stage.lr) in (
            early_stop.stop_epoch,
            20,
            40,
        )
    for name, initial_weights in load_pretrained(
        spark, small, "bb_main"
    ).layers.items():
        np.testing.assert_array_equal(
            read_network(spark, run_dir / "pretrain.parquet").layers[name],
            initial_weights,
        )
    assert (run_dir / "log.txt").read_text().count("training took") == 2


def test_skips_genus_head_without_metadata_and_counts_empty_folders_as_classes(
    spark, tiny, tmp_path
):
    contents = {
        f"photos_main/{split}/b/1": png(make_noise_image(4, 6))
        for split in ("train", "val")
    }
    contents["photos_main/train/a/"] = None
    data = make_tables(spark, image_files=files(contents)) | {
        "backbones": f"{tiny}/backbones.parquet"
    }
    recipes = {
        "pretrain": replace(training.PRETRAINING, epochs=1),
        "finetune": replace(training.FINE_TUNING, epochs=1),
    }
    training.train_two_stages(
        spark, data, tmp_path, augmentation="mirror_and_turn", **recipes
    )
    assert read_network(
        spark, find_run_folder(tmp_path, "bb_main") / "finetune.parquet"
    ).classes == {"species": ["a", "b"]}


def test_only_train_images_are_augmented_with_eight_orientations(spark):
    images_df = table(
        spark,
        "image_files",
        files(
            {
                f"d/{split}/a/1": png(make_noise_image(2, 2))
                for split in ("train", "val")
            }
        ),
    )
    train, val = sorted(
        extract_features(
            get_labelled_files(images_df), np.ravel, "mirror_and_turn"
        ).collect()
    )
    assert (
        len({tuple(view) for view in np.reshape(train.features, (-1, 12))})
        == len(AUGMENTATION_VIEWS["mirror_and_turn"])
        == 8
    )
    assert (
        val.features == train.features[:12] == make_noise_image(2, 2).ravel().tolist()
    )


def build_pooling_model(image_size):
    """Build a minimal serialised ONNX model that outputs the mean of each of its three input channels."""

    def encode_field(number, value):
        return (
            bytes([number << 3, value])
            if isinstance(value, int)
            else bytes([number << 3 | 2, len(value)]) + value
        )

    def encode_value_info(name, shape):
        dimensions = b"".join(encode_field(1, encode_field(1, size)) for size in shape)
        return encode_field(1, name) + encode_field(
            2, encode_field(1, encode_field(1, 1) + encode_field(2, dimensions))
        )

    node = (
        encode_field(1, b"x")
        + encode_field(2, b"y")
        + encode_field(4, b"GlobalAveragePool")
    )
    graph_io = encode_field(
        11, encode_value_info(b"x", (1, 3, image_size, image_size))
    ) + encode_field(12, encode_value_info(b"y", (1, 3, 1, 1)))
    return (
        encode_field(1, 8)
        + encode_field(7, encode_field(1, node) + encode_field(2, b"g") + graph_io)
        + encode_field(8, encode_field(2, 13))
    )


def test_onnx_backbone_receives_normalised_images(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    model_path = tmp_path / "pooling.onnx"
    model_path.write_bytes(build_pooling_model(6))
    pixels = {
        "dark": make_noise_image(6, 6) // 4,
        "bright": 255 - make_noise_image(6, 6) // 4,
    }
    contents = {
        f"photos_main/{split}/{name}/1": png(pixels[name])
        for split in ("train", "val")
        for name in pixels
    }
    data = make_tables(spark, image_files=files(contents))
    for row in training.extract_backbone_features(
        spark, data, backbone=model_path
    ).collect():
        assert row.features == approx(
            normalise(pixels[row.species]).mean(axis=(0, 1)), abs=1e-5
        )
    rows = training.train_from_image_folder(
        spark, data, backbone=model_path, recipe=replace(training.LINEAR, epochs=1)
    ).collect()
    assert [row.correct for row in rows] == [True, True]
