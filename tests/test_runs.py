import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from sporeprint.learning.rules import (
    AccuracyPlateauScheduler,
    EarlyStopping,
    LossPlateauScheduler,
)
from sporeprint.plans import runs, runs_sql
from tests.builders import DEFAULT_TIMESTAMP, published, save_tables, make_tables
from tests.comparison import assert_matches_sql, settings


@pytest.fixture(scope="module", params=[1, 20_000], ids=["short", "sliced"])
def erratic_runs(request, spark, tmp_path_factory):
    """Generate training runs with gaps, ties, duplicates, nulls, NaN and infinities, logged in random order."""
    rng = random.Random(5)
    values = [
        None,
        math.nan,
        math.inf,
        0.0,
        -0.5,
        0.5,
        0.504,
        0.508,
        0.6,
        0.00005,
        0.03125,
        0.09375,
    ]
    metrics = [
        {
            "run_id": run_id,
            "epoch": epoch,
            "phase": phase,
            "loss": rng.choice(values),
            "accuracy": rng.choice(values),
        }
        | {"lr": rng.choice([None, 1e-4, 9.9e-5, 2.0**-44])}
        for run_id in range(80)
        for epoch in rng.sample(
            range(1, 40 * request.param, request.param), rng.randrange(30)
        )
        for phase in rng.sample(["train", "val", "test"], 2)
    ]
    run_configs = [
        {
            "run_id": run_id,
            "lr": rng.choice([0.1, 5e-8, 1.2e-8, 1e-9]),
            "patience": rng.randrange(4),
            "cooldown": rng.randrange(4),
        }
        | {
            "min_delta": rng.choice([0.0, 0.01]),
            "parent_run_id": rng.choice([None, rng.randrange(90)]),
        }
        for run_id in range(5, 85)
    ]
    data = make_tables(
        spark,
        epoch_metrics=rng.sample(metrics * 2, 2 * len(metrics)),
        training_runs=run_configs,
    )
    return save_tables(data, tmp_path_factory.mktemp("runs"))


@pytest.mark.parametrize("name", runs.__all__)
def test_jobs_match_reference_sql_on_erratic_runs(spark, erratic_runs, name):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_sql(
            getattr(runs, name)(spark, erratic_runs),
            erratic_runs,
            getattr(runs_sql, name.upper()),
        )


def trace_rule(rule, metric_values, attribute):
    return [rule.observe(value) or getattr(rule, attribute) for value in metric_values]


def test_schedulers_and_early_stopping_match_known_values():
    loss_scheduler = LossPlateauScheduler(1.0, patience=1, cooldown=1)
    assert trace_rule(loss_scheduler, [5, 4.96, 5, 5, 5, 5], "lr") == [
        1,
        1,
        0.25,
        0.25,
        0.25,
        0.0625,
    ]
    assert trace_rule(
        AccuracyPlateauScheduler(1.0, patience=1, cooldown=2),
        [0.5, 0.505, 0.5, 0.5],
        "lr",
    ) == [1, 0.25, 0.25, 0.0625]
    assert (
        trace_rule(
            EarlyStopping(2, 0.005), [0.5, 0.504, 0.508, 0.51, 0.512, 0.9], "stopped"
        )
        == [False] * 4 + [True] * 2
    )


def test_best_epoch_excludes_stopping_epoch(spark):
    metrics = [
        {"epoch": epoch, "loss": 1.0, "accuracy": epoch / 10} for epoch in range(1, 9)
    ]
    assert runs.early_stop_on_loss(
        spark, make_tables(spark, epoch_metrics=metrics)
    ).collect() == [(1, 8, 6, 5, 0.5)]


def test_logs_are_written_in_epoch_order(spark, tmp_path):
    values = {
        "loss": 0.03125,
        "species_loss": 0.00005,
        "genus_loss": math.inf,
        "lr": 6.25e-06,
    }
    metrics = [
        {"epoch": 10, "phase": "val"},
        {"epoch": 10, "phase": "train"},
        {"epoch": 2, "phase": "train"} | values,
    ]
    runs.training_log_lines(
        spark,
        make_tables(spark, epoch_metrics=metrics, training_runs=[{"run_id": 1}]),
        tmp_path,
    )
    assert (published(spark, tmp_path / "logs") / "1.txt").read_text().splitlines() == [
        " >> [Epoch 2/9]   Train Loss: 0.0312  Species Loss: 0.0001  Genus Loss: inf  Train Acc: nan"
        "  Current lr: 6.25e-06",
        " >> [Epoch 10/9]   Train Loss: nan  Species Loss: nan  Genus Loss: nan  Train Acc: nan  Current lr: nan",
        " >> [Epoch 10/9]   Val Loss: nan  Species Loss: nan  Genus Loss: nan  Val Acc: nan  ",
    ]


def test_writes_one_complete_log_file_per_run(spark, erratic_runs, tmp_path):
    expected = [
        row.line
        for row in sorted(
            runs.training_log_lines(spark, erratic_runs, tmp_path).collect()
        )
    ]
    log_files = sorted(
        published(spark, tmp_path / "logs").iterdir(), key=lambda file: int(file.stem)
    )
    assert [
        line for file in log_files for line in file.read_text().splitlines()
    ] == expected


def read_json_lines(spark, directory):
    return [
        json.loads(line)
        for part in published(spark, directory).glob("part-*")
        for line in part.read_text().splitlines()
    ]


def test_writes_one_learning_curve_record_per_run(spark, erratic_runs, tmp_path):
    curves = defaultdict(lambda: defaultdict(list))
    for row in sorted(runs.learning_curves(spark, erratic_runs, tmp_path).collect()):
        for metric in ("train_acc", "val_acc", "train_loss", "val_loss"):
            curves[row.run_id][metric].append(
                row[metric]
                if row[metric] is None or math.isfinite(row[metric])
                else json.dumps(row[metric])
            )
    records = read_json_lines(spark, tmp_path / "histories")
    assert len(records) == len(curves)
    assert {record.pop("run_id"): record for record in records} == curves


def test_manifests_ignore_session_time_zone(spark, tmp_path):
    dst_gap_time = datetime(2025, 3, 30, 2, 30, 0, 900_000)
    rows = [
        {
            "run_id": 1,
            "started_at": dst_gap_time,
            "ended_at": dst_gap_time + timedelta(hours=26, seconds=7.9),
        },
        {
            "run_id": 2,
            "parent_run_id": 1,
            "stage": "finetune",
            "lr": 5e-05,
            "ended_at": DEFAULT_TIMESTAMP - timedelta(seconds=0.5),
        },
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        manifests = sorted(
            runs.run_manifests(
                spark, make_tables(spark, training_runs=rows), tmp_path
            ).collect()
        )
    assert manifests == [
        (
            1,
            1,
            "net_20250330_023000",
            "net_pt_ep9_bs8_lr0.001.pth",
            "1560m 7s",
            "02:00:07",
        ),
        (
            2,
            1,
            "net_20250330_023000/tag_20250201_120000",
            "net_ft_ep9_bs8_lr5e-05.pth",
            None,
            None,
        ),
    ]
    written = {
        (record["run_dir"], record["lr"])
        for record in read_json_lines(spark, tmp_path / "manifests")
    }
    assert written == {(manifests[0].run_dir, 0.001), (manifests[1].run_dir, 5e-05)}


def test_only_complete_dense_label_maps_are_valid(spark):
    # Synthetic label maps; all but the first are intentionally invalid.
    label_maps = [
        '{"\\u00e9": 1, "b": 2, "a": 0}',
        None,
        "{}",
        "[]",
        '[{"a": 0}]',
        '{"a": 0',
        '{"a": 0} x',
        '{"a": 1}',
        '{"a": "0"}',
    ]
    label_maps += [
        '{"a": 0.5}',
        '{"a": null}',
        '{"a": false}',
        '{"a": 0, "a": 1}',
        '{"a": 0, "b": 0}',
        '{"a": 4294967296}',
    ]
    data = make_tables(
        spark,
        training_runs=[
            {"run_id": i, "label_map": text} for i, text in enumerate(label_maps)
        ],
    )
    rows = sorted(runs.class_label_lists(spark, data).collect())
    assert rows == [
        (0, True, 3, ["a", "é", "b"]),
        *((i, False, None, None) for i in range(1, len(label_maps))),
    ]
