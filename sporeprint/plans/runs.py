"""Training run tracking jobs: early stopping, learning rate schedules, learning curves, logs, manifests and results.

Epochs are ordered by epoch number, regardless of when they were logged. Duplicate log rows are ignored.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    initcap,
    isnan,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from sporeprint.functions.formatting import (
    LOG_LINE_FORMAT,
    format_clock_time,
    format_four_decimals,
    format_minutes_seconds,
    format_run_timestamp,
    format_shortest_float,
)
from sporeprint.functions.strict_json import class_labels
from sporeprint.learning.rules import (
    AccuracyPlateauScheduler,
    EarlyStopping,
    LossPlateauScheduler,
    PlateauScheduler,
)
from sporeprint.operators.epochs import (
    replay_epochs,
    get_val_epochs,
    with_early_stopping_state,
)
from sporeprint.operators.joins import salted_join
from sporeprint.operators.lineage import resolve_root_paths
from sporeprint.operators.ranking import OrderedSeries, keep_first_per_group
from sporeprint.sources.catalog import Inputs, read_table
from sporeprint.sources.documents import (
    write_json_lines,
    write_json_series,
    write_text_files,
)
from sporeprint.sources.locations import PathLike
from sporeprint.sources.tables import new_version
from sporeprint.workspace import materialize, resolve_output_dir

__all__ = [
    "best_runs_by_backbone",
    "class_label_lists",
    "early_stop_on_accuracy",
    "early_stop_on_loss",
    "learning_curves",
    "lr_plateau_on_accuracy",
    "lr_plateau_on_loss",
    "run_manifests",
    "training_log_lines",
]

_SCHEDULE_OPTIONS = ("lr", "patience", "cooldown", "min_delta", "factor")


def early_stop_on_loss(
    spark: SparkSession, data: Inputs, *, patience: int = 5
) -> DataFrame:
    """Find each run's early-stopping epoch based on validation loss, and the best epoch to keep weights from.

    The best epoch has the highest accuracy before the stop epoch. Ties go to the earliest epoch.
    """
    metrics = read_table(spark, data, "epoch_metrics")
    epochs = with_early_stopping_state(
        get_val_epochs(metrics),
        OrderedSeries.measured(metrics, ["run_id"], "epoch"),
        patience,
    )
    best = F.max(when(isnull("stop_epoch"), _best_epoch_sort_key("accuracy")))
    return epochs.groupBy("run_id").agg(
        count("*").cast("int").alias("n_epochs"),
        F.min("stop_epoch").alias("stop_epoch"),
        best["epoch"].alias("best_epoch"),
        best["accuracy"].alias("best_accuracy"),
    )


def early_stop_on_accuracy(
    spark: SparkSession, data: Inputs, *, patience: int = 10, min_delta: float = 0.005
) -> DataFrame:
    """Find each run's early-stopping epoch based on validation accuracy, and the epoch to restore."""
    epochs = get_val_epochs(
        read_table(spark, data, "epoch_metrics").filter("accuracy IS NOT NULL")
    )
    rule_factory = partial(EarlyStopping, patience, min_delta)
    states = replay_epochs(
        epochs,
        rule_factory,
        "accuracy",
        "stopped boolean, improved boolean, best double",
    )
    return states.groupBy("run_id").agg(
        F.min(when(col("stopped"), col("epoch"))).alias("stop_epoch"),
        F.max(when(col("improved"), col("epoch"))).alias("restore_epoch"),
        max_by("best", when(col("improved"), col("epoch"))).alias("restore_accuracy"),
    )


def lr_plateau_on_loss(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each run's learning rate schedule, reducing the rate when validation loss plateaus."""
    metrics = read_table(spark, data, "epoch_metrics")
    return _replay_lr_schedules(
        metrics,
        read_table(spark, data, "training_runs"),
        LossPlateauScheduler,
        "loss",
        "plateau",
    )


def lr_plateau_on_accuracy(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each run's learning rate schedule, reducing the rate when validation accuracy plateaus."""
    metrics = read_table(spark, data, "epoch_metrics").filter("accuracy IS NOT NULL")
    return _replay_lr_schedules(
        metrics,
        read_table(spark, data, "training_runs"),
        AccuracyPlateauScheduler,
        "accuracy",
        "reduced",
    )


def learning_curves(
    spark: SparkSession, data: Inputs, output_dir: PathLike | None = None
) -> DataFrame:
    """Pivot train and validation loss and accuracy to one row per epoch, with the running best validation accuracy.

    Writes ``histories``: one JSON record per run, with its four curves as equal-length lists.
    """
    job_dir = resolve_output_dir(spark, output_dir, "learning_curves")
    metrics = _read_train_val_metrics(spark, data)
    metric_aggs = {
        f"{phase}_{suffix}": F.max(when(col("phase") == phase, col(metric)))
        for phase in ("train", "val")
        for suffix, metric in (("loss", "loss"), ("acc", "accuracy"))
    }
    epochs = metrics.groupBy("run_id", "epoch").agg(
        *(expr.alias(name) for name, expr in metric_aggs.items())
    )
    with_best = OrderedSeries.measured(metrics, ["run_id"], "epoch").running(
        epochs, F.max, best=_best_epoch_sort_key("val_acc")
    )
    curves = materialize(
        with_best.selectExpr(
            *epochs.columns,
            "coalesce(best.accuracy, 0) AS best_val_acc",
            "best.epoch <=> epoch AS is_new_best",
        )
    )
    with new_version(job_dir / "histories") as version:
        write_json_series(
            curves, version, key="run_id", order="epoch", series=list(metric_aggs)
        )
    return curves


def training_log_lines(
    spark: SparkSession, data: Inputs, output_dir: PathLike | None = None
) -> DataFrame:
    """Format the epoch metrics as log lines and write each run's lines in order to ``logs/<run_id>.txt``."""
    job_dir = resolve_output_dir(spark, output_dir, "training_log_lines")
    key_cols = ["run_id", "epoch", "phase"]
    runs = read_table(spark, data, "training_runs").select("run_id", "epochs")
    phase = initcap("phase")
    losses = (
        format_four_decimals(col(name))
        for name in ("loss", "species_loss", "genus_loss")
    )
    lr_text = concat(lit("Current lr: "), format_shortest_float(col("lr")))
    suffix = when(col("phase") == "train", lr_text).otherwise("")
    line = format_string(
        LOG_LINE_FORMAT,
        "epoch",
        "epochs",
        phase,
        *losses,
        phase,
        format_four_decimals(col("accuracy")),
        suffix,
    )
    metrics = salted_join(
        _read_train_val_metrics(spark, data).dropDuplicates(key_cols),
        runs,
        ["run_id"],
        spread_by="epoch",
    )
    lines = materialize(metrics.select(*key_cols, line.alias("line")))
    file_name = concat("run_id", lit(".txt"))
    with new_version(job_dir / "logs") as version:
        write_text_files(
            lines, version, name=file_name, order=["epoch", "phase"], line=col("line")
        )
    return lines


def run_manifests(
    spark: SparkSession, data: Inputs, output_dir: PathLike | None = None
) -> DataFrame:
    """Derive each run's directory (nested under the runs it was resumed from), checkpoint file name and duration.

    Writes ``manifests``: one flat JSON record per run with its options and ``run_dir``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "run_manifests")
    runs = read_table(spark, data, "training_runs")
    prefix = when(isnull("parent_run_id"), col("model_name")).otherwise("tag")
    dir_name = concat_ws("_", prefix, format_run_timestamp(col("started_at")))
    run_dirs = resolve_root_paths(
        runs.select("run_id", "parent_run_id", dir_name).toDF("id", "parent", "name")
    )
    runs_with_dirs = runs.join(
        run_dirs.toDF("run_id", "root_run_id", "run_dir"), "run_id", "left"
    )
    option_cols = (
        "run_id",
        "parent_run_id",
        "model_name",
        "stage",
        "epochs",
        "batch_size",
        *_SCHEDULE_OPTIONS,
    )
    with new_version(job_dir / "manifests") as version:
        write_json_lines(runs_with_dirs.select(*option_cols, "run_dir"), version)

    stage = when(col("stage") == "pretrain", "pt").otherwise("ft")
    file_name_parts = (
        "model_name",
        stage,
        "epochs",
        "batch_size",
        format_shortest_float(col("lr")),
    )
    seconds = when(
        col("ended_at") >= col("started_at"),
        (col("ended_at") - col("started_at")).cast("bigint"),
    )
    return runs_with_dirs.select(
        "run_id",
        "root_run_id",
        "run_dir",
        format_string("%s_%s_ep%d_bs%d_lr%s.pth", *file_name_parts).alias(
            "checkpoint_file"
        ),
        format_minutes_seconds(seconds).alias("elapsed"),
        format_clock_time(seconds).alias("elapsed_clock"),
    )


def best_runs_by_backbone(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the best run and epoch per backbone and stage, with the learning rates of that run and its parent."""
    runs = read_table(spark, data, "training_runs")
    val_metrics = read_table(spark, data, "epoch_metrics").filter(col("phase") == "val")
    per_run = (
        val_metrics.groupBy("run_id")
        .agg(F.max(_best_epoch_sort_key("accuracy")).alias("best"))
        .dropna()
        .join(runs, "run_id")
    )
    candidates = per_run.select(
        "model_name",
        "stage",
        "run_id",
        "best.epoch",
        "best.accuracy",
        "lr",
        "parent_run_id",
    )
    best_runs = keep_first_per_group(
        candidates,
        ["model_name", "stage"],
        struct(-col("accuracy"), "run_id"),
        n_runs=count("*"),
    )
    parents = runs.select("run_id", "lr").toDF("parent_run_id", "parent_lr")
    return best_runs.join(parents, "parent_run_id", "left").select(
        "model_name",
        "stage",
        "n_runs",
        "run_id",
        "epoch",
        "accuracy",
        "lr",
        "parent_lr",
    )


def class_label_lists(spark: SparkSession, data: Inputs) -> DataFrame:
    """Convert each run's label map to the ordered class list that a deployed model needs, or flag it as invalid."""
    runs = read_table(spark, data, "training_runs").withColumn(
        "class_labels", class_labels(col("label_map"))
    )
    is_valid = isnotnull("class_labels")
    n_classes = array_size("class_labels")
    return runs.select(
        "run_id",
        is_valid.alias("is_valid"),
        n_classes.alias("n_classes"),
        "class_labels",
    )


def _best_epoch_sort_key(accuracy: str) -> Column:
    """Build a sort key whose maximum is the earliest epoch with the highest accuracy; null if that is NaN or <= 0."""
    sort_key = struct(
        col(accuracy).alias("accuracy"), (-col("epoch")).alias("earliness"), "epoch"
    )
    return when((col(accuracy) > 0) & ~isnan(accuracy), sort_key)


def _read_train_val_metrics(spark: SparkSession, data: Inputs) -> DataFrame:
    return read_table(spark, data, "epoch_metrics").filter(
        col("phase").isin("train", "val")
    )


def _replay_lr_schedules(
    epoch_metrics: DataFrame,
    runs: DataFrame,
    scheduler_cls: type[PlateauScheduler],
    figure: str,
    flag: str,
) -> DataFrame:
    epochs = get_val_epochs(epoch_metrics).join(
        runs.select("run_id", *_SCHEDULE_OPTIONS), "run_id"
    )
    states = replay_epochs(
        epochs,
        scheduler_cls,
        figure,
        "fired boolean, bad_epochs int, lr double",
        _SCHEDULE_OPTIONS,
    )
    return states.withColumnsRenamed({"fired": flag, "lr": "next_lr"})
