"""Jobs that compute loss and accuracy from per-sample logits logged during training. Duplicate rows are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from sporeprint.functions.logits import top_k_accuracies
from sporeprint.functions.strict_json import parse_label_map
from sporeprint.operators.joins import salted_join, adaptive_skew_join
from sporeprint.operators.logged_outputs import (
    EPOCH_KEY,
    SAMPLE_KEY,
    compute_row_scores,
    compute_sample_scores,
)
from sporeprint.operators.ranking import OrderedSeries
from sporeprint.sources.catalog import Inputs, read_table
from sporeprint.sources.change_log import ChangeLog
from sporeprint.sources.locations import PathLike
from sporeprint.workspace import materialize, resolve_output_dir

__all__ = [
    "batch_running_loss",
    "epoch_summary",
    "logged_topk_accuracy",
    "pair_predictions",
    "sample_losses",
]


def sample_losses(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the prediction, confidence, top-5 classes, true-class rank and loss for each logged sample.

    All five columns are null for a sample that cannot be scored.
    """
    scores = compute_row_scores(
        read_table(spark, data, "sample_logits")
    ).withColumnRenamed("species_loss", "loss")
    return scores.select(
        *SAMPLE_KEY, "predicted", "confidence", "top5", "true_rank", "loss"
    ).distinct()


def epoch_summary(
    spark: SparkSession, data: Inputs, output_dir: PathLike | None = None
) -> DataFrame:
    """Compute each epoch's species loss, genus loss, total loss and accuracy as unweighted means over its samples.

    New and changed rows are upserted into the ``metrics`` ``ChangeLog``, keyed by run, epoch and phase. Reruns are
    idempotent, and adding a training run does not touch the files of other runs, even during concurrent writes.
    """
    job_dir = resolve_output_dir(spark, output_dir, "epoch_summary")
    n_samples = count_if("scorable")
    species_loss = avg("species_loss")
    genus_loss = when(n_samples > 0, coalesce(avg("genus_loss"), lit(0.0)))
    samples = compute_row_scores(
        read_table(spark, data, "sample_logits")
    ).dropDuplicates(SAMPLE_KEY)
    summary = materialize(
        samples.groupBy(EPOCH_KEY).agg(
            n_samples.alias("n_samples"),
            count_if(~col("scorable")).alias("n_skipped"),
            species_loss.alias("species_loss"),
            genus_loss.alias("genus_loss"),
            (species_loss + genus_loss).alias("loss"),
            try_divide(count_if("is_right"), n_samples).alias("accuracy"),
        )
    )
    metrics_log = ChangeLog(spark, job_dir / "metrics", EPOCH_KEY)
    changed = summary
    if (
        existing := metrics_log.read(like=summary.select("run_id").distinct())
    ) is not None:
        # Compare at float precision: the last digits of a mean depend on summation order and are not a real change.
        row = struct(
            *(
                col(name).cast("float" if dtype == "double" else dtype)
                for name, dtype in summary.dtypes
            )
        )
        changed = (
            summary.withColumn("row", row)
            .join(existing.select(row.alias("row")), "row", "left_anti")
            .drop("row")
        )
    if existing is None or not changed.isEmpty():
        metrics_log.write(changed)
    return summary


def batch_running_loss(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute per-batch loss and the running loss and accuracy within each epoch, weighted by batch size."""
    logits = read_table(spark, data, "sample_logits")
    batches = (
        compute_sample_scores(logits)
        .groupBy(*EPOCH_KEY, "batch_no")
        .agg(
            count("*").alias("n_samples"),
            F.sum("species_loss").alias("loss"),
            count_if("is_right").alias("hits"),
        )
    )
    running_totals = OrderedSeries.measured(logits, EPOCH_KEY, "batch_no").running(
        batches,
        F.sum,
        samples_so_far="n_samples",
        loss_so_far="loss",
        hits_so_far="hits",
    )
    return running_totals.selectExpr(
        *EPOCH_KEY,
        "batch_no",
        "n_samples",
        "loss / n_samples AS batch_loss",
        "loss_so_far / samples_so_far AS running_loss",
        "hits_so_far / samples_so_far AS running_accuracy",
    )


def logged_topk_accuracy(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute top-1 to top-5 validation accuracy for every run and epoch."""
    val_scores = compute_sample_scores(
        read_table(spark, data, "sample_logits").filter(col("phase") == "val")
    )
    return val_scores.groupBy("run_id", "epoch").agg(
        count("*").alias("n_samples"), *top_k_accuracies("true_rank")
    )


def pair_predictions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Join each run's final-epoch validation predictions, as species names, to the ground-truth labels.

    Names come from the run's own label map. Labels are joined on sample id, never on row position.
    """
    val_logits = read_table(spark, data, "sample_logits").filter(col("phase") == "val")
    last_epochs = val_logits.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    scores = (
        compute_row_scores(val_logits)
        .filter("scorable")
        .withColumnRenamed("predicted", "predicted_idx")
    )
    preds = scores.select("run_id", "sample_id", "epoch", "predicted_idx")
    final_preds = salted_join(
        preds, last_epochs, ["run_id", "epoch"], "left_semi", spread_by="sample_id"
    ).distinct()
    class_names = (
        read_table(spark, data, "training_runs")
        .select("run_id", inline(parse_label_map(col("label_map"))))
        .groupBy("run_id", col("idx").alias("predicted_idx"))
        .agg(F.min("name").alias("predicted_species"))
    )
    labels = read_table(spark, data, "image_features").select(
        "sample_id", col("species").alias("true_species")
    )
    joined = adaptive_skew_join(
        final_preds, class_names, ["run_id", "predicted_idx"], "left"
    ).join(labels, "sample_id", "left")
    return joined.selectExpr(
        *preds.columns,
        "predicted_species",
        "true_species",
        "predicted_species = true_species AS correct",
    )
