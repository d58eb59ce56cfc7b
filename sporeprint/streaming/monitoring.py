"""Streaming jobs over image features and the logs of active training runs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_set,
    count,
    explode,
    floor,
    inline,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from sporeprint.learning.checkpoints import distribute_checkpoints
from sporeprint.operators.epochs import comparable_loss, with_early_stopping_state
from sporeprint.operators.logged_outputs import (
    EPOCH_KEY,
    SAMPLE_KEY,
    compute_row_scores,
)
from sporeprint.operators.ranking import OrderedSeries
from sporeprint.operators.scoring import score
from sporeprint.plans.names import MAIN_CHECKPOINT
from sporeprint.sources.catalog import Inputs, read_table
from sporeprint.sources.change_log import ChangeLog
from sporeprint.sources.locations import PathLike
from sporeprint.streaming.runner import (
    StreamConfig,
    write_append_stream,
    write_change_log,
    deduplicate_stream,
    read_stream,
)
from sporeprint.workspace import materialize, resolve_output_dir

__all__ = ["stream_classify", "stream_early_stop", "stream_epoch_accuracy"]

# Maximum number of epoch losses per state row. A typical run fits entirely in part 0.
_EPOCHS_PER_PART = 1000


def stream_classify(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    checkpoint: str = MAIN_CHECKPOINT,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Append each incoming photo's predicted species to ``predictions``; invalid features yield null."""
    predictions = score(
        read_stream(spark, data, "image_features", pace),
        distribute_checkpoints(read_table(spark, data, "head_weights"), checkpoint),
        ["sample_id"],
        predicted="species.name",
        probability="species.probability",
    ).drop("checkpoint_name")
    return write_append_stream(
        predictions,
        resolve_output_dir(spark, output_dir, "stream_classify") / "predictions",
        pace,
    )


def stream_epoch_accuracy(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Upsert each epoch's running loss and accuracy into ``epoch_accuracy`` as training runs log their outputs.

    The state holds the sample keys seen so far and per-epoch sums, so a micro-batch updates only its own epochs.
    """
    scores = compute_row_scores(read_stream(spark, data, "sample_logits", pace)).filter(
        "scorable"
    )
    samples = deduplicate_stream(
        scores.select(*SAMPLE_KEY, "species_loss", "true_rank"), SAMPLE_KEY
    )
    epoch_metrics = samples.groupBy(EPOCH_KEY).agg(
        count("*").alias("n_samples"),
        avg("species_loss").alias("species_loss"),
        *(
            avg((col("true_rank") <= k).cast("double")).alias(f"top_{k}_acc")
            for k in (1, 5)
        ),
    )
    job_dir = resolve_output_dir(spark, output_dir, "stream_epoch_accuracy")
    return write_change_log(
        epoch_metrics, ChangeLog(spark, job_dir / "epoch_accuracy", EPOCH_KEY), pace
    )


def stream_early_stop(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    patience: int = 5,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Monitor the validation loss of active training runs and upsert early-stopping decisions into ``verdicts``.

    A late-arriving epoch can change a decision, so the state holds one loss per epoch, split into parts of bounded
    size. A run normally has only part 0. Any other parts are also written to ``later_parts``, so they can be
    looked up when part 0 is updated.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_early_stop")
    later_parts_log = ChangeLog(spark, job_dir / "later_parts", ["run_id", "part"])

    def compute_stop_decisions(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_df = materialize(batch_df)
        first_parts = batch_df.filter("part = 0")
        later_parts = batch_df.filter("part <> 0")
        if not later_parts.isEmpty():
            later_parts_log.write(later_parts, batch_id, pace.compact_every)
        stored_parts = later_parts_log.read(like=first_parts.select("run_id"))
        epoch_losses = (
            first_parts
            if stored_parts is None
            else first_parts.unionByName(stored_parts)
        ).select("run_id", inline("losses"))
        return (
            with_early_stopping_state(
                epoch_losses,
                OrderedSeries(["run_id"], "epoch", is_long=stored_parts is not None),
                patience,
            )
            .filter("stop_epoch IS NULL OR epoch = stop_epoch")
            .groupBy("run_id")
            .agg(
                F.max("stop_epoch").alias("stop_epoch"),
                nullif(F.min("best_loss"), lit(math.inf)).alias("best_loss"),
                max_by("bad_epochs", "epoch").alias("bad_epochs"),
            )
        )

    val_metrics = read_stream(spark, data, "epoch_metrics", pace).filter(
        col("phase") == "val"
    )
    part = floor(col("epoch") / _EPOCHS_PER_PART)
    # Also route every row to its run's part 0, so that update mode emits that part whenever the run changes.
    exploded_df = val_metrics.withColumn(
        "part", explode(array_distinct(array(lit(0), part)))
    )
    loss = when(col("part") == part, struct("epoch", comparable_loss().alias("loss")))
    losses_by_part = exploded_df.groupBy("run_id", "part").agg(
        collect_set(loss).alias("losses")
    )
    return write_change_log(
        losses_by_part,
        ChangeLog(spark, job_dir / "verdicts", ["run_id"]),
        pace,
        compute_stop_decisions,
    )
