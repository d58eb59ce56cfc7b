"""Reduce logged per-sample logits to a few metrics before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from sporeprint.functions.logits import (
    argmax_class,
    confidence,
    cross_entropy,
    is_scorable,
    label_rank,
    top_k_classes,
)

EPOCH_KEY = ["run_id", "epoch", "phase"]
SAMPLE_KEY = [*EPOCH_KEY, "sample_id"]

_SPECIES_COLUMNS = ("species_logits", "species_label")
_GENUS_COLUMNS = ("genus_logits", "genus_label")


def compute_row_scores(sample_logits: DataFrame) -> DataFrame:
    """Compute metrics for each logged row of a batch or streaming DataFrame. Spark evaluates only those selected.

    All metrics are null unless the species logits are ``scorable``. ``genus_loss`` also needs scorable genus logits.
    """
    metrics = {
        "predicted": argmax_class("species_logits"),
        "is_right": argmax_class("species_logits") == col("species_label"),
        "confidence": confidence("species_logits"),
        "top5": top_k_classes("species_logits"),
        "true_rank": label_rank(*_SPECIES_COLUMNS),
        "species_loss": cross_entropy(*_SPECIES_COLUMNS),
        "genus_loss": when(
            is_scorable(*_GENUS_COLUMNS), cross_entropy(*_GENUS_COLUMNS)
        ),
    }
    scorable = col("scorable")
    return sample_logits.withColumn("scorable", is_scorable(*_SPECIES_COLUMNS)).select(
        *SAMPLE_KEY,
        "batch_no",
        scorable,
        *(when(scorable, value).alias(name) for name, value in metrics.items()),
    )


def compute_sample_scores(sample_logits: DataFrame) -> DataFrame:
    """Return :func:`compute_row_scores` for the scorable rows, deduplicated by sample key."""
    return (
        compute_row_scores(sample_logits).filter("scorable").dropDuplicates(SAMPLE_KEY)
    )
