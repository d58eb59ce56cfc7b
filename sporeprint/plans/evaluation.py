"""Jobs that run inference with saved checkpoints and evaluate them on the validation set."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    avg,
    bool_or,
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    try_divide,
    when,
)

from sporeprint.functions.arrays import is_valid_feature_vector
from sporeprint.functions.logits import top_k_accuracies
from sporeprint.learning.backbone import (
    extract_features,
    freeze_backbone,
    has_backbone,
    load_backbone,
)
from sporeprint.learning.checkpoints import (
    CheckpointLoader,
    read_network,
    distribute_checkpoints,
)
from sporeprint.operators.joins import build_name_pairs
from sporeprint.operators.scoring import (
    PAIR_COUNT_COLUMNS,
    count_pairwise_outcomes,
    score,
)
from sporeprint.operators.species_meta import get_dataset_genera
from sporeprint.plans.names import MAIN_CHECKPOINT, MAIN_DATASET, PHOTO_CHECKPOINT
from sporeprint.plans.pixels import picture_files
from sporeprint.sources.catalog import Inputs, read_table
from sporeprint.sources.change_log import ChangeLog
from sporeprint.sources.documents import write_text_files
from sporeprint.sources.locations import PathLike, resolve_location
from sporeprint.sources.tables import Table
from sporeprint.workspace import materialize, resolve_output_dir, run_concurrently

__all__ = [
    "classify_image_folder",
    "compare_checkpoints",
    "confusion_pairs",
    "evaluate_checkpoints",
    "genus_accuracy",
    "per_species_accuracy",
    "predict_top5",
    "score_heads",
]


def score_heads(
    spark: SparkSession, data: Inputs, *, checkpoint: str = MAIN_CHECKPOINT
) -> DataFrame:
    """Compute the raw species and genus logits for every photo, along with the argmax of each."""
    return score(
        read_table(spark, data, "image_features"),
        distribute_checkpoints(read_table(spark, data, "head_weights"), checkpoint),
        ["sample_id"],
        species_logits="species.logits",
        species_idx="species.idx",
        genus_logits="genus.logits",
        genus_idx="genus.idx",
    ).drop("checkpoint_name")


def predict_top5(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    checkpoint: str = MAIN_CHECKPOINT,
) -> DataFrame:
    """Predict the top-5 species for every photo, with probabilities normalized over all classes.

    Writes the ``predictions`` table. Samples whose features cannot be scored are written to ``unusable``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "predict_top5")
    top5_measures = {
        "class_idx": "species.top_idx",
        "class_name": "species.top_names",
        "probability": "species.top_probabilities",
    }
    checkpoints = distribute_checkpoints(
        read_table(spark, data, "head_weights"), checkpoint
    )
    scored_df = materialize(
        score(
            read_table(spark, data, "image_features"),
            checkpoints,
            ["sample_id"],
            **top5_measures,
        )
    )
    Table(spark, job_dir / "unusable").replace(
        scored_df.filter(isnull("class_idx")).select("sample_id")
    )
    exploded_df = scored_df.select(
        "sample_id", posexplode(arrays_zip(*top5_measures)).alias("position", "guess")
    )
    predictions = exploded_df.select(
        "sample_id", (col("position") + 1).alias("place"), "guess.*"
    )
    return Table(spark, job_dir / "predictions").replace(predictions)


def classify_image_folder(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    checkpoint: str = PHOTO_CHECKPOINT,
    checkpoint_file: PathLike | None = None,
    backbone: PathLike | None = None,
) -> DataFrame:
    """Predict the top-5 species for each file in the image folders, and compute the accuracy of each split.

    The head is loaded from ``checkpoint_file`` if given, otherwise from ``checkpoint`` in the ``backbone_heads``
    table. The checkpoint records its backbone, so ``backbone`` is only needed to point to an ONNX file. A backbone
    that does not match the head's raises ``ValueError``.

    Writes the tables ``predictions``, ``evaluation``, ``undecodable`` and ``unknown_labels``. The evaluation covers
    decodable files only; an unknown label counts as incorrect and is excluded from the loss. It is also appended to
    ``<checkpoint>_evaluation_log``, which is stored next to the checkpoint file if there is one.
    """
    job_dir = log_dir = resolve_output_dir(spark, output_dir, "classify_image_folder")
    if checkpoint_file is None:
        network = distribute_checkpoints(
            read_table(spark, data, "backbone_heads"), checkpoint
        )()[checkpoint]
    else:
        checkpoint_path = resolve_location(spark, checkpoint_file)
        network = read_network(spark, checkpoint_path)
        checkpoint = checkpoint_path.name.removesuffix(".parquet")
        log_dir = checkpoint_path.parent
    if network.backbone is None:
        raise ValueError(
            f"The checkpoint {checkpoint} does not say on which backbone it was trained"
        )
    if backbone is None and has_backbone(network):
        backbone_name, extractor = freeze_backbone(network)
    else:
        backbone_name, extractor = load_backbone(
            spark, data, backbone or network.backbone
        )
    if backbone_name != network.backbone:
        raise ValueError(
            f"The checkpoint {checkpoint} was trained on the backbone {network.backbone}, not on {backbone_name}"
        )

    heads = {checkpoint: network.above_backbone()}
    measures = {
        "predicted": "name",
        "probability": "probability",
        "top5": "top_names",
        "true_rank": "rank",
    }
    scored_df = score(
        extract_features(picture_files(spark, data), extractor),
        lambda: heads,
        ["file_path", "dataset", "split", "species"],
        **{
            column: f"species.{measure}"
            for column, measure in (measures | {"loss": "loss"}).items()
        },
    )
    predictions = Table(spark, job_dir / "predictions").replace(
        scored_df.drop("checkpoint_name")
    )
    decoded_df = predictions.filter("predicted IS NOT NULL")
    n_samples = count("*").alias("n_samples")
    metric_cols = n_samples, avg("loss").alias("loss"), *top_k_accuracies("true_rank")
    reports = {
        "evaluation": decoded_df.groupBy("dataset", "split").agg(*metric_cols),
        "undecodable": predictions.filter("predicted IS NULL").select("file_path"),
        "unknown_labels": decoded_df.filter("true_rank IS NULL")
        .groupBy("species")
        .agg(n_samples),
    }
    write_tasks = (
        partial(Table(spark, job_dir / table_name).replace, df)
        for table_name, df in reports.items()
    )
    log_entries = run_concurrently(spark, *write_tasks)[0].withColumn(
        "evaluated_at", current_timestamp()
    )
    ChangeLog(spark, log_dir / f"{checkpoint}_evaluation_log").write(log_entries)
    return predictions


def evaluate_checkpoints(
    spark: SparkSession, data: Inputs, output_dir: PathLike | None = None
) -> DataFrame:
    """Compute the mean loss and top-1 to top-5 accuracy of every checkpoint on the validation set.

    A species unknown to a head counts as incorrect and is excluded from the loss. Writes
    ``accuracies/<checkpoint>.json`` and appends the results to the ``evaluation_log`` table.
    """
    job_dir = resolve_output_dir(spark, output_dir, "evaluate_checkpoints")
    weights = read_table(spark, data, "head_weights")
    scored_df = _score_val(
        spark,
        data,
        distribute_checkpoints(weights),
        rank="species.rank",
        loss="species.loss",
    )
    metrics = scored_df.groupBy("checkpoint_name").agg(
        count("*").alias("n_samples"),
        count_if(isnull("rank")).alias("n_unknown"),
        avg("loss").alias("loss"),
        *top_k_accuracies("rank"),
    )
    results = _get_checkpoints_with_heads(weights, "species").join(
        metrics, "checkpoint_name", "left"
    )
    results = materialize(results.fillna(0, ["n_samples", "n_unknown"]))
    accuracies = struct(*(name for name in results.columns if name.startswith("top_")))
    write_text_files(
        results,
        job_dir / "accuracies",
        name=concat("checkpoint_name", lit(".json")),
        order=["checkpoint_name"],
        line=to_json(accuracies, {"ignoreNullFields": "false"}),
    )
    ChangeLog(spark, job_dir / "evaluation_log").write(
        results.withColumn("evaluated_at", current_timestamp())
    )
    return results


def per_species_accuracy(
    spark: SparkSession, data: Inputs, *, checkpoint: str = MAIN_CHECKPOINT
) -> DataFrame:
    """Compute validation accuracy and train sample count per species, to show which species need more photos."""
    weights = read_table(spark, data, "head_weights")
    checkpoints = distribute_checkpoints(weights, checkpoint)
    scored_df = _score_val(spark, data, checkpoints, rank="species.rank")
    # Emit two rows per sample in a single pass: one for the true species and one for the predicted species.
    stacked_df = scored_df.selectExpr(
        "stack(2, species, 'val', rank, predicted, 'predicted', NULL) AS (species, role, rank)"
    )
    has_valid_features = is_valid_feature_vector(
        "features", checkpoints()[checkpoint].n_inputs
    )
    train_df = (
        _read_labelled_features(spark, data, "train")
        .filter(has_valid_features)
        .select("species", lit("train").alias("role"))
    )
    classes_df = weights.filter(
        (col("checkpoint_name") == checkpoint) & (col("head") == "species")
    ).select(col("class_name").alias("species"), lit("class").alias("role"))
    roles = ("train", "val", "predicted", "class")
    n_train, n_val, n_predicted, n_class = (
        count_if(col("role") == role) for role in roles
    )
    return (
        stacked_df.unionByName(train_df.union(classes_df), allowMissingColumns=True)
        .groupBy("species")
        .agg(
            (n_val + n_class > 0).alias("is_listed"),
            n_train.alias("n_train"),
            n_val.alias("n_val"),
            n_predicted.alias("n_predicted"),
            *(
                try_divide(count_if(col("rank") <= k), n_val).alias(f"top_{k}_acc")
                for k in (1, 5)
            ),
        )
        .filter("is_listed")
        .drop("is_listed")
    )


def confusion_pairs(
    spark: SparkSession,
    data: Inputs,
    *,
    checkpoint: str = MAIN_CHECKPOINT,
    dataset: str = MAIN_DATASET,
) -> DataFrame:
    """Count misclassifications by true and predicted species, flagging pairs that share a genus in the metadata."""
    scored_df = _score_val(
        spark,
        data,
        distribute_checkpoints(read_table(spark, data, "head_weights"), checkpoint),
    )
    pair_counts = scored_df.groupBy("species", "predicted").agg(
        count("*").alias("n_samples")
    )
    # Window partitions stay small: after aggregation, a species has at most one row per class of the head.
    share = col("n_samples") / F.sum("n_samples").over(Window.partitionBy("species"))
    misclassified_df = pair_counts.withColumn("share", share).filter(
        col("species") != col("predicted")
    )
    return _with_genera(
        misclassified_df,
        get_dataset_genera(read_table(spark, data, "meta_files"), dataset),
    ).select(
        *misclassified_df.columns,
        (col("genus") == col("genus_of_predicted")).alias("same_genus"),
    )


def genus_accuracy(
    spark: SparkSession, data: Inputs, *, dataset: str = MAIN_DATASET
) -> DataFrame:
    """Compare each genus head's accuracy with a baseline that uses the genus of the predicted species."""
    weights = read_table(spark, data, "head_weights")
    scored_df = _score_val(
        spark, data, distribute_checkpoints(weights), predicted_genus="genus.name"
    )
    prediction_counts = scored_df.groupBy(scored_df.columns).agg(count("*").alias("n"))
    match_conditions = {
        "genus_head_acc": col("predicted_genus") == col("genus"),
        "via_species_acc": col("genus_of_predicted") == col("genus"),
        "agreement": col("genus_of_predicted") == col("predicted_genus"),
    }
    match_rates = (
        (F.sum(when(is_match, col("n")).otherwise(0)) / F.sum("n")).alias(name)
        for name, is_match in match_conditions.items()
    )
    metrics = (
        _with_genera(
            prediction_counts,
            get_dataset_genera(read_table(spark, data, "meta_files"), dataset),
        )
        .filter("genus IS NOT NULL")
        .groupBy("checkpoint_name")
        .agg(F.sum("n").alias("n_samples"), *match_rates)
    )
    return (
        _get_checkpoints_with_heads(weights, "species", "genus")
        .join(metrics, "checkpoint_name", "left")
        .fillna(0, ["n_samples"])
    )


def compare_checkpoints(spark: SparkSession, data: Inputs) -> DataFrame:
    """For each pair of checkpoints, count the validation samples that both, one or neither classifies correctly."""
    weights = read_table(spark, data, "head_weights")
    pair_key = ["checkpoint_a", "checkpoint_b"]
    partial_counts = count_pairwise_outcomes(
        _read_labelled_features(spark, data, "val"), distribute_checkpoints(weights)
    )
    counts = partial_counts.groupBy(pair_key).agg(
        *(F.sum(name).alias(name) for name in PAIR_COUNT_COLUMNS)
    )
    return (
        build_name_pairs(
            _get_checkpoints_with_heads(weights, "species"),
            "checkpoint_name",
            *pair_key,
        )
        .join(counts, pair_key, "left")
        .fillna(0)
    )


def _read_labelled_features(spark: SparkSession, data: Inputs, split: str) -> DataFrame:
    return read_table(spark, data, "image_features").filter(
        (col("split") == split) & col("species").isNotNull()
    )


def _score_val(
    spark: SparkSession, data: Inputs, checkpoints: CheckpointLoader, **measures: str
) -> DataFrame:
    """Return ``species``, ``predicted`` and the measures for each checkpoint and labelled val sample it can score."""
    scored_df = score(
        _read_labelled_features(spark, data, "val"),
        checkpoints,
        ["species"],
        predicted="species.name",
        **measures,
    )
    return scored_df.filter("predicted IS NOT NULL")


def _get_checkpoints_with_heads(weights: DataFrame, *heads: str) -> DataFrame:
    """Return the names of the checkpoints that have all of the given heads."""
    has_all = array_min(array(*(bool_or(col("head") == head) for head in heads)))
    return (
        weights.groupBy("checkpoint_name")
        .agg(has_all.alias("has_all"))
        .filter("has_all")
        .drop("has_all")
    )


def _with_genera(predictions: DataFrame, genera: DataFrame) -> DataFrame:
    predicted_genera = genera.toDF("predicted", "genus_of_predicted")
    return predictions.join(genera, "species", "left").join(
        predicted_genera, "predicted", "left"
    )
