"""Train classifiers on stored features or directly from image folders.

Every job writes a run folder (see ``sporeprint.learning.run_folder``) to its output directory and computes the
predictions it returns from the checkpoint saved there. The best weights are saved as soon as they are found.
Validation samples are used only for learning rate scheduling, early stopping and selecting the best epoch.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, xxhash64

from sporeprint.functions.arrays import all_finite, is_valid_feature_vector
from sporeprint.functions.logits import top_k_accuracies
from sporeprint.learning.backbone import (
    COSINE,
    N_FEATURES,
    AUGMENTATION_VIEWS,
    Augmentation,
    Extractor,
    make_input_extractor,
    extract_features,
    load_backbone,
    infer_feature_count,
    load_pretrained,
    attach_backbone,
)
from sporeprint.learning.checkpoints import (
    resolve_checkpoint_file,
    read_network,
    make_checkpoint_loader,
)
from sporeprint.learning.convex import fit_softmax_heads
from sporeprint.learning.network import BACKBONE_LAYERS, HEADS, Network
from sporeprint.learning.run_folder import RunFolder
from sporeprint.learning.samples import (
    MAX_CLASSES,
    SampleStats,
    CachedSamples,
    cached_samples,
    compute_sample_stats,
)
from sporeprint.learning.trainer import FitResult, TrainingConfig, fit
from sporeprint.operators.folders import (
    summarize_class_folders,
    get_labelled_files,
    filter_by_folders,
)
from sporeprint.operators.joins import lookup_join
from sporeprint.operators.partitioning import repartition_if_few_splits
from sporeprint.operators.scoring import score
from sporeprint.operators.species_meta import (
    get_dataset_genera,
    index_genus_labels,
    explode_meta_entries,
)
from sporeprint.plans.names import (
    MAIN_BACKBONE,
    MAIN_CHECKPOINT,
    MAIN_DATASET,
    PHOTO_CHECKPOINT,
)
from sporeprint.plans.pixels import picture_files
from sporeprint.sources.catalog import Inputs, read_table
from sporeprint.sources.locations import Location, PathLike
from sporeprint.sources.tables import Table
from sporeprint.workspace import create_local_df, materialize, resolve_output_dir

__all__ = [
    "extract_backbone_features",
    "finetune_full_network",
    "learning_rate_sweep",
    "resume_from_checkpoint",
    "train_dense_head",
    "train_from_image_folder",
    "train_head_full_batch",
    "train_multitask_heads",
    "train_species_head",
    "train_two_stages",
]

LINEAR = TrainingConfig()
# With a frozen backbone, the features of every augmented view are stored anyway.
FROM_PICTURES = TrainingConfig(all_views=True, best_per_head=True)
FULL_BATCH = TrainingConfig(batch_size=0, lr=0.005, monitor="none")
RESUMED = TrainingConfig(epochs=40, lr=0.02, stop_min_delta=0.002, must_beat_start=True)
PRETRAINING = TrainingConfig(
    lr=0.03, dropout=0.2, frozen_layers=len(BACKBONE_LAYERS), keep_before_stop=True
)
FINE_TUNING = TrainingConfig(
    epochs=40, batch_size=512, lr=0.02, dropout=0.2, keep_before_stop=True
)
DENSE = TrainingConfig(
    lr=0.001,
    optimiser="rmsprop",
    dropout=0.2,
    monitor="accuracy",
    stop_patience=10,
    stop_min_delta=0.005,
)


def train_species_head(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    max_iterations: int = 50,
    penalty: float = 10.0,
    tolerance: float = 1e-3,
    max_classes: int = MAX_CLASSES,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit the linear species head on frozen features with Spark ML and return the validation predictions."""
    solver_params = {
        "max_iterations": max_iterations,
        "penalty": penalty,
        "tolerance": tolerance,
    }
    run = RunFolder(
        resolve_output_dir(spark, output_dir, "train_species_head"),
        "species_head",
        solver="l-bfgs",
        **solver_params,
    )
    samples, stats = _select_samples(
        run, _read_feature_rows(spark, data, n_features), ["species"], max_classes
    )
    train_df = repartition_if_few_splits(
        samples.filter(col("split") == "train"), "sample_id"
    )
    saved_checkpoint = run.save_network(
        fit_softmax_heads(train_df, stats, n_features, **solver_params).network,
        "species_head",
    )
    measures = {
        "probability": "species.probability",
        "top5": "species.top_names",
        "rank": "species.rank",
    }
    predictions = materialize(
        _predict_val(samples, saved_checkpoint, "sample_id", **measures)
    )
    if stats.n_val:
        run.log_accuracies(
            "species_head", predictions.agg(*top_k_accuracies("rank")).first()
        )
    return predictions.drop("rank")


def train_multitask_heads(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    dataset: str = MAIN_DATASET,
    max_iterations: int = 300,
    penalty: float = 10.0,
    tolerance: float = 1e-6,
    max_classes: int = MAX_CLASSES,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Jointly train the species and genus heads on their summed loss, using genera from the dataset's metadata file.

    Spark ML fits both heads to convergence. The log records both losses and their sum, and the history file records
    the loss curves. Species without a genus are excluded and listed in the run's ``species_without_genus`` table.
    """
    solver_params = {
        "max_iterations": max_iterations,
        "penalty": penalty,
        "tolerance": tolerance,
    }
    job_dir = resolve_output_dir(spark, output_dir, "train_multitask_heads")
    run = RunFolder(
        job_dir, "multitask_heads", dataset=dataset, solver="l-bfgs", **solver_params
    )
    features_df = _with_genus(
        run,
        _read_feature_rows(spark, data, n_features),
        read_table(spark, data, "meta_files"),
        dataset,
    )
    features_df = features_df.withColumn("used", col("used") & col("genus").isNotNull())
    samples, stats = _select_samples(run, features_df, HEADS, max_classes)
    train_df = repartition_if_few_splits(
        samples.filter(col("split") == "train"), "sample_id"
    )
    network, objective_history = fit_softmax_heads(
        train_df, stats, n_features, **solver_params
    )
    saved_checkpoint = run.save_network(network, "multitask_heads")
    (run.location / "multitask_heads_history.json").write_json(objective_history)

    loss_columns = {f"{head}_loss": f"{head}.loss" for head in HEADS}
    scored_df = score(
        samples,
        make_checkpoint_loader(saved_checkpoint),
        ["split"],
        rank="species.rank",
        **loss_columns,
    )
    metrics_df = (
        scored_df.groupBy("split")
        .agg(*map(avg, loss_columns), *top_k_accuracies("rank"))
        .fillna(math.nan)
    )
    for split, species_loss, genus_loss, *top_k in sorted(metrics_df.collect()):
        loss_breakdown = (
            f"Species Loss: {species_loss:.4f}  Genus Loss: {genus_loss:.4f}"
        )
        run.log(
            f" >> {split.title()} Loss: {species_loss + genus_loss:.4f}  {loss_breakdown}"
        )
        if split == "val":
            run.log_accuracies("multitask_heads", top_k)
    return _predict_species_and_genus(samples, saved_checkpoint, ["sample_id", *HEADS])


def train_dense_head(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    hidden: Sequence[int] = (1024, 1024),
    recipe: TrainingConfig = DENSE,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train a head with hidden layers and dropout on frozen features and return the validation predictions."""
    run = RunFolder(
        resolve_output_dir(spark, output_dir, "train_dense_head"),
        "dense_head",
        hidden=list(hidden),
    )
    samples, stats = _select_samples(
        run,
        _read_feature_rows(spark, data, n_features),
        ["species"],
        recipe.max_classes,
    )
    initial_network = Network.untrained(n_features, stats.classes, hidden, recipe.seed)
    with cached_samples(samples, "sample_id", initial_network) as cached:
        _fit(run, cached, initial_network, {"dense_head": recipe})
    return _predict_val(
        samples,
        run.checkpoint("dense_head"),
        "sample_id",
        probability="species.probability",
    )


def train_head_full_batch(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    recipe: TrainingConfig = FULL_BATCH,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train the species head with full-batch gradient descent and return the training history.

    The result is deterministic up to cluster-dependent rounding, so it can be used to compare two environments.
    'train' metrics are measured before each epoch's update and 'val' metrics after it, on species seen in training.
    """
    run = RunFolder(
        resolve_output_dir(spark, output_dir, "train_head_full_batch"),
        "full_batch_head",
    )
    samples, stats = _select_samples(
        run,
        _read_feature_rows(spark, data, n_features),
        ["species"],
        recipe.max_classes,
    )
    initial_network = Network.untrained(n_features, stats.classes)
    with cached_samples(
        _filter_known_species(initial_network, samples), "sample_id", initial_network
    ) as cached:
        (result,) = _fit(run, cached, initial_network, {"full_batch_head": recipe})
    history = [
        (entry.epoch, entry.phase, entry.n_samples, entry.loss, entry.accuracy)
        for entry in result.history
    ]
    return create_local_df(
        spark,
        history,
        "epoch int, phase string, n_samples bigint, loss double, accuracy double",
    )


def learning_rate_sweep(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    rates: Sequence[float] = (0.0005, 0.001, 0.005),
    recipe: TrainingConfig = LINEAR,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train the species head at several learning rates and select the best by validation accuracy.

    All trials share the same passes over the data.
    """
    run = RunFolder(
        resolve_output_dir(spark, output_dir, "learning_rate_sweep"), "sweep"
    )
    samples, stats = _select_samples(
        run,
        _read_feature_rows(spark, data, n_features),
        ["species"],
        recipe.max_classes,
    )
    initial_network = Network.untrained(n_features, stats.classes)
    with cached_samples(samples, "sample_id", initial_network) as cached:
        results = _fit(
            run,
            cached,
            initial_network,
            {
                f"trial_{trial}": replace(recipe, lr=lr)
                for trial, lr in enumerate(rates, 1)
            },
        )
    trials = []
    for trial, result in enumerate(results, 1):
        top_k = result.best_val.top_k if result.best_val else [None]
        trials.append(
            (
                trial,
                result.recipe.lr,
                stats.n_val,
                result.best_epoch,
                top_k[0],
                top_k[-1],
            )
        )
    best_trial = max(trials, key=lambda row: row[-2] or 0)
    schema = "trial int, lr double, n_val bigint, best_epoch int, top_1_acc double, top_5_acc double, chosen boolean"
    return create_local_df(spark, [(*row, row is best_trial) for row in trials], schema)


def resume_from_checkpoint(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    checkpoint: str = MAIN_CHECKPOINT,
    checkpoint_file: PathLike | None = None,
    recipe: TrainingConfig = RESUMED,
) -> DataFrame:
    """Resume training a saved species head and return each sample's prediction and loss before and after.

    Output is written to a ``tag_<start time>`` folder next to ``checkpoint_file``, which is not modified. If no file
    is given, ``checkpoint`` is first copied from ``head_weights`` to the output directory. If no epoch lowers the
    training loss, the run is retried at 1/10 and 1/100 of the learning rate before raising an error.
    """
    job_dir = resolve_output_dir(spark, output_dir, "resume_from_checkpoint")
    source_checkpoint = resolve_checkpoint_file(
        spark, data, "head_weights", checkpoint, checkpoint_file, job_dir
    )
    loaded_network = read_network(spark, source_checkpoint)
    initial_network = loaded_network.only([*loaded_network.body, "species"])
    run = RunFolder(source_checkpoint.parent, "tag", resumed_from=source_checkpoint.uri)
    features_df = _filter_known_species(
        initial_network, _read_feature_rows(spark, data, initial_network.n_inputs)
    )
    samples, _ = _select_samples(run, features_df, ["species"], recipe.max_classes)
    with cached_samples(samples, "sample_id", initial_network) as cached:
        attempts = (
            {"resumed_head": replace(recipe, lr=recipe.lr / divisor)}
            for divisor in (1, 10, 100)
        )
        if not any(
            _fit(run, cached, initial_network, configs)[0].best_epoch
            for configs in attempts
        ):
            raise RuntimeError(
                f"No epoch lowered the train loss of {source_checkpoint.uri}, so nothing was saved"
            )

    saved_checkpoint = run.checkpoint("resumed_head")
    keep_columns = ["sample_id", "split", "species"]
    baseline_columns = {"start_predicted": "species.name", "start_loss": "species.loss"}
    baseline_df = score(
        samples,
        make_checkpoint_loader(source_checkpoint),
        [*keep_columns, "features"],
        **baseline_columns,
    )
    scored_df = score(
        baseline_df,
        make_checkpoint_loader(saved_checkpoint),
        [*keep_columns, *baseline_columns],
        predicted="species.name",
        loss="species.loss",
    )
    return scored_df.drop("checkpoint_name")


def extract_backbone_features(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    dataset: str | None = None,
    backbone: PathLike = MAIN_BACKBONE,
) -> DataFrame:
    """Run a frozen backbone over every image and store one feature vector per image.

    ``backbone`` is a name in the ``backbones`` table, an ONNX file, a fine-tuned checkpoint or ``cosine``. The
    resulting ``image_features`` table is the input for head training, evaluation and prediction. It covers the given
    ``dataset``, or all datasets by default. Files that fail to decode are listed in the ``undecodable`` table instead.
    """
    job_dir = resolve_output_dir(spark, output_dir, "extract_backbone_features")
    files_df = picture_files(spark, data, dataset)
    extractor = load_backbone(spark, data, backbone).extract
    features_df = materialize(extract_features(files_df, extractor))
    Table(spark, job_dir / "undecodable").replace(
        features_df.filter("features IS NULL").select("file_path")
    )
    samples = features_df.filter("features IS NOT NULL").select(
        xxhash64("file_path").alias("sample_id"), "*"
    )
    return Table(spark, job_dir / "image_features").replace(samples)


def train_from_image_folder(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    dataset: str = MAIN_DATASET,
    val_split: str = "val",
    backbone: PathLike = COSINE,
    augmentation: Augmentation = "mirror",
    genus_head: bool = False,
    recipe: TrainingConfig = FROM_PICTURES,
) -> DataFrame:
    """Train and save a species head on a frozen backbone, starting from a labelled image folder.

    Returns the validation predictions. Files that fail to decode are listed in the run's ``undecodable`` table.
    ``genus_head`` trains a second head on the genera in the dataset's metadata file and adds ``predicted_genus``.
    """
    backbone_name, extractor = load_backbone(spark, data, backbone)
    job_dir = resolve_output_dir(spark, output_dir, "train_from_image_folder")
    run = RunFolder(
        job_dir,
        backbone_name,
        dataset=dataset,
        backbone=backbone_name,
        augmentation=augmentation,
    )
    features_df = _extract_feature_rows(
        run,
        read_table(spark, data, "image_files"),
        dataset,
        val_split,
        extractor,
        augmentation,
    )
    if genus_head:
        features_df = _with_genus(
            run, features_df, read_table(spark, data, "meta_files"), dataset
        )
    samples, stats = _select_samples(
        run, features_df, HEADS if genus_head else ["species"], recipe.max_classes
    )
    initial_network = replace(
        Network.untrained(infer_feature_count(extractor), stats.classes),
        backbone=backbone_name,
    )
    with cached_samples(
        samples, "file_path", initial_network, len(AUGMENTATION_VIEWS[augmentation])
    ) as cached:
        _fit(run, cached, initial_network, {"species_head": recipe})
    genus_columns = {"predicted_genus": "genus.name"} if genus_head else {}
    return _predict_val(
        samples,
        run.checkpoint("species_head"),
        "file_path",
        top5="species.top_names",
        **genus_columns,
    )


def finetune_full_network(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    dataset: str = MAIN_DATASET,
    val_split: str = "val",
    checkpoint: str = PHOTO_CHECKPOINT,
    checkpoint_file: PathLike | None = None,
    augmentation: Augmentation = "mirror",
    recipe: TrainingConfig = FINE_TUNING,
) -> DataFrame:
    """Fine-tune a pretrained backbone and its trained heads on augmented images.

    The heads keep their classes, and an image contributes no loss to a head that lacks its class. Output is written
    to a ``tag_<start time>`` folder next to ``checkpoint_file``, which is not modified. If no file is given,
    ``checkpoint`` is first copied from ``backbone_heads`` to the output directory. Returns the predictions for each
    validation image before and after fine-tuning.
    """
    job_dir = resolve_output_dir(spark, output_dir, "finetune_full_network")
    source_checkpoint = resolve_checkpoint_file(
        spark, data, "backbone_heads", checkpoint, checkpoint_file, job_dir
    )
    initial_network = attach_backbone(
        spark, data, read_network(spark, source_checkpoint)
    )
    run = RunFolder(
        source_checkpoint.parent,
        "tag",
        resumed_from=source_checkpoint.uri,
        dataset=dataset,
        augmentation=augmentation,
    )
    image_files = read_table(spark, data, "image_files")
    features_df = _extract_feature_rows(
        run,
        image_files,
        dataset,
        val_split,
        make_input_extractor(initial_network),
        augmentation,
    )
    samples, _ = _select_samples(
        run,
        _with_genus(run, features_df, _read_optional_meta_files(spark, data), dataset),
        HEADS,
        recipe.max_classes,
    )
    with cached_samples(
        samples, "file_path", initial_network, len(AUGMENTATION_VIEWS[augmentation])
    ) as cached:
        _fit(run, cached, initial_network, {"finetune": recipe})

    val_df = samples.filter(col("split") == "val")
    keep_columns = ["file_path", *HEADS]
    baseline_df = score(
        val_df,
        lambda: {"start": initial_network},
        [*keep_columns, "split", "features"],
        start_predicted="species.name",
    )
    return _predict_species_and_genus(
        baseline_df, run.checkpoint("finetune"), [*keep_columns, "start_predicted"]
    )


def train_two_stages(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    dataset: str = MAIN_DATASET,
    val_split: str = "val",
    backbone: str = MAIN_BACKBONE,
    augmentation: Augmentation = "mirror",
    pretrain: TrainingConfig = PRETRAINING,
    finetune: TrainingConfig = FINE_TUNING,
) -> DataFrame:
    """Train new heads on a frozen pretrained backbone, then fine-tune all weights in the same run.

    Species come from the dataset's train class folders and genera from its metadata file; without that file there
    is no genus head. Each stage saves a checkpoint for ``classify_image_folder`` and produces one row with the
    per-epoch learning rates and validation metrics, and the accuracies of the saved weights.
    """
    backbone_network = load_pretrained(spark, data, backbone)
    job_dir = resolve_output_dir(spark, output_dir, "train_two_stages")
    run = RunFolder(
        job_dir, backbone, dataset=dataset, backbone=backbone, augmentation=augmentation
    )
    image_files = read_table(spark, data, "image_files")
    meta_files = _read_optional_meta_files(spark, data)
    features_df = _extract_feature_rows(
        run,
        image_files,
        dataset,
        val_split,
        make_input_extractor(backbone_network),
        augmentation,
    )
    samples, stats = _select_samples(
        run,
        _with_genus(run, features_df, meta_files, dataset),
        HEADS,
        pretrain.max_classes,
    )
    classes = _get_folder_classes(
        image_files, meta_files, dataset, pretrain.max_classes
    )
    initial_network = Network.untrained(
        backbone_network.layers[BACKBONE_LAYERS[-1]].shape[1], classes
    ).on_top_of(backbone_network)
    with cached_samples(
        samples, "file_path", initial_network, len(AUGMENTATION_VIEWS[augmentation])
    ) as cached:
        (pretrain_result,) = _fit(run, cached, initial_network, {"pretrain": pretrain})
        (finetune_result,) = _fit(
            run, cached, pretrain_result.network, {"finetune": finetune}
        )

    def summarize_stage(result: FitResult) -> tuple:
        train_history, val_history = (
            [entry for entry in result.history if entry.phase == phase]
            for phase in ("train", "val")
        )
        val_curves = (
            [getattr(entry, metric) for entry in val_history]
            or [None] * len(train_history)
            for metric in ("loss", "accuracy")
        )
        top_k = result.best_val.top_k if result.best_val else [None]
        return (
            [entry.lr for entry in train_history],
            *val_curves,
            result.best_epoch or None,
            top_k[0],
            top_k[-1],
        )

    stage_results = {"pretrain": pretrain_result, "finetune": finetune_result}
    return create_local_df(
        spark,
        [
            (stage, stats.n_train, stats.n_val, *summarize_stage(result))
            for stage, result in stage_results.items()
        ],
        "stage string, n_train bigint, n_val bigint, lr array<double>, val_loss array<double>, val_acc array<double>,"
        " best_epoch int, top_1_acc double, top_5_acc double",
    )


def _read_feature_rows(spark: SparkSession, data: Inputs, n_features: int) -> DataFrame:
    """Read the train and val rows of ``image_features``, flagging labelled rows with valid features as ``used``."""
    features_df = read_table(spark, data, "image_features").filter(
        col("split").isin("train", "val")
    )
    return features_df.withColumn(
        "used",
        col("species").isNotNull() & is_valid_feature_vector("features", n_features),
    )


def _extract_feature_rows(
    run: RunFolder,
    image_files: DataFrame,
    dataset: str,
    val_split: str,
    extractor: Extractor,
    augmentation: Augmentation,
) -> DataFrame:
    """Build rows like those of :func:`_read_feature_rows` from a dataset's images, decoding each image only once."""
    files_df = get_labelled_files(
        repartition_if_few_splits(
            filter_by_folders(
                image_files, [f"{dataset}/train", f"{dataset}/{val_split}"]
            ),
            "file_path",
        )
    )
    features_df = materialize(
        extract_features(files_df, extractor, augmentation)
    ).replace(val_split, "val", ["split"])
    Table(features_df.sparkSession, run.location / "undecodable").replace(
        features_df.filter("features IS NULL").select("file_path")
    )
    return features_df.withColumn("used", all_finite("features"))


def _read_optional_meta_files(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read the species metadata files, or return an empty DataFrame if the table is missing."""
    try:
        return read_table(spark, data, "meta_files")
    except FileNotFoundError:
        return create_local_df(spark, [], "dataset string, content string")


def _get_folder_classes(
    image_files: DataFrame, meta_files: DataFrame, dataset: str, max_classes: int
) -> dict[str, list[str]]:
    """Return each head's classes in the order ``index_image_dataset`` indexes them, including empty class folders."""
    species_df = summarize_class_folders(
        filter_by_folders(image_files, [f"{dataset}/train"])
    ).select("label")
    genera_df = index_genus_labels(
        explode_meta_entries(meta_files.filter(col("dataset") == dataset))
    ).select("genus")
    class_lists = [
        sorted(row[0] for row in df.limit(max_classes + 1).collect())
        for df in (species_df, genera_df)
    ]
    if max(map(len, class_lists)) > max_classes:
        raise ValueError(f"{dataset} has more than max_classes={max_classes} classes")
    return {
        head: class_names
        for head, class_names in zip(HEADS, class_lists)
        if class_names
    }


def _with_genus(
    run: RunFolder, df: DataFrame, meta_files: DataFrame, dataset: str
) -> DataFrame:
    joined_df = lookup_join(
        df, get_dataset_genera(meta_files, dataset), ["species"], "left"
    )
    unmatched_df = joined_df.filter("species IS NOT NULL AND genus IS NULL")
    unmatched_counts = unmatched_df.groupBy("species").agg(
        count("*").alias("n_samples")
    )
    Table(df.sparkSession, run.location / "species_without_genus").replace(
        unmatched_counts
    )
    return joined_df


def _filter_known_species(network: Network, df: DataFrame) -> DataFrame:
    """Keep only the rows whose species is one of the network's classes.

    The species names are safe to broadcast: they are smaller than the head, which every task already holds.
    """
    species_df = create_local_df(
        df.sparkSession,
        [(name,) for name in network.classes["species"]],
        "species string",
    )
    return df.join(broadcast(species_df), "species", "left_semi")


def _select_samples(
    run: RunFolder, df: DataFrame, heads: Sequence[str], max_classes: int
) -> tuple[DataFrame, SampleStats]:
    stats = compute_sample_stats(df, heads, max_classes)
    run.report_samples(stats)
    return df.filter("used"), stats


def _fit(
    run: RunFolder,
    samples: CachedSamples,
    start: Network,
    configs: Mapping[str, TrainingConfig],
) -> list[FitResult]:
    """Train with each config and write its log, history and checkpoint to the run folder under the config's name."""
    results = fit(samples, start, configs, run.log_figures, run.save_best)
    for result in results:
        run.close_fit(result)
    return results


def _predict_val(
    samples: DataFrame, checkpoint: Location, key: str, **measures: str
) -> DataFrame:
    val_df = samples.filter(col("split") == "val")
    scored_df = score(
        val_df,
        make_checkpoint_loader(checkpoint),
        [key, "species"],
        predicted="species.name",
        **measures,
    )
    return scored_df.drop("checkpoint_name").withColumn(
        "correct", col("predicted") == col("species")
    )


def _predict_species_and_genus(
    samples: DataFrame, checkpoint: Location, keep: Sequence[str]
) -> DataFrame:
    val_df = samples.filter(col("split") == "val")
    prediction_columns = {f"predicted_{head}": f"{head}.name" for head in HEADS}
    return score(
        val_df, make_checkpoint_loader(checkpoint), keep, **prediction_columns
    ).drop("checkpoint_name")
