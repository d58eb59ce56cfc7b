"""Jobs that split, merge, index and validate image datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    floor,
    isnull,
    least,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    sort_array,
    unhex,
    when,
)

from sporeprint.functions.randomness import draw
from sporeprint.operators.folders import (
    FILE_COLUMNS,
    SamplingConfig,
    apply_split_moves,
    summarize_class_folders,
    parse_dataset_names,
    get_split_files,
    get_labelled_files,
    compute_listing_digest,
    deduplicate_files,
    select_files_by_path,
    index_species_labels,
    assign_splits,
    filter_by_folders,
)
from sporeprint.operators.joins import salted_join, adaptive_skew_join
from sporeprint.operators.partitioning import repartition_if_few_splits
from sporeprint.operators.pictures import build_contact_sheets, with_image_size
from sporeprint.operators.ranking import top_n_per_group, with_row_numbers
from sporeprint.operators.species_meta import (
    index_genus_labels,
    explode_meta_entries,
    get_species_genera,
)
from sporeprint.plans.names import CURRENT_CRAWL, EARLIER_CRAWLS
from sporeprint.sources.catalog import Inputs, read_table
from sporeprint.sources.documents import write_json_objects
from sporeprint.sources.image_tree import write_image_tree
from sporeprint.sources.locations import PathLike
from sporeprint.sources.picture_table import PictureTable
from sporeprint.sources.tables import Table, new_version
from sporeprint.workspace import materialize, resolve_output_dir, run_concurrently

__all__ = [
    "class_parity_check",
    "dataset_sizes",
    "epoch_batches",
    "export_example_images",
    "export_image_folders",
    "folder_split_stats",
    "genus_label_map",
    "index_image_dataset",
    "merge_earlier_datasets",
    "preview_sheets",
    "sample_preview_images",
    "split_overlap_by_content",
    "split_overlap_by_name",
    "split_train_test",
]


def split_train_test(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Move files beyond each class's train quota to the test split, and return every file's old and new location.

    The quota is a fixed count, not a proportion, so a small class gets no test files. The moves are applied to
    the working copy ``image_files``, and the resulting counts are written to ``class_sizes``. A rerun on the same
    input reads that copy and moves nothing. Changed input is split again; a class that only gained files keeps its
    test files. In both cases, only the partitions whose files changed are rewritten.
    """
    job_dir = resolve_output_dir(spark, output_dir, "split_train_test")
    source_df = read_table(spark, data, "image_files")
    working_copy = PictureTable(spark, job_dir / "image_files")
    source_digest = compute_listing_digest(source_df)
    version = working_copy.version
    assignments = assign_splits(
        (
            working_copy.read(version)
            if working_copy.origin == source_digest
            else source_df
        ),
        sampling,
    )
    updated_df = working_copy.replace(
        apply_split_moves(assignments), source_digest, based_on=version
    )
    Table(spark, job_dir / "class_sizes").replace(
        summarize_class_folders(updated_df).drop("n_bytes")
    )
    return assignments.filter("is_image").select(
        "file_path",
        "dataset",
        "label",
        col("split").alias("old_split"),
        "class_moved",
        "new_split",
        "new_path",
    )


def merge_earlier_datasets(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    datasets: str | Sequence[str] = f"{CURRENT_CRAWL}, {EARLIER_CRAWLS}",
    name: str = "photos_combined",
) -> DataFrame:
    """Merge datasets into one, deduplicating photos within each class and keeping the latest copy.

    The merged dataset is upserted into the ``image_files`` table under ``name``: new photos are inserted and older
    copies replaced, so the merge is idempotent and order-independent. Only changed partitions are rewritten.
    Returns the merged file listing, where ``n_copies`` counts a photo's files in this run's input datasets.
    """
    target_table = PictureTable(
        spark,
        resolve_output_dir(spark, output_dir, "merge_earlier_datasets") / "image_files",
    )
    source_df = filter_by_folders(
        read_table(spark, data, "image_files"), parse_dataset_names(datasets)
    )
    candidates = source_df.select(
        *FILE_COLUMNS, col("file_path").alias("source_path"), lit(1).alias("n_copies")
    )
    if version := target_table.version:
        candidates = candidates.union(
            target_table.read(version)
            .withColumn("n_copies", lit(0))
            .select(candidates.columns)
        )
    deduplicated_df = deduplicate_files(get_labelled_files(candidates))
    file_path = concat_ws("/", lit(name), "split", "label", "file_name")
    renamed_df = deduplicated_df.withColumn("file_path", file_path).select(
        *FILE_COLUMNS, "source_path"
    )
    merged_df = target_table.replace(renamed_df, based_on=version)
    photo_key = ["label", "file_name"]
    listing = get_labelled_files(merged_df).select(
        *photo_key, "split", "source_path", md5("content").alias("content_md5")
    )
    copy_counts = (
        get_labelled_files(source_df)
        .groupBy(photo_key)
        .agg(count("*").alias("n_copies"))
    )
    return listing.join(copy_counts, photo_key, "left").fillna(0, ["n_copies"])


def export_example_images(
    spark: SparkSession, data: Inputs, output_dir: PathLike | None = None
) -> DataFrame:
    """Copy each species' first train file to ``examples/<dataset>/<species>.jpg``, replacing any previous export."""
    job_dir = resolve_output_dir(spark, output_dir, "export_example_images")
    train_df = get_split_files(read_table(spark, data, "image_files"), "train")
    first_paths = (
        train_df.groupBy("dataset", "label")
        .agg(F.min("file_path").alias("file_path"))
        .select("file_path")
    )
    examples = materialize(select_files_by_path(train_df, first_paths))
    example_name = concat("label", lit(".jpg"))
    with new_version(job_dir / "examples") as version_dir:
        write_image_tree(
            examples.withColumn("file_path", concat_ws("/", "dataset", example_name)),
            version_dir,
        )
    return examples.select(
        "dataset",
        col("label").alias("species"),
        col("file_path").alias("source_path"),
        example_name.alias("example_name"),
        md5("content").alias("content_md5"),
        length("content").cast("bigint").alias("n_bytes"),
    )


def export_image_folders(
    spark: SparkSession, data: Inputs, output_dir: PathLike | None = None
) -> DataFrame:
    """Export datasets as individual files under ``images``, for tools that train from a directory tree.

    Hidden and misplaced files are skipped, and empty class folders are preserved. Returns per-class file and byte
    counts.
    """
    job_dir = resolve_output_dir(spark, output_dir, "export_image_folders")
    image_files = read_table(spark, data, "image_files")
    class_stats = summarize_class_folders(image_files)
    empty_dirs = class_stats.filter("n_files = 0").selectExpr(
        "concat_ws('/', dataset, split, label, '') AS file_path"
    )
    files = get_labelled_files(repartition_if_few_splits(image_files, "file_path"))
    with new_version(job_dir / "images") as version_dir:
        write_image_tree(
            files.unionByName(empty_dirs, allowMissingColumns=True), version_dir
        )
    return class_stats


def sample_preview_images(
    spark: SparkSession,
    data: Inputs,
    *,
    split: str = "test",
    n_pictures: int = 16,
    seed: int = 1,
) -> DataFrame:
    """Randomly sample labelled images from one split of each dataset for visual inspection."""
    sampled_df = _sample_preview_files(
        read_table(spark, data, "image_files"), split, n_pictures, seed
    )
    with_size_df = with_image_size(
        sampled_df,
        "content",
        keep=["dataset", "slot", "pool_size", "file_path", "label"],
    )
    return with_size_df.drop("is_oversized")


def preview_sheets(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    split: str = "test",
    per_side: int = 4,
    size: int = 128,
    seed: int = 1,
) -> DataFrame:
    """Tile a random sample of each dataset's images into a square contact sheet, ``sheets/<dataset>.png``.

    Returns each sheet's tile labels in row-major order. Images that fail to decode are rendered as black tiles.
    """
    job_dir = resolve_output_dir(spark, output_dir, "preview_sheets")
    sampled_df = _sample_preview_files(
        read_table(spark, data, "image_files"), split, per_side**2, seed
    )
    sheets = materialize(build_contact_sheets(sampled_df, per_side, size))
    sheets = sheets.withColumn("file_path", concat("dataset", lit(".png")))
    with new_version(job_dir / "sheets") as version_dir:
        write_image_tree(sheets, version_dir)
    return sheets.select("dataset", "file_path", "labels")


def index_image_dataset(
    spark: SparkSession, data: Inputs, output_dir: PathLike | None = None
) -> DataFrame:
    """Index image files as training samples with species and genus indices, flagging those that cannot be labelled.

    Writes ``label_maps/<dataset>.json``, valid samples to ``index``, invalid samples to ``rejected``, and the
    class and sample counts per split to ``split_sizes``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "index_image_dataset")
    image_files = read_table(spark, data, "image_files")
    meta = explode_meta_entries(read_table(spark, data, "meta_files"))
    class_key = ["dataset", "species"]
    genera = get_species_genera(meta).join(
        index_genus_labels(meta), ["dataset", "genus"]
    )
    labels = materialize(
        index_species_labels(image_files).join(genera, class_key, "full")
    )
    files = get_labelled_files(image_files).select(
        "file_path", "dataset", "split", col("label").alias("species")
    )
    status = (
        when(isnull("species_idx"), "unknown_species")
        .when(isnull("genus"), "no_genus")
        .otherwise("ok")
    )
    samples = materialize(
        salted_join(files, labels, class_key, "left", spread_by="file_path").select(
            *files.columns, "species_idx", "genus", "genus_idx", status.alias("status")
        )
    )

    def write_label_maps() -> None:
        indexed_labels = labels.filter("species_idx IS NOT NULL")
        file_name = concat("dataset", lit(".json"))
        with new_version(job_dir / "label_maps") as version_dir:
            write_json_objects(
                indexed_labels,
                version_dir,
                name=file_name,
                order=["species_idx"],
                key="species",
                value="species_idx",
            )

    split_sizes = summarize_class_folders(image_files).groupBy("dataset", "split")
    split_sizes = split_sizes.agg(
        count("*").alias("n_classes"), F.sum("n_files").alias("n_samples")
    )
    run_concurrently(
        spark,
        write_label_maps,
        lambda: Table(spark, job_dir / "index").replace(
            samples.filter("status = 'ok'").drop("status")
        ),
        lambda: Table(spark, job_dir / "rejected").replace(
            samples.filter("status <> 'ok'")
        ),
        lambda: Table(spark, job_dir / "split_sizes").replace(split_sizes),
    )
    return samples


def genus_label_map(spark: SparkSession, data: Inputs) -> DataFrame:
    """Index the genera in each dataset's species metadata, and count the species and train samples per genus."""
    meta = explode_meta_entries(read_table(spark, data, "meta_files"))
    train_stats = summarize_class_folders(
        read_table(spark, data, "image_files")
    ).filter(col("split") == "train")
    counts = (
        get_species_genera(meta)
        .join(
            train_stats.withColumnRenamed("label", "species"),
            ["dataset", "species"],
            "left",
        )
        .groupBy("dataset", "genus")
        .agg(count("*").alias("n_species"), F.sum("n_files").alias("n_train_samples"))
    )
    return (
        index_genus_labels(meta)
        .join(counts, ["dataset", "genus"], "left")
        .fillna(0, ["n_species", "n_train_samples"])
    )


def folder_split_stats(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count the files per class folder, including empty folders, and the classes per split."""
    class_stats = summarize_class_folders(read_table(spark, data, "image_files")).drop(
        "n_bytes"
    )
    split_stats = class_stats.groupBy("dataset", "split").agg(
        count("*").alias("n_classes")
    )
    return salted_join(
        class_stats, split_stats, ["dataset", "split"], spread_by="label"
    )


def dataset_sizes(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the sample, byte, species and genus counts of each dataset split."""
    genera = get_species_genera(
        explode_meta_entries(read_table(spark, data, "meta_files"))
    ).withColumnRenamed("species", "label")
    return (
        summarize_class_folders(read_table(spark, data, "image_files"))
        .join(genera, ["dataset", "label"], "left")
        .groupBy("dataset", "split")
        .agg(
            count("*").alias("n_classes"),
            F.sum("n_files").alias("n_samples"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("n_files").alias("smallest_class"),
            F.max("n_files").alias("largest_class"),
            count_distinct("genus").alias("n_genera"),
            count_if(isnull("genus")).alias("n_without_genus"),
        )
    )


def class_parity_check(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return species that appear in some, but not all, of a dataset's train split, held-out split and metadata.

    The held-out split is val if it exists, otherwise test. An empty result means the dataset is ready for training.
    """
    class_stats = summarize_class_folders(
        read_table(spark, data, "image_files")
    ).withColumnRenamed("label", "species")
    held_out_splits = class_stats.groupBy("dataset").agg(
        when(bool_or(col("split") == "val"), "val")
        .otherwise("test")
        .alias("held_out_split")
    )
    meta_species = explode_meta_entries(read_table(spark, data, "meta_files")).filter(
        "species IS NOT NULL"
    )
    presence_flags = (
        class_stats.select("dataset", "species", "split")
        .unionByName(
            meta_species.select("dataset", "species"), allowMissingColumns=True
        )
        .groupBy("dataset", "species")
        .agg(
            *(
                bool_or(col("split").eqNullSafe(split)).alias(f"in_{split}")
                for split in ("train", "val", "test")
            ),
            bool_or(isnull("split")).alias("in_meta"),
        )
    )
    in_held_out = when(col("held_out_split") == "val", col("in_val")).otherwise(
        col("in_test")
    )
    return (
        salted_join(presence_flags, held_out_splits, ["dataset"], spread_by="species")
        .select(
            "dataset",
            "species",
            "held_out_split",
            "in_train",
            in_held_out.alias("in_held_out"),
            "in_meta",
        )
        .filter(
            "(in_train OR in_held_out OR in_meta) AND NOT (in_train AND in_held_out AND in_meta)"
        )
    )


def split_overlap_by_name(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find photos that appear in more than one split of a dataset, matching on file name without the extension."""
    unique_id = regexp_replace("file_name", r"\.[^.]*\z", "").alias("unique_id")
    files = get_labelled_files(read_table(spark, data, "image_files")).select(
        "dataset", unique_id, "split", "label"
    )
    return (
        files.groupBy("dataset", "unique_id")
        .agg(
            sort_array(collect_set("split")).alias("splits"),
            sort_array(collect_set("label")).alias("labels"),
            count("*").alias("n_files"),
        )
        .filter(F.size("splits") > 1)
    )


def split_overlap_by_content(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find held-out images with a byte-identical duplicate in the same dataset's train split, under any name.

    Images are read once and reduced to SHA-256 digests. The train side is aggregated before each join to avoid a
    many-to-many row explosion, so a placeholder image stored a million times costs only a million rows.
    """
    files = get_labelled_files(read_table(spark, data, "image_files")).filter(
        length("content") > 0
    )
    digests = materialize(
        files.select("file_path", unhex(sha2("content", 256)).alias("digest"))
    )
    train_df, held_out_df = (
        get_labelled_files(digests).filter(f"split {op} 'train'") for op in ("=", "<>")
    )
    content_key = ["dataset", "digest"]
    train_summary = train_df.groupBy(content_key).agg(
        count("*").alias("n_train_copies"), F.min("file_path").alias("first_train_path")
    )
    leaks = adaptive_skew_join(held_out_df, train_summary, content_key)
    for flag, column in (("same_name", "file_name"), ("same_label", "label")):
        train_keys = train_df.select(
            *content_key, column, lit(True).alias(flag)
        ).distinct()
        leaks = adaptive_skew_join(
            leaks, train_keys, [*content_key, column], "left"
        ).fillna(False, [flag])
    return leaks.select(
        "file_path", "n_train_copies", "first_train_path", "same_name", "same_label"
    )


def epoch_batches(
    spark: SparkSession,
    data: Inputs,
    *,
    epoch: int = 1,
    seed: int = 42,
    batch_size: int = 256,
    eval_batch_size: int = 1024,
) -> DataFrame:
    """Assign samples to batches for one epoch, reshuffling train samples and ordering held-out samples by path."""
    files = get_labelled_files(read_table(spark, data, "image_files")).select(
        "dataset", "split", "file_path"
    )
    is_train = col("split") == "train"
    sort_keys = [when(is_train, draw(f"epoch {epoch}", seed, "file_path")), "file_path"]
    numbered_df = with_row_numbers(
        files,
        ["dataset", "split"],
        sort_keys,
        "sample_no",
        totals={"n_samples": lit(1)},
    )
    split_batch_size = when(is_train, batch_size).otherwise(eval_batch_size)
    batch_no = floor(col("sample_no") / split_batch_size)
    batch_rows = least(
        split_batch_size, col("n_samples") - batch_no * split_batch_size
    ).cast("int")
    return numbered_df.select(
        "dataset",
        "split",
        "sample_no",
        batch_no.alias("batch_no"),
        batch_rows.alias("batch_rows"),
        "file_path",
    )


def _sample_preview_files(
    image_files: DataFrame, split: str, n_pictures: int, seed: int
) -> DataFrame:
    """Sample files per dataset, adding ``slot`` and ``pool_size``. Samples on paths only, then fetches the content."""
    split_files = get_split_files(image_files, split)
    sort_keys = [draw("preview", seed, "file_path"), "file_path"]
    sampled_paths = top_n_per_group(
        split_files.select("dataset", "file_path"),
        ["dataset"],
        sort_keys,
        n_pictures,
        "slot",
    )
    pool_sizes = split_files.groupBy("dataset").agg(count("*").alias("pool_size"))
    return select_files_by_path(
        split_files, sampled_paths.join(pool_sizes, "dataset").drop("dataset")
    )
