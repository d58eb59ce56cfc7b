"""Operators for datasets laid out as ``dataset/split/label/file_name``, where the folder name is the label.

The logic depends only on paths, so Parquet scans skip the image content unless a caller selects it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    isnull,
    left,
    length,
    lit,
    md5,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from sporeprint.functions.randomness import draw
from sporeprint.operators.joins import broadcast_if_small, lookup_join
from sporeprint.operators.ranking import top_n_per_group, with_row_numbers
from sporeprint.workspace import materialize

PATH_SEGMENTS = ("dataset", "split", "label", "file_name")
FILE_COLUMNS = ("file_path", "modified_at", "content")
PARTITION_COLUMNS = ("in_dataset", "in_split")

_CLASS_FOLDER_PATTERN = r"^[^/]+/[^/]+/[^/.][^/]*/"
_IMAGE_FILE_PATTERN = _CLASS_FOLDER_PATTERN + r"[^/.][^/]*\z"
_MAX_PART_FILE_NAMES = 10_000


@dataclass(frozen=True)
class SamplingConfig:
    """Per-class sampling and train/test split settings.

    cap: the maximum number of images that a crawl fills a class to.
    ratio: the fraction of the cap that stays in train; any excess moves to test.
    seed: the seed for all random sampling.
    """

    cap: int = 200
    ratio: float = 0.9
    seed: int = 1

    @property
    def train_quota(self) -> int:
        return math.floor(self.ratio * self.cap)


def parse_dataset_names(names: str | Sequence[str]) -> list[str]:
    """Return the non-empty names from a sequence or from a string delimited by a comma and a space."""
    return [
        name
        for name in (names.split(", ") if isinstance(names, str) else names)
        if name
    ]


def under(folders: Iterable[str]) -> Column:
    """Return a predicate for ``file_path`` being under any of the folders. It can be pushed down to Parquet."""
    return reduce(
        or_,
        (col("file_path").startswith(f"{folder}/") for folder in folders),
        lit(False),
    )


def filter_by_folders(entries: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Return the entries under any of the folders, with partition pruning if the table is partitioned."""

    def partition_filter(folder: str) -> Column:
        partition_spec = zip(PARTITION_COLUMNS, folder.split("/"))
        return reduce(
            and_,
            (
                col(name) == to_partition_value(lit(segment))
                for name, segment in partition_spec
            ),
        )

    df = entries.filter(under(folders))
    return (
        df.filter(reduce(or_, map(partition_filter, folders), lit(False)))
        if _is_partitioned(entries)
        else df
    )


def get_split_files(entries: DataFrame, split: str) -> DataFrame:
    """Return :func:`get_labelled_files` for one split of all datasets, with partition pruning where possible."""
    files = get_labelled_files(entries).filter(col("split") == split)
    return (
        files.filter(col("in_split") == to_partition_value(lit(split)))
        if _is_partitioned(entries)
        else files
    )


def to_partition_value(folder_name: Column) -> Column:
    """Sanitize a folder name for any file system. Names may collide, which only makes pruning less effective."""
    return regexp_replace(left(folder_name, lit(64)), r"[^A-Za-z0-9.-]|\A\z", "_")


def get_labelled_files(entries: DataFrame) -> DataFrame:
    """Return the image files with their path segments as columns.

    Hidden files, hidden label folders and paths that do not match the layout are excluded.
    """
    return _with_path_segments(
        entries.filter(col("file_path").rlike(_IMAGE_FILE_PATTERN))
    )


def build_file_inventory(entries: DataFrame) -> DataFrame:
    """List every image file with its path segments, size and checksum, for comparing two copies of a dataset."""
    n_bytes = length("content").cast("bigint").alias("n_bytes")
    checksum = md5("content").alias("content_md5")
    return get_labelled_files(entries).select(
        "file_path", *PATH_SEGMENTS, n_bytes, checksum
    )


def summarize_class_folders(entries: DataFrame) -> DataFrame:
    """Return the ``n_files`` and ``n_bytes`` of the image files in each class folder, including empty folders."""
    is_image = col("file_path").rlike(_IMAGE_FILE_PATTERN)
    class_entries = _with_path_segments(
        entries.filter(col("file_path").rlike(_CLASS_FOLDER_PATTERN))
    )
    return class_entries.groupBy("dataset", "split", "label").agg(
        count_if(is_image).alias("n_files"),
        coalesce(F.sum(when(is_image, length("content"))), lit(0)).alias("n_bytes"),
    )


def select_files_by_path(files: DataFrame, selection: DataFrame) -> DataFrame:
    """Join ``files`` to a small ``selection`` on ``file_path``, reading as little image content as possible.

    For a file-backed table, a path-only scan finds the part files with the selected rows, and only those are read.
    """
    selection = broadcast_if_small(materialize(selection))
    try:
        part_file = files.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return files.join(selection, "file_path")
    parts_df = (
        files.select("file_path", part_file.alias("part"))
        .join(selection, "file_path")
        .select("part")
        .distinct()
    )
    parts = [row.part for row in parts_df.limit(_MAX_PART_FILE_NAMES + 1).collect()]
    return (
        files.filter(part_file.isin(parts))
        if len(parts) <= _MAX_PART_FILE_NAMES
        else files
    ).join(selection, "file_path")


def index_species_labels(entries: DataFrame) -> DataFrame:
    """Index each dataset's train classes from 0 in sorted order. All splits of a dataset share these indices."""
    classes = (
        summarize_class_folders(entries)
        .filter(col("split") == "train")
        .select("dataset", col("label").alias("species"))
    )
    indexed = with_row_numbers(classes, ["dataset"], ["species"], "species_idx")
    return indexed.withColumn("species_idx", col("species_idx").cast("int"))


def assign_splits(entries: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Keep a random sample of ``train_quota`` train files per class and assign the rest to test.

    Adds the path segments, ``is_image``, ``class_moved``, ``new_split`` and ``new_path`` to every entry. Only the
    few files that stay in train are ranked. The sort key of the last one is the class's cutoff, which any number
    of files can then be compared against without a shuffle.
    """
    entries = _with_path_segments(entries).withColumns(
        {
            "is_image": col("file_path").rlike(_IMAGE_FILE_PATTERN),
            "lot": struct(
                draw("split", sampling.seed, "file_path").alias("draw"), "file_path"
            ),
        }
    )
    in_train = col("is_image") & (col("split") == "train")
    class_key = ["dataset", "label"]
    train = entries.filter(in_train).select(*class_key, "lot")
    excess_counts = train.groupBy(class_key).agg(
        (F.count("*") - sampling.train_quota).alias("class_moved")
    )
    over_quota = excess_counts.filter("class_moved > 0")
    retained = top_n_per_group(train, class_key, ["lot"], sampling.train_quota, "place")
    cutoffs = retained.filter(col("place") == sampling.train_quota).select(
        *class_key, col("lot").alias("cut_off")
    )
    should_move = (
        in_train
        & (col("class_moved") > 0)
        & (col("cut_off").isNull() | (col("lot") > col("cut_off")))
    )
    test_path = concat_ws("/", "dataset", lit("test"), "label", "file_name")
    return (
        lookup_join(
            entries, over_quota.join(cutoffs, class_key, "left"), class_key, "left"
        )
        .withColumns(
            {
                "new_split": when(should_move, "test").otherwise(col("split")),
                "new_path": when(should_move, test_path).otherwise(col("file_path")),
                "class_moved": coalesce("class_moved", lit(0)),
            }
        )
        .drop("lot", "cut_off")
    )


def apply_split_moves(assignments: DataFrame) -> DataFrame:
    """Apply the new paths from :func:`assign_splits`. A moved file overwrites any test file at the same path.

    ``source_path`` records each file's original path, which distinguishes a moved file from the one it overwrote.
    """
    test_files = assignments.filter(
        col("is_image") & (col("new_split") == "test") & (col("class_moved") > 0)
    )
    overwritten = (
        test_files.groupBy(col("new_path").alias("file_path"))
        .count()
        .filter("count > 1")
        .select("file_path")
    )
    retained = lookup_join(assignments, overwritten, ["file_path"], "left_anti")
    source_path = col(
        "source_path" if "source_path" in retained.columns else "file_path"
    ).alias("source_path")
    return retained.select(
        col("new_path").alias("file_path"), "modified_at", "content", source_path
    )


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Keep the latest copy per label and file name, breaking ties by lowest ``source_path``, and sum ``n_copies``.

    The copy to keep is chosen from paths and timestamps, only for keys that have duplicates. The other copies
    are filtered out of the scan.
    """
    dedup_key = ["label", "file_name"]
    sort_key = expr(
        "(TIMESTAMP_NTZ '1970-01-01' - modified_at AS age, source_path, -n_copies AS is_stored)"
    )
    key_stats = files.groupBy(dedup_key).agg(
        F.min(sort_key).alias("winner"),
        F.sum("n_copies").alias("total"),
        F.count("*").alias("n_rows"),
    )
    joined = lookup_join(
        files, key_stats.filter("n_rows > 1").drop("n_rows"), dedup_key, "left"
    )
    deduplicated = joined.filter(isnull("winner") | (col("winner") == sort_key))
    return deduplicated.withColumn("n_copies", coalesce("total", "n_copies")).select(
        files.columns
    )


def compute_listing_digest(entries: DataFrame) -> str:
    """Return a short digest that changes when an entry is added, removed or modified. Reads no image content."""
    count, xor_hash = entries.agg(
        F.count("*"), F.hex(bit_xor(xxhash64("file_path", "modified_at")))
    ).first()
    return f"{count}x{xor_hash}"


def _is_partitioned(entries: DataFrame) -> bool:
    return set(PARTITION_COLUMNS) <= set(entries.columns)


def _with_path_segments(entries: DataFrame) -> DataFrame:
    segments = (
        f"split_part(file_path, '/', {position}) AS {name}"
        for position, name in enumerate(PATH_SEGMENTS, 1)
    )
    return entries.selectExpr("*", *segments)
