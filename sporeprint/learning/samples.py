"""Count, index, batch and aggregate training samples stored in DataFrames.

Every train sample is indexed once. An epoch's order is a seeded permutation of these indices, computed independently
for each row, so any number of exactly sized batches costs only one shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    when,
)
from pyspark.sql.types import BinaryType, LongType, StructType

from sporeprint.functions.randomness import draw, shuffled
from sporeprint.learning.network import Network
from sporeprint.operators.partitioning import colocate_by_key
from sporeprint.operators.ranking import with_row_numbers
from sporeprint.workspace import create_local_df, scratch_folder

MAX_CLASSES = 100_000

_ROWS_PER_CHUNK = 2048
_VALUES_PER_ROW = 1 << 16
_MAX_COLLECT_BYTES = 64 << 20
_PARTIAL_SUMS_SCHEMA = StructType().add("first", LongType()).add("values", BinaryType())
# Write one row group per file so that a ``stint`` partition is never split across read tasks.
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(1 << 30),
    "parquet.enable.dictionary": "false",
}


class BatchSlice(NamedTuple):
    """Consecutive samples from one batch within a task.

    draws: a random seed for each sample, regenerated every epoch.
    labels: one column per head; -1 marks a class that is unknown to the head.
    """

    stint: int
    batch: int
    draws: np.ndarray
    inputs: np.ndarray
    labels: np.ndarray


PartialSumsFn = Callable[[Iterator[BatchSlice]], Iterable[Sequence[np.ndarray]]]


@dataclass(frozen=True)
class SampleStats:
    """Summary statistics for a table of samples. ``classes`` holds the sorted train labels of each head."""

    classes: Mapping[str, Sequence[str]]
    n_train: int
    n_val: int
    n_left_out: int
    only_in_train: Sequence[str]
    only_in_val: Sequence[str]


def compute_sample_stats(
    samples_df: DataFrame, heads: Sequence[str], max_classes: int = MAX_CLASSES
) -> SampleStats:
    """Count train and val rows. The input needs one label column per head and a ``used`` flag marking included rows.

    A head has one weight vector per class and is sent to every task, so exceeding ``max_classes`` raises an error.
    """
    label_cols = [when(col("used"), col(head)).alias(head) for head in heads]
    split_counts = (
        count_if(col("split") == split).alias(split) for split in ("train", "val")
    )
    groups = (
        samples_df.groupBy("used", *label_cols)
        .agg(*split_counts)
        .limit(max_classes + 2)
        .collect()
    )
    used_groups = [group for group in groups if group.used]
    if len(used_groups) > max_classes:
        raise ValueError(
            f"The samples have more than max_classes={max_classes} classes"
        )
    train_species, val_species = (
        {group.species for group in used_groups if group[split]}
        for split in ("train", "val")
    )
    if not train_species:
        raise ValueError("There are no usable, labelled train samples")
    return SampleStats(
        classes={
            head: sorted({group[head] for group in used_groups if group.train} - {None})
            for head in heads
        },
        n_train=sum(group.train for group in used_groups),
        n_val=sum(group.val for group in used_groups),
        n_left_out=sum(group.train + group.val for group in groups if not group.used),
        only_in_train=sorted(train_species - val_species),
        only_in_val=sorted(val_species - train_species),
    )


@dataclass(frozen=True)
class SampleSubset:
    """The samples processed by one Spark job, in at most ``n_tasks`` tasks."""

    rows: DataFrame
    n_tasks: int

    def add_up(
        self, partial_sums_fn: PartialSumsFn, sizes: Sequence[int]
    ) -> list[np.ndarray]:
        """Apply ``partial_sums_fn`` to each partition and sum the resulting vectors, whose lengths are ``sizes``.

        If the partial sums are too large to collect, they are first shuffled by segment and reduced on the executors.
        """
        total_size = sum(sizes)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                map(np.concatenate, partial_sums_fn(_iter_batch_slices(batches))),
                np.zeros(total_size),
            )
            return _segments_to_batches(
                {
                    offset: total[offset : offset + _VALUES_PER_ROW]
                    for offset in range(0, total_size, _VALUES_PER_ROW)
                }
            )

        sums_df = self.rows.mapInArrow(sum_partition, _PARTIAL_SUMS_SCHEMA)
        if 8 * total_size * self.n_tasks > _MAX_COLLECT_BYTES:
            sums_df = colocate_by_key(sums_df, "first").mapInArrow(
                lambda batches: _segments_to_batches(_sum_segments(batches)),
                _PARTIAL_SUMS_SCHEMA,
            )
        total = np.zeros(total_size)
        for offset, values in _sum_segments(sums_df.toArrow().to_batches()).items():
            total[offset : offset + len(values)] = values
        return np.split(total, np.cumsum(sizes)[:-1])


@dataclass(frozen=True)
class EpochSchedule:
    """An epoch's partitioning: a ``stint`` is one task's consecutive batches; a ``round`` runs stints in parallel."""

    n_samples: int
    batch_size: int
    local_steps: int
    replicas: int
    all_views: bool
    seed: int

    @property
    def n_batches(self) -> int:
        return -(-self.n_samples // self.batch_size)

    @property
    def n_stints(self) -> int:
        return -(-self.n_batches // self.local_steps)

    @property
    def n_rounds(self) -> int:
        return (
            -(-self.n_stints // self.replicas)
            if self.replicas
            else math.isqrt(self.n_stints)
        )


@dataclass(frozen=True)
class CachedSamples:
    """Cached samples with the columns ``place`` (row index within the split), ``features`` and ``labels``.

    A train sample's features are ``n_views`` concatenated vectors, one per augmented orientation.
    """

    splits: Mapping[str, SampleSubset]
    n_train: int
    n_inputs: int
    n_views: int

    def plain(self, split: str) -> SampleSubset:
        """Return a split for evaluation, using each sample's first view and the existing partitioning."""
        df = self.splits[split].rows
        n_tasks = self.splits[split].n_tasks
        inputs_expr = f"slice(features, 1, {self.n_inputs}) AS inputs"
        return SampleSubset(
            df.selectExpr(
                "0 AS stint", "0 AS batch", "0L AS draw", inputs_expr, "labels"
            ),
            n_tasks,
        )

    def as_one_batch(self, epoch: int, schedule: EpochSchedule) -> SampleSubset:
        """Return the train samples as one unshuffled batch, each with its epoch seed and one random view or all views."""
        view_idx_expr = f"int(shiftrightunsigned(draw, 56) % {self.n_views})"
        single_view_expr = (
            f"slice(features, {view_idx_expr} * {self.n_inputs} + 1, {self.n_inputs})"
        )
        inputs_expr = (
            f"{'features' if schedule.all_views else single_view_expr} AS inputs"
        )
        seeded_df = self.splits["train"].rows.withColumn(
            "draw", draw(f"epoch {epoch}", schedule.seed, "place")
        )
        batch_df = seeded_df.selectExpr(
            "place", "0 AS stint", "0 AS batch", "draw", inputs_expr, "labels"
        )
        return SampleSubset(batch_df, self.splits["train"].n_tasks)

    def rounds(self, epoch: int, schedule: EpochSchedule) -> Iterator[SampleSubset]:
        """Yield the epoch's rounds, which together contain each train sample once. The last batch may be smaller.

        Multiple rounds are written to a table partitioned by round, so each round reads only its own rows.
        """
        permuted_idx = shuffled("place", self.n_train, f"epoch {epoch}", schedule.seed)
        permuted_df = self.as_one_batch(epoch, schedule).rows.withColumn(
            "place", permuted_idx
        )
        batched_df = permuted_df.withColumn(
            "batch", expr(f"place DIV {schedule.batch_size}")
        )
        assigned_df = batched_df.withColumn(
            "stint", expr(f"int(batch * {schedule.n_stints} DIV {schedule.n_batches})")
        )
        partitioned_df = assigned_df.repartitionById(schedule.n_stints, "stint")
        n_tasks = -(-schedule.n_stints // schedule.n_rounds)
        spark = partitioned_df.sparkSession
        if schedule.n_rounds == 1:
            yield SampleSubset(partitioned_df.sortWithinPartitions("place"), n_tasks)
            return
        rounds_df = partitioned_df.withColumn(
            "round", expr(f"stint * {schedule.n_rounds}L DIV {schedule.n_stints}")
        )
        with scratch_folder(spark, "epoch") as scratch_dir:
            writer = rounds_df.sortWithinPartitions("round", "place").write.options(
                **_SINGLE_ROW_GROUP_OPTIONS
            )
            writer.partitionBy("round").parquet((scratch_dir / "rounds").uri)
            for round_idx in range(schedule.n_rounds):
                round_df = spark.read.schema(partitioned_df.schema).parquet(
                    (scratch_dir / f"rounds/round={round_idx}").pattern
                )
                yield SampleSubset(round_df, n_tasks)


@contextmanager
def cached_samples(
    rows: DataFrame, key: str, network: Network, n_views: int = 1
) -> Iterator[CachedSamples]:
    """Index rows by their unique ``key`` and cache them. Rows need ``split``, ``features`` and a label per head.

    The indices are written to shared storage, so samples are recomputed identically after an executor is lost.
    """
    for head in network.heads:
        # Safe to broadcast: a head's class names are smaller than its weights, which every task already holds.
        class_lookup_df = create_local_df(
            rows.sparkSession,
            list(enumerate(network.classes[head])),
            f"{head}_idx int, {head} string",
        )
        rows = rows.join(broadcast(class_lookup_df), head, "left")
    labels_col = array(
        *(coalesce(f"{head}_idx", lit(-1)) for head in network.heads)
    ).alias("labels")
    indexed_df = with_row_numbers(
        rows.select(key, "split", "features", labels_col), ["split"], [key], "place"
    )
    split_dfs = {
        name: indexed_df.filter(col("split") == name).drop(key, "split").persist()
        for name in ("train", "val")
    }
    try:
        subsets = {
            name: SampleSubset(split_df, split_df.rdd.getNumPartitions())
            for name, split_df in split_dfs.items()
        }
        yield CachedSamples(
            subsets, split_dfs["train"].count(), network.n_inputs, n_views
        )
    finally:
        for split_df in split_dfs.values():
            split_df.unpersist()


def _iter_batch_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchSlice]:
    for record_batch in batches:
        stint_ids, batch_ids, sample_seeds = (
            record_batch[name].to_numpy() for name in ("stint", "batch", "draw")
        )
        inputs, labels = (
            record_batch[name].flatten().to_numpy().reshape(len(record_batch), -1)
            for name in ("inputs", "labels")
        )
        starts = np.union1d(
            np.flatnonzero(np.diff(batch_ids)) + 1,
            np.arange(0, len(record_batch), _ROWS_PER_CHUNK),
        )
        for start, end in pairwise([*starts.tolist(), len(record_batch)]):
            chunk = slice(start, end)
            yield BatchSlice(
                stint_ids[start],
                batch_ids[start],
                sample_seeds[chunk].view(np.uint64),
                inputs[chunk],
                labels[chunk],
            )


def _segments_to_batches(
    segments: Mapping[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"first": [offset], "values": [values.tobytes()]})
        for offset, values in segments.items()
    )


def _sum_segments(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    segments = defaultdict(float)
    for row in (row for batch in batches for row in batch.to_pylist()):
        segments[row["first"]] += np.frombuffer(row["values"])
    return segments
