"""Per-epoch training decisions derived from a run's validation metrics.

Log rows are first deduplicated, with map-side partial aggregation, to one row per run and epoch. Rules that can be
expressed as running sums, minimums or maximums are parallelized across tasks regardless of run length. Stateful rules,
where each decision depends on the previous one, cannot be; they process a run's rows sequentially in constant memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sporeprint.operators.partitioning import colocate_by_key
from sporeprint.operators.ranking import OrderedSeries


def get_val_epochs(epoch_metrics: DataFrame) -> DataFrame:
    """Return validation ``loss`` and ``accuracy``, deduplicated by run and epoch."""
    val_df = epoch_metrics.where(col("phase") == "val").select(
        "run_id", "epoch", "loss", "accuracy"
    )
    return val_df.dropDuplicates(["run_id", "epoch"])


def comparable_loss() -> Column:
    """Return ``loss`` with null and NaN replaced by infinity."""
    return coalesce(nanvl("loss", lit(math.inf)), lit(math.inf))


def with_early_stopping_state(
    epochs: DataFrame, run_series: OrderedSeries, patience: int
) -> DataFrame:
    """Add early stopping state based on :func:`comparable_loss`.

    ``best_loss`` is the lowest loss so far and ``bad_epochs`` is the number of epochs since it last improved.
    ``stop_epoch`` is the first epoch at which ``bad_epochs`` reached ``patience``, and null until then.
    """
    numbered_df = run_series.running(epochs, F.sum, _place=lit(1))
    best_loss_df = run_series.running(
        numbered_df, F.min, _best=struct(comparable_loss().alias("loss"), "_place")
    )
    bad_epochs_df = best_loss_df.selectExpr(
        *epochs.columns,
        "_best.loss AS best_loss",
        "int(_place - _best._place) AS bad_epochs",
    )
    return run_series.running(
        bad_epochs_df,
        F.min,
        stop_epoch=when(col("bad_epochs") >= patience, col("epoch")),
    )


def replay_epochs(
    epochs: DataFrame,
    rule_factory: Callable,
    metric_column: str,
    state_ddl: str,
    param_columns: Sequence[str] = (),
) -> DataFrame:
    """Replay each run's ``metric_column`` through a stateful rule in epoch order, treating null as NaN.

    Each run gets its own rule, created by calling ``rule_factory`` with the values of ``param_columns``. Returns
    ``run_id``, ``epoch`` and the rule attributes named in the schema ``state_ddl``, captured after each epoch.
    """
    state_schema = StructType.fromDDL(state_ddl)
    get_state = attrgetter(*state_schema.names)
    state_type = pa.struct(to_arrow_schema(state_schema))

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_run_id = rule = None
        for batch in batches:
            columns = (
                batch["run_id"],
                batch[metric_column].fill_null(math.nan),
                *(batch[name] for name in param_columns),
            )
            states = []
            for run_id, value, *params in zip(
                *(column.to_pylist() for column in columns)
            ):
                if run_id != current_run_id:
                    current_run_id = run_id
                    rule = rule_factory(*params)
                rule.observe(value)
                states.append(get_state(rule))
            output_columns = [
                batch["run_id"],
                batch["epoch"],
                *pa.array(states, state_type).flatten(),
            ]
            yield pa.record_batch(
                output_columns, ["run_id", "epoch", *state_schema.names]
            )

    partitioned_df = colocate_by_key(
        epochs.select("run_id", "epoch", metric_column, *param_columns), "run_id"
    )
    return partitioned_df.sortWithinPartitions("run_id", "epoch").mapInArrow(
        replay_partition, f"run_id bigint, epoch int, {state_ddl}"
    )
