"""Batch inference on feature vectors, using one matrix multiplication per Arrow batch and no shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sporeprint.functions.logits import TOP_K
from sporeprint.learning.checkpoints import CheckpointLoader
from sporeprint.learning.network import Network, label_ranks, log_softmax

PAIR_COUNT_COLUMNS = (
    "both_right",
    "only_a_right",
    "only_b_right",
    "both_wrong",
    "same_prediction",
)

_MAX_LOGITS_PER_BATCH = 4 << 20
_METRIC_TYPES = {
    "logits": "array<double>",
    "idx": "int",
    "name": "string",
    "probability": "double",
    "top_idx": "array<int>",
    "top_names": "array<string>",
    "top_probabilities": "array<double>",
    "rank": "int",
    "loss": "double",
}


def score(
    samples: DataFrame,
    checkpoints: CheckpointLoader,
    keep: Sequence[str],
    **columns: str,
) -> DataFrame:
    """Return one row per sample and checkpoint with the ``keep`` columns, ``checkpoint_name`` and ``columns``.

    Specify each column as ``"<head>.<metric>"``, for example ``predicted="species.name"``. Supported metrics:

    * ``logits``: double-precision logits for all classes, in index order.
    * ``idx``, ``name``, ``probability``: the top-1 prediction, with ties broken by the lower index.
    * ``top_idx``, ``top_names``, ``top_probabilities``: the top-5 predictions.
    * ``rank``, ``loss``: computed for the true label, read from the column with the same name as the head; null
      if the label is not one of the head's classes.

    All metrics are null if ``features`` is invalid or the checkpoint lacks the head. Supports streaming DataFrames.
    """
    metric_specs = [spec.split(".") for spec in columns.values()]
    metrics_ddl = ", ".join(
        f"{name} {_METRIC_TYPES[metric]}"
        for name, (_, metric) in zip(columns, metric_specs)
    )
    added_fields = StructType.fromDDL(f"checkpoint_name string, {metrics_ddl}")
    schema = StructType([*(samples.schema[name] for name in keep), *added_fields])
    column_names = schema.names
    arrow_types = to_arrow_schema(schema).types[-len(metric_specs) :]
    label_columns = [
        head for head, metric in metric_specs if metric in ("rank", "loss")
    ]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        networks = _prepared(checkpoints)
        for batch in _slice_batches(batches, networks):
            for name, network in networks.items():
                scored = _ScoredBatch(batch, network)
                metrics = [
                    scored.measure(*spec).cast(dtype)
                    for spec, dtype in zip(metric_specs, arrow_types)
                ]
                yield pa.record_batch(
                    [
                        *batch.select(keep).columns,
                        pa.repeat(name, len(batch)),
                        *metrics,
                    ],
                    column_names,
                )

    return samples.select(
        *dict.fromkeys([*keep, *label_columns, "features"])
    ).mapInArrow(score_batches, schema)


def count_pairwise_outcomes(
    samples: DataFrame, checkpoints: CheckpointLoader
) -> DataFrame:
    """Return partial ``PAIR_COUNT_COLUMNS`` counts for each pair of checkpoints.

    Counts are pre-aggregated within each task to avoid materializing a row per sample and pair.
    """

    def count_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        networks = _prepared(checkpoints)
        for batch in _slice_batches(batches, networks):
            preds = {
                name: _ScoredBatch(batch, network).measure("species", "name")
                for name, network in networks.items()
            }
            correct = {
                name: pc.equal(pred, batch["species"]) for name, pred in preds.items()
            }
            wrong = {
                name: pc.invert(is_correct) for name, is_correct in correct.items()
            }
            rows = []
            for a, b in combinations(networks, 2):
                # Samples that either checkpoint cannot score evaluate to null and are excluded from all counts.
                cells = (
                    (correct[a], correct[b]),
                    (correct[a], wrong[b]),
                    (wrong[a], correct[b]),
                    (wrong[a], wrong[b]),
                )
                counts = [
                    *(pc.and_(*cell).true_count for cell in cells),
                    pc.equal(preds[a], preds[b]).true_count,
                ]
                rows.append(
                    {
                        "checkpoint_a": a,
                        "checkpoint_b": b,
                        **dict(zip(PAIR_COUNT_COLUMNS, counts)),
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    schema = "checkpoint_a string, checkpoint_b string, " + ", ".join(
        f"{name} bigint" for name in PAIR_COUNT_COLUMNS
    )
    return samples.select("species", "features").mapInArrow(count_outcomes, schema)


class _PreparedNetwork:
    """A network and its derived metadata, computed once per task."""

    def __init__(self, network: Network) -> None:
        self.network = network
        self.widest = max(matrix.shape[1] for matrix in network.layers.values())
        self.names = {
            head: pa.array(network.classes[head], pa.string()) for head in network.heads
        }
        self.twins = {
            head: self._first_equal(network.layers[head]) for head in network.heads
        }

    @staticmethod
    def _first_equal(matrix: np.ndarray) -> np.ndarray:
        """Map each column to the index of the first identical column.

        Classes with equal weights must tie exactly, but matrix multiplication may sum them in different orders.
        """
        first_index: dict[bytes, int] = {}
        return np.array(
            [
                first_index.setdefault(weights.tobytes(), idx)
                for idx, weights in enumerate(matrix.T)
            ]
        )


def _prepared(checkpoints: CheckpointLoader) -> dict[str, _PreparedNetwork]:
    return {name: _PreparedNetwork(network) for name, network in checkpoints().items()}


def _slice_batches(
    batches: Iterator[pa.RecordBatch], networks: dict[str, _PreparedNetwork]
) -> Iterator[pa.RecordBatch]:
    """Slice batches to limit the memory used by the widest layer's output."""
    max_width = max((network.widest for network in networks.values()), default=1)
    max_rows = max(_MAX_LOGITS_PER_BATCH // max_width, 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


class _ScoredBatch:
    """One network's scores for one batch, computed on valid rows and realigned to the input with nulls elsewhere."""

    def __init__(self, batch: pa.RecordBatch, prepared: _PreparedNetwork) -> None:
        network = prepared.network
        candidate_idx = np.flatnonzero(
            pc.list_value_length(batch["features"]).fill_null(-1).to_numpy()
            == network.n_inputs
        )
        values = (
            batch["features"]
            .take(candidate_idx)
            .flatten()
            .to_numpy(zero_copy_only=False)
        )
        inputs = values.reshape(len(candidate_idx), network.n_inputs).astype(np.float64)
        is_finite = np.isfinite(inputs).all(axis=1)
        valid_idx = candidate_idx[is_finite]
        features = network.activations(inputs[is_finite])[-1]
        self._places = pc.index_in(np.arange(len(batch)), pa.array(valid_idx))
        self._heads = {
            head: _HeadMetrics(
                prepared,
                head,
                features,
                batch[head].take(valid_idx) if head in batch.schema.names else None,
            )
            for head in network.heads
        }

    def measure(self, head: str, metric: str) -> pa.Array:
        if head not in self._heads:
            return pa.nulls(
                len(self._places), pa.string() if metric == "name" else pa.null()
            )
        return getattr(self._heads[head], metric)().take(self._places)


class _HeadMetrics:
    """Compute the :func:`score` metrics for one head, with one method per metric."""

    def __init__(
        self,
        prepared: _PreparedNetwork,
        head: str,
        features: np.ndarray,
        labels: pa.Array | None,
    ) -> None:
        self._prepared = prepared
        self._head = head
        self._features = features
        self._names = prepared.names[head]
        self._truth = labels
        self._top: np.ndarray | None = None

    @cached_property
    def _logits(self) -> np.ndarray:
        return self._prepared.network.apply(self._head, self._features).take(
            self._prepared.twins[self._head], axis=1
        )

    def logits(self) -> pa.Array:
        return _to_list_array(pa.array(self._logits.ravel()), len(self._names))

    def idx(self) -> pa.Array:
        return pa.array(self._logits.argmax(axis=1))

    def name(self) -> pa.Array:
        return self._names.take(self.idx())

    def probability(self) -> pa.Array:
        return pa.array(np.exp(log_softmax(self._logits).max(axis=1)))

    def top_idx(self) -> pa.Array:
        return _to_list_array(pa.array(self._best().ravel()), self._best().shape[1])

    def top_names(self) -> pa.Array:
        return _to_list_array(
            self._names.take(self._best().ravel()), self._best().shape[1]
        )

    def top_probabilities(self) -> pa.Array:
        top_log_probs = np.take_along_axis(
            log_softmax(self._logits), self._best(), axis=1
        )
        return _to_list_array(
            pa.array(np.exp(top_log_probs).ravel()), top_log_probs.shape[1]
        )

    def rank(self) -> pa.Array:
        labels = self._labels()
        return pa.array(label_ranks(self._logits, labels), mask=labels < 0)

    def loss(self) -> pa.Array:
        labels = self._labels()
        return pa.array(
            0.0 - log_softmax(self._logits)[np.arange(len(labels)), labels],
            mask=labels < 0,
        )

    def _labels(self) -> np.ndarray:
        return pc.index_in(self._truth, self._names).fill_null(-1).to_numpy()

    def _best(self) -> np.ndarray:
        """Return the top-k class indices for each row.

        Five argmax passes are much cheaper than sorting a thousand classes, and break ties the same way.
        """
        if self._top is None:
            remaining = self._logits.copy()
            row_idx = np.arange(len(self._logits))
            top_indices = []
            for _ in range(min(TOP_K, len(self._names))):
                top_indices.append(remaining.argmax(axis=1))
                remaining[row_idx, top_indices[-1]] = -np.inf
            self._top = np.column_stack(top_indices)
        return self._top


def _to_list_array(values: pa.Array, list_size: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, list_size, dtype=np.int32), values
    )
