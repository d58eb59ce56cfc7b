"""Training loop for models that Spark ML does not support: those with dropout, a warm start or a trainable backbone.

Each batch produces one update, so the step count scales with the dataset, and an epoch reads each sample once. Spark
distributes the batches (see ``samples``). Each task trains on a group of batches (``BatchSlice.stint``) starting from
the current weights, and the results are averaged after each round, which is local SGD (Stich, 2019). With one group
per round, this reduces to plain mini-batch gradient descent.

A sample's batch, augmented view and dropout mask are determined by the config, the epoch and the sample's key. The
model is therefore independent of the number of cores or partitions, up to floating-point rounding.
"""

from __future__ import annotations

import math
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby
from typing import Literal

import numpy as np

from sporeprint.functions.logits import TOP_K
from sporeprint.learning.network import HEADS, Network, label_ranks, log_softmax
from sporeprint.learning.rules import (
    AccuracyPlateauScheduler,
    EarlyStopping,
    LossPlateauScheduler,
    PlateauScheduler,
)
from sporeprint.learning.samples import (
    MAX_CLASSES,
    BatchSlice,
    CachedSamples,
    EpochSchedule,
    SampleSubset,
)
from sporeprint.workspace import log

# Layout of a metric totals vector: the sample count, each head's known-label count and summed loss, the number of
# correct genus predictions, and the top-k species hit counts.
_N_METRIC_TOTALS = 2 + 2 * len(HEADS) + TOP_K


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    epochs: maximum number of passes over the training set.
    batch_size: samples per update; an epoch's last batch may be smaller. 0 selects full-batch training.
    local_steps: maximum number of batches a task trains on before weights are averaged across tasks.
    replicas: number of tasks that train in parallel; 0 uses the square root of the number of tasks per epoch.
    all_views: average each sample over all its orientations instead of sampling one; more stable, but slower.
    lr: initial learning rate; the defaults suit 32 features, and a wider backbone needs a lower rate.
    optimiser: the optimisation algorithm.
    dropout: dropout rate for the hidden units, or for the heads' input features if there are none.
    frozen_layers: number of layers to freeze, counted from the input.
    monitor: validation metric that drives learning rate reduction and early stopping, if any.
    stop_patience: stop after this many epochs without improvement in the monitored metric.
    stop_min_delta: threshold an improvement must exceed, both to delay early stopping and to count as a new best epoch.
    patience: epochs without improvement before the learning rate is reduced.
    cooldown: epochs after a reduction that do not count towards ``patience``.
    min_delta: minimum improvement for the scheduler; relative for loss, absolute for accuracy.
    factor: multiplier applied to the learning rate at each reduction.
    must_beat_start: only checkpoint epochs whose training loss is below that of the initial weights.
    keep_before_stop: never checkpoint the epoch that triggers early stopping, or one with zero validation accuracy.
    best_per_head: if the heads share no layers, take the genus head from the epoch with its best validation accuracy.
    max_classes: reject datasets with more classes, since the weights of all classes are sent to every task.
    seed: random seed for weight initialisation, shuffling, dropout and flips.
    """

    epochs: int = 20
    batch_size: int = 256
    local_steps: int = 64
    replicas: int = 0
    all_views: bool = False
    lr: float = 0.1
    optimiser: Literal["adam", "rmsprop"] = "adam"
    dropout: float = 0.0
    frozen_layers: int = 0
    monitor: Literal["loss", "accuracy", "none"] = "loss"
    stop_patience: int = 5
    stop_min_delta: float = 0.0
    patience: int = 3
    cooldown: int = 0
    min_delta: float = 0.01
    factor: float = 0.25
    must_beat_start: bool = False
    keep_before_stop: bool = False
    best_per_head: bool = False
    max_classes: int = MAX_CLASSES
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.batch_size, self.replicas) < 0 or self.local_steps < 1:
            raise ValueError(
                "batch_size and replicas cannot be negative, and local_steps must be at least 1"
            )

    def schedule(self, n_samples: int) -> EpochSchedule:
        return EpochSchedule(
            n_samples,
            self.batch_size,
            self.local_steps,
            self.replicas,
            self.all_views,
            self.seed,
        )


@dataclass(frozen=True)
class EpochMetrics:
    """Mean metrics for one phase of an epoch. Labels unknown to a head count as misses and are excluded from the loss."""

    epoch: int
    phase: str
    lr: float
    n_samples: int
    species_loss: float
    genus_loss: float
    genus_accuracy: float
    top_k: Sequence[float]

    @classmethod
    def of(cls, epoch: int, phase: str, lr: float, totals: np.ndarray) -> EpochMetrics:
        n_samples, n_species, species_loss, n_genus, genus_loss, *hits = totals.tolist()
        losses = species_loss / n_species if n_species else math.nan, (
            genus_loss / n_genus if n_genus else 0.0
        )
        genus_accuracy, *top_k = (count / n_samples for count in hits)
        return cls(epoch, phase, lr, int(n_samples), *losses, genus_accuracy, top_k)

    @property
    def loss(self) -> float:
        return self.species_loss + self.genus_loss

    @property
    def accuracy(self) -> float:
        return self.top_k[0]


@dataclass
class OptimiserState:
    """Optimiser state. The rows of ``arrays`` hold the weights and the running moment estimates of the gradient."""

    arrays: np.ndarray
    steps: int = 0

    @classmethod
    def starting_at(cls, weights: np.ndarray, optimiser: str) -> OptimiserState:
        return cls(
            np.pad(weights[None], ((0, {"rmsprop": 1, "adam": 2}[optimiser]), (0, 0)))
        )

    def copy(self) -> OptimiserState:
        return OptimiserState(self.arrays.copy(), self.steps)

    def step(self, gradient: np.ndarray, lr: float) -> None:
        """Apply one Adam step (Kingma and Ba, 2015), or RMSprop if there is no first moment. Overwrites ``gradient``."""
        weights, second_moment, *first_moment = self.arrays
        self.steps += 1
        if first_moment:
            _update_moving_average(first_moment[0], gradient, 0.9)
            _update_moving_average(
                second_moment, np.square(gradient, out=gradient), 0.999
            )
            direction = first_moment[0]
            step_size = lr / (1 - 0.9**self.steps)
            bias_correction = math.sqrt(1 - 0.999**self.steps)
        else:
            _update_moving_average(second_moment, np.square(gradient), 0.9)
            direction = gradient
            step_size = lr
            bias_correction = 1.0
        update = np.sqrt(second_moment)
        update += 1e-8 * bias_correction
        np.divide(direction, update, out=update)
        update *= step_size * bias_correction
        weights -= update


@dataclass
class FitResult:
    """A run's history and best epoch so far, with its weights and validation metrics. Epoch 0 is the initial state."""

    name: str
    recipe: TrainingConfig
    network: Network
    descent: OptimiserState | None = None
    best_epoch: int = 0
    best_val: EpochMetrics | None = None
    history: list[EpochMetrics] = field(default_factory=list)
    seconds: float = 0.0


def fit(
    samples: CachedSamples,
    initial_network: Network,
    configs: Mapping[str, TrainingConfig],
    on_metrics: Callable[
        [TrainingConfig, EpochMetrics], None
    ] = lambda config, metrics: None,
    on_best: Callable[[FitResult], object] = lambda result: None,
) -> list[FitResult]:
    """Train ``initial_network`` once per named config, sharing passes over the data, and keep each run's best epoch.

    The best epoch has the highest validation accuracy; without validation samples, the last epoch is kept.
    ``on_metrics`` is called as soon as each phase ends. ``on_best`` is called with each new best checkpoint before
    the next epoch begins.
    """
    schedule, *other_schedules = {
        config.schedule(samples.n_train) for config in configs.values()
    }
    if other_schedules:
        raise ValueError(
            "Recipes that share their passes must agree in all that goes into their schedule"
        )
    runs = [
        _RunController(FitResult(name, config, initial_network), on_metrics, on_best)
        for name, config in configs.items()
    ]
    phases = (
        ("val", "train")
        if any(config.must_beat_start for config in configs.values())
        else ("val",)
    )
    eval_subsets, active_runs, epoch = (
        [samples.plain(phase) for phase in phases],
        runs,
        0,
    )
    while active_runs:
        learners = [run.learner for run in active_runs]
        if epoch:
            for run, totals in zip(
                active_runs, _train_epoch(samples, epoch, schedule, learners)
            ):
                run.record(epoch, "train", totals)
        for run, *phase_totals in zip(
            active_runs, *(_evaluate(subset, learners) for subset in eval_subsets)
        ):
            run.judge(epoch, *phase_totals)
        active_runs, epoch = [
            run
            for run in active_runs
            if epoch < run.fit.recipe.epochs and not run.stop.stopped
        ], epoch + 1
    return [run.fit for run in runs]


@dataclass(frozen=True)
class _Learner:
    """The state a task needs for training. ``shape`` defines the layer layout of the flat weights in ``descent``."""

    recipe: TrainingConfig
    shape: Network
    descent: OptimiserState
    plateau: PlateauScheduler

    @property
    def network(self) -> Network:
        return self.shape.viewing(self.descent.arrays[0])

    def gradient(self, batch_slice: BatchSlice) -> tuple[np.ndarray, np.ndarray]:
        """Return the metric totals and summed gradient of a batch slice. A sample with several views counts once."""
        network = self.network
        totals = np.zeros(_N_METRIC_TOTALS)
        gradient = np.zeros_like(self.descent.arrays[0])
        inputs = batch_slice.inputs.reshape(-1, network.n_inputs).astype(
            network.precision, copy=False
        )
        n_views = len(inputs) // len(batch_slice.inputs)
        masks = network.dropout_masks(
            self.recipe.dropout, batch_slice.draws.repeat(n_views)
        )
        outputs = network.activations(inputs, masks)
        logit_grads = _score_batch(
            network, outputs[-1], batch_slice.labels.repeat(n_views, axis=0), totals
        )
        network.backpropagate(
            outputs,
            masks,
            logit_grads,
            network.viewing(gradient),
            self.recipe.frozen_layers,
        )
        return totals / n_views, gradient / n_views

    def step(self, totals: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Apply one update. All samples are weighted equally, so a small final batch cannot dominate the epoch."""
        self.descent.step(
            gradient / (self.recipe.batch_size or int(totals[0])), self.plateau.lr
        )
        return totals


class _RunController:
    """Handles learning rate scheduling, checkpointing and early stopping for one config between epochs."""

    def __init__(
        self, result: FitResult, on_metrics: Callable, on_best: Callable
    ) -> None:
        config = result.recipe
        scheduler_cls = (
            AccuracyPlateauScheduler
            if result.recipe.monitor == "accuracy"
            else LossPlateauScheduler
        )
        scheduler = scheduler_cls(
            config.lr, config.patience, config.cooldown, config.min_delta, config.factor
        )
        self.learner = _Learner(
            config,
            result.network,
            OptimiserState.starting_at(result.network.flat(), config.optimiser),
            scheduler,
        )
        self.fit = result
        self.stop = EarlyStopping(config.stop_patience, config.stop_min_delta)
        self._on_figures = on_metrics
        self._on_best = on_best
        self._began = time.monotonic()
        self._start_loss = math.nan
        # Mask of the weights that are checkpointed independently of the species head.
        self._apart = np.zeros(result.network.n_parameters, bool)
        self._best_genus = -math.inf
        if (
            config.best_per_head
            and "genus" in result.network.heads
            and not result.network.body
        ):
            result.network.viewing(self._apart).layers["genus"][:] = True

    def record(self, epoch: int, phase: str, totals: np.ndarray) -> EpochMetrics:
        metrics = EpochMetrics.of(epoch, phase, self.learner.plateau.lr, totals)
        if epoch:
            log.info(
                "epoch %d %s: loss %.4f, accuracy %.4f",
                epoch,
                phase,
                metrics.loss,
                metrics.accuracy,
            )
            self.fit.history.append(metrics)
            self._on_figures(self.fit.recipe, metrics)
        return metrics

    def judge(
        self, epoch: int, val_totals: np.ndarray, train_totals: np.ndarray | None = None
    ) -> None:
        result, config = self.fit, self.fit.recipe
        val = self.record(epoch, "val", val_totals) if val_totals[0] else None
        is_best = np.isfinite(self.learner.descent.arrays[0]).all()
        if config.must_beat_start:
            loss = EpochMetrics.of(epoch, "train", 0.0, train_totals).loss
            self._start_loss = self._start_loss if epoch else loss
            is_best &= loss < self._start_loss
        if val and epoch:
            if config.monitor != "none":
                self.learner.plateau.observe(
                    val.loss if config.monitor == "loss" else val.accuracy
                )
                self.stop.observe(
                    -min(sys.float_info.max, val.loss)
                    if config.monitor == "loss"
                    else val.accuracy
                )
            is_best &= (
                not result.best_epoch
                or val.accuracy - config.stop_min_delta > result.best_val.accuracy
            )
            is_best &= not config.keep_before_stop or (
                val.accuracy > 0 and not self.stop.stopped
            )
        result.seconds = time.monotonic() - self._began
        update_mask = np.full(len(self._apart), is_best)
        if val and result.descent:
            update_mask[self._apart] = val.genus_accuracy > self._best_genus
            self._best_genus = max(self._best_genus, val.genus_accuracy)
        if update_mask.any():
            result.descent = result.descent or self.learner.descent.copy()
            np.copyto(
                result.descent.arrays, self.learner.descent.arrays, where=update_mask
            )
            if is_best:
                result.descent.steps, result.best_epoch, result.best_val = (
                    self.learner.descent.steps,
                    epoch,
                    val,
                )
            result.network = self.learner.shape.viewing(result.descent.arrays[0])
            self._on_best(result)


def _train_epoch(
    samples: CachedSamples,
    epoch: int,
    schedule: EpochSchedule,
    learners: Sequence[_Learner],
) -> np.ndarray:
    """Train the learners for one epoch and return the metric totals of each."""
    if schedule.batch_size:
        return sum(
            _train_round(subset, learners) for subset in samples.rounds(epoch, schedule)
        )

    def compute_gradients(
        batch_slices: Iterator[BatchSlice],
    ) -> Iterator[list[np.ndarray]]:
        return (
            [part for learner in learners for part in learner.gradient(batch_slice)]
            for batch_slice in batch_slices
        )

    sizes = [
        size
        for learner in learners
        for size in (_N_METRIC_TOTALS, learner.shape.n_parameters)
    ]
    sums = samples.as_one_batch(epoch, schedule).add_up(compute_gradients, sizes)
    return np.array(list(map(_Learner.step, learners, sums[0::2], sums[1::2])))


def _train_round(subset: SampleSubset, learners: Sequence[_Learner]) -> np.ndarray:
    """Run one local SGD round: train a replica per batch group, then set each learner to the mean of its replicas."""

    def train_replicas(
        batch_slices: Iterator[BatchSlice],
    ) -> Iterator[list[np.ndarray]]:
        for _, group in groupby(batch_slices, lambda batch_slice: batch_slice.stint):
            replicas = [
                replace(learner, descent=learner.descent.copy()) for learner in learners
            ]
            batch_totals = [
                _train_batch(batch, replicas)
                for _, batch in groupby(group, lambda batch_slice: batch_slice.batch)
            ]
            yield [
                np.array([1, len(batch_totals)]),
                sum(batch_totals).ravel(),
                *(replica.descent.arrays.ravel() for replica in replicas),
            ]

    sizes = [
        2,
        len(learners) * _N_METRIC_TOTALS,
        *(learner.descent.arrays.size for learner in learners),
    ]
    (n_replicas, n_steps), totals, *state_sums = subset.add_up(train_replicas, sizes)
    for learner, state_sum in zip(learners, state_sums):
        learner.descent.arrays[:] = (
            state_sum.reshape(learner.descent.arrays.shape) / n_replicas
        )
        learner.descent.steps += math.ceil(n_steps / n_replicas)
    return totals.reshape(-1, _N_METRIC_TOTALS)


def _train_batch(
    batch_slices: Iterable[BatchSlice], learners: Sequence[_Learner]
) -> np.ndarray:
    sums = [(0, 0)] * len(learners)
    for batch_slice in batch_slices:
        sums = [
            tuple(map(np.add, acc, learner.gradient(batch_slice)))
            for acc, learner in zip(sums, learners)
        ]
    return np.array([learner.step(*total) for learner, total in zip(learners, sums)])


def _evaluate(subset: SampleSubset, learners: Sequence[_Learner]) -> list[np.ndarray]:
    networks = [learner.network for learner in learners]

    def compute_totals(batch_slices: Iterator[BatchSlice]) -> Iterator[np.ndarray]:
        sums = np.zeros((len(networks), _N_METRIC_TOTALS))
        for batch_slice in batch_slices:
            for network, totals in zip(networks, sums):
                _score_batch(
                    network,
                    network.activations(batch_slice.inputs.astype(network.precision))[
                        -1
                    ],
                    batch_slice.labels,
                    totals,
                )
        yield sums

    return subset.add_up(compute_totals, [_N_METRIC_TOTALS] * len(networks))


def _score_batch(
    network: Network, features: np.ndarray, labels: np.ndarray, totals: np.ndarray
) -> dict[str, np.ndarray]:
    """Add a batch's metrics to ``totals`` and return the gradient of its summed cross-entropy at each head's logits."""
    totals[0] += len(labels)
    logit_grads = {}
    for i, (head, targets) in enumerate(zip(network.heads, labels.T)):
        logits = network.apply(head, features)
        log_probabilities = log_softmax(logits)
        known = np.flatnonzero(targets >= 0)
        totals[1 + 2 * i : 3 + 2 * i] += (
            len(known),
            -log_probabilities[known, targets[known]].sum(),
        )
        if head == "species":
            totals[-TOP_K:] += np.bincount(
                label_ranks(logits, targets)[known] - 1, minlength=TOP_K
            )[:TOP_K].cumsum()
        else:
            totals[-TOP_K - 1] += np.count_nonzero(logits.argmax(axis=1) == targets)
        logit_grads[head] = np.exp(log_probabilities)
        logit_grads[head][known, targets[known]] -= 1
        logit_grads[head][targets < 0] = 0
    return logit_grads


def _update_moving_average(
    average: np.ndarray, value: np.ndarray, decay: float
) -> None:
    average -= value
    average *= decay
    average += value
