"""Early stopping and learning rate schedulers that monitor a validation metric after each epoch.

The trainer applies them during training, and ``sporeprint.operators.epochs`` replays them over logged runs. A NaN
metric never counts as an improvement.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

MIN_LR = 1e-8


@dataclass
class EarlyStopping:
    """Stops after ``patience`` consecutive epochs that do not improve on the best score by more than ``min_delta``."""

    patience: int
    min_delta: float = 0.0
    best: float = field(default=-math.inf, init=False)
    bad_epochs: int = field(default=0, init=False)
    improved: bool = field(default=False, init=False)
    stopped: bool = field(default=False, init=False)

    def observe(self, score: float) -> None:
        """Record an epoch's score, where higher is better. Scores are ignored once stopped."""
        self.improved = not self.stopped and score - self.min_delta > self.best
        if self.improved:
            self.best, self.bad_epochs = score, 0
        elif not self.stopped:
            self.bad_epochs += 1
            self.stopped = self.bad_epochs >= self.patience


@dataclass
class PlateauScheduler:
    """Multiplies ``lr`` by ``factor`` when the metric plateaus, then waits for ``cooldown`` epochs."""

    lr: float
    patience: int = 3
    cooldown: int = 0
    min_delta: float = 0.01
    factor: float = 0.25
    bad_epochs: int = field(default=0, init=False)
    resting: int = field(default=0, init=False)
    fired: bool = field(default=False, init=False)

    def _settle(self, triggered: bool, least_cut: float = -math.inf) -> None:
        self.fired = triggered
        if triggered:
            self.resting, self.bad_epochs = self.cooldown, 0
            new_lr = max(self.lr * self.factor, MIN_LR)
            if self.lr - new_lr > least_cut:
                self.lr = new_lr


class LossPlateauScheduler(PlateauScheduler):
    """Reduces ``lr`` after more than ``patience`` epochs without a relative loss decrease of ``min_delta``."""

    best = math.inf

    def observe(self, loss: float) -> None:
        improved = loss < self.best * (1 - self.min_delta)
        if improved:
            self.best = loss
        self.bad_epochs = 0 if improved or self.resting > 0 else self.bad_epochs + 1
        self.resting -= self.resting > 0
        self._settle(self.bad_epochs > self.patience, least_cut=MIN_LR)


class AccuracyPlateauScheduler(PlateauScheduler):
    """Reduces ``lr`` after ``patience`` epochs without an absolute accuracy increase of ``min_delta``."""

    best = -math.inf

    def observe(self, accuracy: float) -> None:
        self.resting -= self.resting > 0
        improved = accuracy > self.best + self.min_delta
        if improved:
            self.best, self.bad_epochs = accuracy, 0
        is_bad_epoch = not improved and self.resting == 0
        self.bad_epochs += is_bad_epoch
        self._settle(
            is_bad_epoch and self.bad_epochs >= self.patience and self.lr > MIN_LR
        )
