"""The output directory for a training run's checkpoint, label map, options, log and history."""

from __future__ import annotations

import io
import math
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime, timedelta, timezone

import numpy as np

from sporeprint.functions.formatting import LOG_LINE_FORMAT
from sporeprint.learning.backbone import has_backbone, rename_tuned_backbone
from sporeprint.learning.checkpoints import write_network
from sporeprint.learning.network import BACKBONE_LAYERS, Network
from sporeprint.learning.samples import SampleStats
from sporeprint.learning.trainer import EpochMetrics, FitResult, TrainingConfig
from sporeprint.sources.locations import Location
from sporeprint.workspace import log, report


class RunFolder:
    """A new directory ``<prefix>_<yyyyMMdd_HHmmss>``, named after the UTC start time or the next unused second.

    The ``options`` are recorded with every checkpoint of the run.
    """

    def __init__(self, parent: Location, prefix: str, **options: object) -> None:
        timestamp = datetime.now(timezone.utc)
        while (location := parent / f"{prefix}_{timestamp:%Y%m%d_%H%M%S}").exists():
            timestamp += timedelta(seconds=1)
        location.make_folder()
        self.location = location
        self._shared_options = options
        self._lines: list[str] = []
        self._options: dict[str, dict] = {}

    def log(self, *lines: str) -> None:
        self._lines += lines
        (self.location / "log.txt").write_text(
            "".join(f"{line}\n" for line in self._lines)
        )

    def log_figures(self, config: TrainingConfig, metrics: EpochMetrics) -> None:
        """Log a phase's metrics as soon as it ends, so progress is recorded even if the run fails."""
        self.log(_format_log_line(metrics, config.epochs))

    def report_samples(self, stats: SampleStats) -> None:
        """Report the used and excluded sample counts, and the classes found in only one of train and val."""
        class_counts = {
            f"n_{head}_classes": len(names) for head, names in stats.classes.items()
        }
        report(
            self.location,
            **class_counts,
            **{name: value for name, value in vars(stats).items() if name != "classes"},
        )

    def save_network(self, network: Network, name: str, **options: object) -> Location:
        """Write the checkpoint ``<name>.parquet`` and its label maps, and record its options in ``options.json``."""
        if name not in self._options:
            self.log(f"> {name}: {network.n_parameters:,} parameters")
        self._options[name] = self._shared_options | options
        (self.location / "options.json").write_json(self._options)
        for head, class_names in network.classes.items():
            file_name = (
                "label_map.json" if head == "species" else f"{head}_label_map.json"
            )
            (self.location / file_name).write_json(
                {label: idx for idx, label in enumerate(class_names)}
            )
        return write_network(network, self.location, name)

    def checkpoint(self, name: str) -> Location:
        return self.location / f"{name}.parquet"

    def save_best(self, fit: FitResult) -> None:
        """Save the best weights so far with their optimiser state, so a failed run can be resumed."""
        is_tuned = (
            fit.best_epoch
            and has_backbone(fit.network)
            and fit.recipe.frozen_layers < len(BACKBONE_LAYERS)
        )
        network = rename_tuned_backbone(fit.network) if is_tuned else fit.network
        self.save_network(
            network, fit.name, **asdict(fit.recipe), best_epoch=fit.best_epoch
        )
        buffer = io.BytesIO()
        state_arrays = dict(zip(("weights", "mean_square", "mean"), fit.descent.arrays))
        np.savez(buffer, steps=fit.descent.steps, **state_arrays)
        (self.location / f"{fit.name}_optimiser.npz").write_bytes(buffer.getvalue())

    def close_fit(self, fit: FitResult) -> None:
        """Record a finished fit's history, its duration and the validation accuracies of its best epoch."""
        minutes, seconds = divmod(round(fit.seconds), 60)
        self.log(
            f" >> Kept epoch {fit.best_epoch}; training took {minutes}m {seconds}s"
        )
        curves = {
            f"{phase}_{suffix}": [
                _finite_or_none(getattr(entry, metric))
                for entry in fit.history
                if entry.phase == phase
            ]
            for suffix, metric in (("acc", "accuracy"), ("loss", "loss"))
            for phase in ("train", "val")
        }
        (self.location / f"{fit.name}_history.json").write_json(curves)
        if fit.best_val is not None:
            self.log_accuracies(fit.name, fit.best_val.top_k)

    def log_accuracies(self, name: str, top_k: Sequence[float]) -> None:
        line = "    ".join(
            f" >> top {k}: {accuracy:.4f}" for k, accuracy in enumerate(top_k, 1)
        )
        log.info("%s%s", name, line)
        self.log(line)
        accuracies = {f"top_{k}_acc": accuracy for k, accuracy in enumerate(top_k, 1)}
        (self.location / f"{name}_accuracy.json").write_json(accuracies)


def _format_log_line(metrics: EpochMetrics, epochs: int) -> str:
    phase = metrics.phase.capitalize()
    losses = (
        f"{loss:.4f}"
        for loss in (metrics.loss, metrics.species_loss, metrics.genus_loss)
    )
    lr_text = f"Current lr: {metrics.lr}" if metrics.phase == "train" else ""
    return LOG_LINE_FORMAT % (
        metrics.epoch,
        epochs,
        phase,
        *losses,
        phase,
        f"{metrics.accuracy:.4f}",
        lr_text,
    )


def _finite_or_none(value: float) -> float | None:
    return value if math.isfinite(value) else None
