"""A classifier made of zero or more dense layers followed by one or two linear softmax heads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sporeprint.functions.randomness import mix_hash64

HEADS = ("species", "genus")
# The layers of a pretrained backbone. The second uses a softplus activation; all other body layers use ReLU.
BACKBONE_LAYERS = ("backbone_hidden", "backbone_output")

_CHECKPOINT_SCHEMA = pa.schema(
    {
        "checkpoint_name": pa.string(),
        "head": pa.string(),
        "class_idx": pa.int32(),
        "class_name": pa.string(),
        "weights": pa.list_(pa.float32()),
        "bias": pa.float32(),
        "backbone_name": pa.string(),
    }
)


@dataclass(frozen=True)
class Network:
    """``layers`` holds one (inputs + 1) x outputs matrix per layer, whose last row is the bias.

    The layers named in ``classes`` are the heads. The others form the body and are applied in name order.
    ``backbone`` is the name of the backbone whose features the network was trained on, if known.
    """

    layers: Mapping[str, np.ndarray]
    classes: Mapping[str, Sequence[str]]
    backbone: str | None = None

    @classmethod
    def untrained(
        cls,
        n_inputs: int,
        classes: Mapping[str, Sequence[str]],
        hidden_sizes: Sequence[int] = (),
        seed: int = 0,
    ) -> Network:
        """Initialise a network with float64 zeros, or with random float32 weights if it has hidden layers."""
        if not hidden_sizes:
            return cls(
                {
                    head: np.zeros((n_inputs + 1, len(names)))
                    for head, names in classes.items()
                },
                classes,
            )
        rng = np.random.default_rng(seed)

        def init_layer(n_in: int, n_out: int) -> np.ndarray:
            weights = rng.normal(scale=np.sqrt(2 / (n_in + n_out)), size=(n_in, n_out))
            return np.vstack([weights, np.zeros(n_out)], dtype=np.float32)

        body = {
            f"hidden_{depth:02}": init_layer(*shape)
            for depth, shape in enumerate(pairwise([n_inputs, *hidden_sizes]), 1)
        }
        return cls(
            body
            | {
                head: init_layer(hidden_sizes[-1], len(names))
                for head, names in classes.items()
            },
            classes,
        )

    @classmethod
    def from_rows(cls, rows: pa.Table) -> Network:
        """Build a float64 network from one checkpoint's rows in the ``head_weights`` schema."""
        layers, classes = {}, {}
        for name in pc.unique(rows["head"]).to_pylist():
            layer_rows = rows.filter(pc.equal(rows["head"], name)).sort_by("class_idx")
            weights = (
                pc.list_flatten(layer_rows["weights"])
                .to_numpy()
                .reshape(len(layer_rows), -1)
            )
            layers[name] = np.vstack(
                [weights.T, layer_rows["bias"].to_numpy()], dtype=np.float64
            )
            if name in HEADS:
                classes[name] = layer_rows["class_name"].to_pylist()
        return cls(
            layers,
            classes,
            (
                rows["backbone_name"][0].as_py()
                if "backbone_name" in rows.column_names
                else None
            ),
        )

    def to_rows(self, checkpoint_name: str) -> pa.Table:
        """Serialise to the ``head_weights`` schema. Body layers are stored like heads, with one class per unit."""
        rows = [
            (checkpoint_name, name, idx, str(label), unit[:-1], unit[-1], self.backbone)
            for name, matrix in self.layers.items()
            for idx, (label, unit) in enumerate(
                zip(
                    self.classes.get(name, range(matrix.shape[1])),
                    np.ascontiguousarray(matrix.T, np.float32),
                )
            )
        ]
        table = pa.Table.from_pylist(
            [dict(zip(_CHECKPOINT_SCHEMA.names, row)) for row in rows],
            _CHECKPOINT_SCHEMA,
        )
        return table if self.backbone else table.drop_columns("backbone_name")

    @property
    def heads(self) -> list[str]:
        return [head for head in HEADS if head in self.classes]

    @property
    def body(self) -> list[str]:
        return sorted(self.layers.keys() - self.classes.keys())

    @property
    def n_inputs(self) -> int:
        return len(self.layers[[*self.body, *self.heads][0]]) - 1

    @property
    def n_parameters(self) -> int:
        return sum(matrix.size for matrix in self.layers.values())

    @property
    def precision(self) -> np.dtype:
        return np.result_type(*self.layers.values())

    def only(self, layer_names: Sequence[str]) -> Network:
        classes = {
            head: self.classes[head] for head in self.heads if head in layer_names
        }
        return Network(
            {name: self.layers[name] for name in layer_names}, classes, self.backbone
        )

    def above_backbone(self) -> Network:
        return self.only([name for name in self.layers if name not in BACKBONE_LAYERS])

    def on_top_of(self, backbone: Network) -> Network:
        return Network(
            {**backbone.layers, **self.layers}, self.classes, backbone.backbone
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([matrix.ravel() for matrix in self.layers.values()])

    def viewing(self, flat_params: np.ndarray) -> Network:
        """Return a network of this shape whose layers are views of ``flat_params``; the inverse of :meth:`flat`."""
        segments = iter(
            np.split(
                flat_params,
                np.cumsum([matrix.size for matrix in self.layers.values()])[:-1],
            )
        )
        return replace(
            self,
            layers={
                name: next(segments).reshape(matrix.shape)
                for name, matrix in self.layers.items()
            },
        )

    def dropout_masks(
        self, dropout: float, sample_seeds: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Return scaled dropout masks for hidden layer outputs and the head input, keyed by :meth:`activations` index.

        A sample's masks depend only on its own 64-bit seed, not on the other samples in its batch.
        """
        masks, body = {}, self.body
        for depth, (layer, next_layer) in enumerate(
            pairwise(["inputs", *body, self.heads[0]])
        ):
            if dropout and (layer.startswith("hidden") or depth == len(body)):
                width = len(self.layers[next_layer]) - 1
                seed_offsets = np.arange(-(-width // 4), dtype=np.uint64) + (
                    depth << 32
                )
                keep_mask = mix_hash64(sample_seeds[:, None] + seed_offsets).view(
                    np.uint16
                )[:, :width] >= round(dropout * 0xFFFF)
                masks[depth] = keep_mask * self.precision.type(1 / (1 - dropout))
        return masks

    def activations(
        self, inputs: np.ndarray, masks: Mapping[int, np.ndarray] | None = None
    ) -> list[np.ndarray]:
        """Return the inputs followed by each body layer's output. The last entry is the input to the heads."""
        masks = masks or {}
        outputs = [inputs * masks[0] if 0 in masks else inputs]
        for depth, name in enumerate(self.body, 1):
            output = self.apply(name, outputs[-1])
            (np.logaddexp if name == BACKBONE_LAYERS[-1] else np.maximum)(
                output, 0, out=output
            )
            if depth in masks:
                output *= masks[depth]
            outputs.append(output)
        return outputs

    def apply(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.layers[name][:-1] + self.layers[name][-1]

    def backpropagate(
        self,
        activations: list[np.ndarray],
        masks: Mapping[int, np.ndarray],
        output_grads: Mapping[str, np.ndarray],
        param_grads: Network,
        n_frozen: int,
    ) -> None:
        """Fill ``param_grads`` in place, given the :meth:`activations` and the loss gradient at each head's logits.

        The first ``n_frozen`` body layers are skipped.
        """
        body = self.body
        for depth in range(len(body), min(n_frozen, len(body)) - 1, -1):
            for name, grad in output_grads.items():
                np.matmul(activations[depth].T, grad, out=param_grads.layers[name][:-1])
                grad.sum(axis=0, out=param_grads.layers[name][-1])
            if depth > n_frozen:
                mask = masks.get(depth, 1)
                input_grad = (
                    sum(
                        grad @ self.layers[name][:-1].T
                        for name, grad in output_grads.items()
                    )
                    * mask
                )
                if body[depth - 1] == BACKBONE_LAYERS[-1]:
                    input_grad *= -np.expm1(-activations[depth] / np.maximum(mask, 1))
                else:
                    input_grad *= activations[depth] > 0
                output_grads = {body[depth - 1]: input_grad}


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def label_ranks(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each label's 1-based rank by descending logit. Ties go to the lower index; a NaN logit ranks last."""
    label_logits = logits[np.arange(len(labels)), labels][:, None]
    n_classes = logits.shape[1]
    ranks_lower = (logits < label_logits) | (
        (logits == label_logits) & (np.arange(n_classes) > labels[:, None])
    )
    return n_classes - ranks_lower.sum(axis=1)
