"""Frozen feature extractors that map an image's pixels to a feature vector."""

from __future__ import annotations

import copy
import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import product
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sporeprint.imaging.codec import DecodedImage
from sporeprint.imaging.geometry import Resizer, orient
from sporeprint.imaging.scaling import normalise
from sporeprint.learning.checkpoints import read_network
from sporeprint.learning.network import BACKBONE_LAYERS, Network
from sporeprint.operators.pictures import map_files
from sporeprint.sources.catalog import Inputs, read_table
from sporeprint.sources.locations import Location, PathLike, resolve_location

Extractor = Callable[[np.ndarray], np.ndarray]
Augmentation = Literal["none", "mirror", "mirror_and_turn"]

N_FEATURES = 32
INPUT_SIZE = 224
COSINE = "cosine"
# Equally likely views of a training image, as (horizontal flip, vertical flip, number of 90-degree rotations).
AUGMENTATION_VIEWS = {
    "none": [(False, False, 0)],
    "mirror": list(product((False, True), (False, True), (0,))),
    "mirror_and_turn": list(product((False, True), (False, True), (0, 1))),
}

_COSINE_GRID = 12


class Backbone(NamedTuple):
    """A named feature extractor. Heads record the ``name`` of the backbone whose features they were trained on."""

    name: str
    extract: Extractor


def load_backbone(spark: SparkSession, data: Inputs, backbone: PathLike) -> Backbone:
    """Load a backbone: a name in the ``backbones`` table, an ``*.onnx`` model, a fine-tuned checkpoint, or ``cosine``."""
    name = backbone.uri if isinstance(backbone, Location) else str(backbone)
    if name == COSINE:
        return Backbone(COSINE, _make_cosine_extractor())
    if name.endswith(".onnx"):
        model = OnnxBackbone(resolve_location(spark, backbone))
        return Backbone(
            _name_with_content_hash(
                model.model.name.removesuffix(".onnx"), model.model.read_bytes()
            ),
            model,
        )
    return freeze_backbone(
        read_network(spark, backbone)
        if name.endswith(".parquet")
        else load_pretrained(spark, data, name)
    )


def load_pretrained(spark: SparkSession, data: Inputs, name: str) -> Network:
    """Load the layers of the named backbone from the ``backbones`` table."""
    row = (
        read_table(spark, data, "backbones")
        .filter(col("backbone_name") == name)
        .drop("onnx_model")
        .first()
    )
    if row is None:
        raise LookupError(f"There is no backbone named {name!r}")
    layer_params = (row.weights_1, row.bias_1), (row.weights_2, row.bias_2)
    layers = (
        np.vstack([np.reshape(weights, (len(bias), -1)).T, bias])
        for weights, bias in layer_params
    )
    return Network(dict(zip(BACKBONE_LAYERS, layers)), {}, name)


def attach_backbone(spark: SparkSession, data: Inputs, network: Network) -> Network:
    """Return a complete network, attaching the referenced pretrained backbone if the checkpoint has only heads."""
    return (
        network
        if has_backbone(network)
        else network.on_top_of(load_pretrained(spark, data, network.backbone))
    )


def freeze_backbone(network: Network) -> Backbone:
    """Wrap a network's backbone layers as a feature extractor."""
    if not has_backbone(network):
        raise ValueError("This checkpoint holds only heads, and no backbone")
    layers = network.only(BACKBONE_LAYERS)
    extract_inputs = make_input_extractor(network)
    return Backbone(
        network.backbone, lambda rgb: layers.activations(extract_inputs(rgb))[-1]
    )


def has_backbone(network: Network) -> bool:
    return BACKBONE_LAYERS[0] in network.layers


def make_input_extractor(network: Network) -> Extractor:
    return _make_grid_mean_extractor(math.isqrt(network.n_inputs // 3))


def rename_tuned_backbone(network: Network) -> Network:
    """Append a weight hash to a fine-tuned backbone's name, since its features are incompatible with old heads."""
    return replace(
        network,
        backbone=_name_with_content_hash(
            network.backbone, network.only(BACKBONE_LAYERS).flat().data
        ),
    )


def _name_with_content_hash(stem: str, content: bytes | memoryview) -> str:
    return f"{stem}_{hashlib.sha256(content).hexdigest()[:8]}"


def _make_grid_mean_extractor(grid_size: int) -> Extractor:
    """Build an extractor that average-pools the resized, normalised image to a grid, flattened in CHW order."""
    resizer = Resizer(INPUT_SIZE // grid_size * grid_size)
    return (
        lambda rgb: normalise(resizer.to_grid(rgb, grid_size))
        .transpose(2, 0, 1)
        .ravel()
    )


def _make_cosine_extractor() -> Extractor:
    """Build an extractor that needs no weights: low-frequency DCT coefficients of brightness and two colour contrasts."""
    indices = np.arange(_COSINE_GRID)
    dct_basis = np.cos(np.pi * indices[:, None] * (indices + 0.5) / _COSINE_GRID)
    colour_basis = np.array([[1, 1, 1], [1, -1, 0], [1, 1, -2]])
    lowest_freqs = sorted(
        product(indices, indices[::2], range(3)), key=lambda f: (f[0] + f[1], f[1])
    )[:N_FEATURES]
    kernels = [
        np.einsum("i,j,k", colour_basis[colour], dct_basis[fy], dct_basis[fx])
        for fy, fx, colour in lowest_freqs
    ]
    filters, extract_grid_means = np.reshape(
        kernels, (N_FEATURES, -1)
    ), _make_grid_mean_extractor(_COSINE_GRID)
    filters /= np.linalg.norm(filters, axis=1, keepdims=True)
    return lambda rgb: filters @ extract_grid_means(rgb)


class OnnxBackbone:
    """A pretrained network without its classification head, taking normalised 1 x 3 x side x side input.

    Each task loads the model from shared storage and runs it single-threaded.
    """

    def __init__(self, model: Location, default_side: int = INPUT_SIZE) -> None:
        if not model.is_file():
            raise FileNotFoundError(f"No ONNX model at {model.uri}")
        self.model = model
        self.default_side = default_side
        self._session = None

    def __call__(self, rgb: np.ndarray) -> np.ndarray:
        if self._session is None:
            self._open()
        tensor = (
            self._resizer.to_doubles(rgb, normalise)
            .transpose(2, 0, 1)[None]
            .astype(np.float32, order="C")
        )
        return self._session.run(None, {self._input: tensor})[0].ravel()

    def _open(self) -> None:
        self._session = create_onnx_session(self.model)
        input_spec = self._session.get_inputs()[0]
        self._input = input_spec.name
        self._resizer = Resizer(
            input_spec.shape[-1]
            if isinstance(input_spec.shape[-1], int)
            else self.default_side
        )


def create_onnx_session(model: Location):
    """Create a single-threaded ONNX Runtime session, since each task has one core."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model.read_bytes(), options, ["CPUExecutionProvider"]
    )


def infer_feature_count(extractor: Extractor) -> int:
    """Infer the number of features by running the extractor on a single black pixel."""
    return copy.copy(extractor)(np.zeros((1, 1, 3), np.uint8)).size


def extract_features(
    files_df: DataFrame, extractor: Extractor, augmentation: Augmentation = "none"
) -> DataFrame:
    """Compute ``features`` for each labelled file, null if decoding fails, and rename ``label`` to ``species``.

    For training images, the features of all ``AUGMENTATION_VIEWS`` for the given ``augmentation`` are concatenated.
    """

    def compute_features(image: DecodedImage | None, split: str) -> Iterator[tuple]:
        views = AUGMENTATION_VIEWS[augmentation if split == "train" else "none"]
        vectors = image and [extractor(orient(image.rgb, *view)) for view in views]
        yield (vectors and np.concatenate(vectors, dtype=np.float32),)

    labelled_df = files_df.withColumnRenamed("label", "species")
    keep_columns = ["file_path", "dataset", "split", "species"]
    return map_files(
        labelled_df,
        compute_features,
        "features array<float>",
        using=["split"],
        keep=keep_columns,
    )
