"""Export a classifier as one ONNX file for phones and browsers: input scaling, backbone, species head and class names.

The input ``pixels`` is a batch x 3 x 224 x 224 float tensor of RGB values from 0 to 255. The outputs are ``logits``, in
class order, and ``logit_by_class``, the same values keyed by class name. Intermediate values use double precision,
like the checkpoint, because the backbone would amplify single-precision rounding errors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

import numpy as np

from sporeprint.imaging.scaling import DEVICE_BIAS, DEVICE_SCALE
from sporeprint.learning.backbone import INPUT_SIZE, create_onnx_session
from sporeprint.learning.network import BACKBONE_LAYERS, Network
from sporeprint.sources.locations import Location

# ONNX protobuf field numbers by message type, limited to the fields used here.
_PROTO_FIELD_NUMBERS = {
    "model": {
        "ir_version": 1,
        "producer_name": 2,
        "doc_string": 6,
        "graph": 7,
        "opset_import": 8,
        "metadata": 14,
    },
    "opset": {"domain": 1, "version": 2},
    "entry": {"key": 1, "value": 2},
    "graph": {"node": 1, "name": 2, "initializer": 5, "input": 11, "output": 12},
    "node": {"input": 1, "output": 2, "op_type": 4, "attribute": 5, "domain": 7},
    "attribute": {"name": 1, "i": 3, "strings": 9, "type": 20},
    "tensor": {"dims": 1, "data_type": 2, "name": 8, "raw_data": 9},
    "value": {"name": 1, "type": 2},
    "type": {"tensor_type": 1, "sequence_type": 4, "map_type": 5},
    "tensor_type": {"elem_type": 1, "shape": 2},
    "sequence_type": {"elem_type": 1},
    "map_type": {"key_type": 1, "value_type": 2},
    "shape": {"dim": 1},
    "dimension": {"dim_value": 1, "dim_param": 2},
}
_FLOAT, _STRING, _DOUBLE = 1, 8, 11
_INT_ATTRIBUTE, _STRINGS_ATTRIBUTE = 2, 8
_OPSETS = {"": 13, "ai.onnx.ml": 2}


def build_onnx_package(network: Network, extra_metadata: Mapping[str, str]) -> bytes:
    """Serialise a full network's body and species head to ONNX, with ``extra_metadata`` and ``classes`` as metadata."""
    classes = list(network.classes["species"])
    nodes = []
    initializers = []

    def add_constant(values: np.ndarray) -> str:
        name = f"weights_{len(initializers)}"
        raw_data = np.asarray(values, "<f8").tobytes()
        initializers.append(
            _encode_message(
                "tensor",
                dims=list(np.shape(values)),
                data_type=_DOUBLE,
                name=name,
                raw_data=raw_data,
            )
        )
        return name

    def add_node(
        op_type: str, *inputs: str, output: str | None = None, **extra_fields: object
    ) -> str:
        output = output or f"{op_type.lower()}_{len(nodes)}"
        nodes.append(
            _encode_message(
                "node",
                input=list(inputs),
                output=output,
                op_type=op_type,
                **extra_fields,
            )
        )
        return output

    def add_dense(tensor: str, layer: str) -> str:
        product = add_node("MatMul", tensor, add_constant(network.layers[layer][:-1]))
        return add_node("Add", product, add_constant(network.layers[layer][-1]))

    def add_softplus(tensor: str) -> str:
        exp_neg_abs = add_node("Exp", add_node("Neg", add_node("Abs", tensor)))
        return add_node(
            "Add",
            add_node("Relu", tensor),
            add_node("Log", add_node("Add", exp_neg_abs, add_constant(1.0))),
        )

    def add_cast(tensor: str, data_type: int, output: str | None = None) -> str:
        type_attribute = _encode_message(
            "attribute", name="to", i=data_type, type=_INT_ATTRIBUTE
        )
        return add_node("Cast", tensor, output=output, attribute=type_attribute)

    grid_size = math.isqrt(network.n_inputs // 3)
    avg_pool = (
        np.eye(grid_size).repeat(INPUT_SIZE // grid_size, axis=0)
        * grid_size
        / INPUT_SIZE
    )
    tensor = add_node("Mul", add_cast("pixels", _DOUBLE), add_constant(DEVICE_SCALE))
    tensor = add_node("Add", tensor, add_constant(DEVICE_BIAS[:, None, None]))
    tensor = add_node(
        "Flatten",
        add_node(
            "MatMul",
            add_constant(avg_pool.T),
            add_node("MatMul", tensor, add_constant(avg_pool)),
        ),
    )
    for layer in network.body:
        tensor = (
            add_softplus(add_dense(tensor, layer))
            if layer == BACKBONE_LAYERS[-1]
            else add_node("Relu", add_dense(tensor, layer))
        )
    logits = add_cast(add_dense(tensor, "species"), _FLOAT, "logits")
    labels_attribute = _encode_message(
        "attribute",
        name="classlabels_strings",
        strings=classes,
        type=_STRINGS_ATTRIBUTE,
    )
    add_node(
        "ZipMap",
        logits,
        output="logit_by_class",
        attribute=labels_attribute,
        domain="ai.onnx.ml",
    )

    logit_map_type = _encode_message(
        "type",
        map_type=_encode_message(
            "map_type", key_type=_STRING, value_type=_encode_float_tensor_type([])
        ),
    )
    io_types = {
        "pixels": _encode_float_tensor_type(["batch", 3, INPUT_SIZE, INPUT_SIZE]),
        "logits": _encode_float_tensor_type(["batch", len(classes)]),
        "logit_by_class": _encode_message(
            "type",
            sequence_type=_encode_message("sequence_type", elem_type=logit_map_type),
        ),
    }
    pixels, *outputs = (
        _encode_message("value", name=name, type=value_type)
        for name, value_type in io_types.items()
    )
    metadata = {**extra_metadata, "classes": json.dumps(classes)}
    return _encode_message(
        "model",
        ir_version=8,
        producer_name="sporeprint",
        doc_string=extra_metadata.get("description", ""),
        graph=_encode_message(
            "graph",
            node=nodes,
            name="classifier",
            initializer=initializers,
            input=pixels,
            output=outputs,
        ),
        opset_import=[
            _encode_message("opset", domain=domain, version=version)
            for domain, version in _OPSETS.items()
        ],
        metadata=[
            _encode_message("entry", key=key, value=text)
            for key, text in metadata.items()
        ],
    )


class OnnxPackage:
    """An exported ONNX model that each task loads lazily from shared storage."""

    def __init__(self, file: Location) -> None:
        self.file, self._session = file, None

    def logits(self, pixels: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Return the class names and their logits for one 224 x 224 x 3 image."""
        if self._session is None:
            self._session = create_onnx_session(self.file)
            self._classes = json.loads(
                self._session.get_modelmeta().custom_metadata_map["classes"]
            )
        tensor = pixels.transpose(2, 0, 1)[None].astype(np.float32, order="C")
        return self._classes, self._session.run(["logits"], {"pixels": tensor})[0][
            0
        ].astype(np.float64)


def _encode_float_tensor_type(shape: Sequence[int | str]) -> bytes:
    dims = [
        _encode_message(
            "dimension", **{"dim_value" if isinstance(dim, int) else "dim_param": dim}
        )
        for dim in shape
    ]
    return _encode_message(
        "type",
        tensor_type=_encode_message(
            "tensor_type", elem_type=_FLOAT, shape=_encode_message("shape", dim=dims)
        ),
    )


def _encode_message(kind: str, **fields: int | str | bytes | list) -> bytes:
    """Encode a message in the protobuf wire format. Lists are encoded as repeated fields."""
    parts = []
    for name, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                parts += _encode_varint(
                    _PROTO_FIELD_NUMBERS[kind][name] << 3
                ), _encode_varint(value)
            else:
                payload = value.encode() if isinstance(value, str) else value
                parts += (
                    _encode_varint(_PROTO_FIELD_NUMBERS[kind][name] << 3 | 2),
                    _encode_varint(len(payload)),
                    payload,
                )
    return b"".join(parts)


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )
