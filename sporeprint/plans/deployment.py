"""Export a trained classifier for on-device inference."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, zip_with

from sporeprint.imaging.codec import DecodedImage
from sporeprint.imaging.geometry import Resizer
from sporeprint.learning.backbone import INPUT_SIZE, freeze_backbone, attach_backbone
from sporeprint.learning.checkpoints import resolve_checkpoint_file, read_network
from sporeprint.learning.device_package import OnnxPackage, build_onnx_package
from sporeprint.operators.pictures import map_images
from sporeprint.operators.scoring import score
from sporeprint.plans.names import PHOTO_CHECKPOINT
from sporeprint.plans.pixels import picture_files
from sporeprint.sources.catalog import Inputs
from sporeprint.sources.locations import PathLike
from sporeprint.sources.tables import Table
from sporeprint.workspace import resolve_output_dir, report

__all__ = ["export_device_model"]


def export_device_model(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    checkpoint: str = PHOTO_CHECKPOINT,
    checkpoint_file: PathLike | None = None,
    package_name: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Export a checkpoint as a single deployable ONNX classifier, and validate it against the checkpoint.

    The package is written next to ``checkpoint_file`` and named after its parent directory unless ``package_name``
    is set. If no file is given, ``checkpoint`` is first copied from ``backbone_heads`` to the output directory.
    If ``version`` is set, it is stored in the package metadata along with a description.

    On-device preprocessing scales all three channels equally, unlike training, so predictions can differ. Every
    decodable image is therefore scored with both the exported package, reloaded from its file, and the checkpoint.
    The comparison is written to the ``device_check`` table, and the agreement rate to ``report.json``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "export_device_model")
    checkpoint_path = resolve_checkpoint_file(
        spark, data, "backbone_heads", checkpoint, checkpoint_file, job_dir
    )
    network = attach_backbone(spark, data, read_network(spark, checkpoint_path))
    description = f"Tells {len(network.classes['species'])} species apart; made from {checkpoint_path.parent.name}/{checkpoint_path.name}"
    package = OnnxPackage(
        checkpoint_path.parent
        / f"{(package_name or checkpoint_path.parent.name).removesuffix('.onnx')}.onnx"
    )
    metadata = {"version": version, "description": description} if version else {}
    package.file.write_bytes(build_onnx_package(network, metadata))

    resizer = Resizer(INPUT_SIZE)
    extract = freeze_backbone(network).extract
    heads = {checkpoint_path.name: network.above_backbone()}

    def predict_and_extract_features(image: DecodedImage) -> Iterator[tuple]:
        classes, logits = package.logits(resizer.to_doubles(image.rgb))
        yield classes[logits.argmax()], logits, extract(image.rgb).astype(np.float32)

    output_schema = (
        "device_predicted string, device_logits array<double>, features array<float>"
    )
    inference_df = map_images(
        picture_files(spark, data), predict_and_extract_features, output_schema
    )
    checkpoint_measures = {
        "checkpoint_predicted": "species.name",
        "logits": "species.logits",
    }
    comparison_df = score(
        inference_df, lambda: heads, inference_df.columns[:-1], **checkpoint_measures
    ).select(
        "file_path",
        "device_predicted",
        array_max("device_logits").alias("device_logit"),
        "checkpoint_predicted",
        (col("device_predicted") == col("checkpoint_predicted")).alias("agrees"),
        array_max(zip_with("device_logits", "logits", lambda a, b: F.abs(a - b))).alias(
            "max_logit_gap"
        ),
    )
    result_df = Table(spark, job_dir / "device_check").replace(comparison_df)
    metrics = result_df.selectExpr(
        "count(*) AS n_pictures",
        "avg(int(agrees)) AS agreement",
        "max(max_logit_gap) AS gap",
    )
    report(job_dir, package=package.file.uri, **metrics.first().asDict())
    return result_df
