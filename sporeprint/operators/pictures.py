"""Decoding, resizing and preparing pictures inside tasks.

Pixels are a thousand times larger than the rows they come from, so every operator decodes, transforms and
reduces in one step, and hands results back in small batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sporeprint.functions.randomness import random_bool, random_int_below
from sporeprint.imaging.codec import (
    DecodedImage,
    decode,
    encode_png,
    is_oversized,
    get_image_size,
    to_bitmap,
)
from sporeprint.imaging.geometry import Resizer, bands, orient
from sporeprint.imaging.jpeg import (
    QUALITY,
    encode_jpeg,
    to_decodable,
    to_decodable_chunks,
)
from sporeprint.imaging.scaling import (
    denormalise,
    normalise,
    normalise_for_device,
    to_signed,
)

RowMapper = Callable[..., Iterable[tuple]]
ImageFormat = Literal["jpeg", "png"]

_BYTES_PER_BATCH = 8 << 20
_TENSOR = "height int, width int, tensor array<double>"
_BAND = ("picture_no", "top")


def flat_map_rows(
    rows: DataFrame,
    rows_of: RowMapper,
    added: str,
    *,
    using: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """For each row, emit the ``keep`` columns beside every tuple that ``rows_of(*using)`` gives.

    ``added`` is the schema of those tuples. Array columns arrive, and may be returned, as NumPy arrays.
    """
    added_fields = StructType.fromDDL(added)
    arrow_fields = list(to_arrow_schema(added_fields))
    bulky = [
        i
        for i, field in enumerate(arrow_fields)
        if pa.types.is_list(field.type) or field.type == pa.binary()
    ]

    def finished(
        batch: pa.RecordBatch, origins: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        kept = batch.select(keep).take(pa.array(origins, pa.int32())).columns
        made = [
            pa.array(values, field.type)
            for field, values in zip(arrow_fields, zip(*results))
        ]
        return pa.record_batch([*kept, *made], names=[*keep, *added_fields.names])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origins, results, held = [], [], 0
            for origin, arguments in enumerate(
                zip(*(_iter_values(batch[name]) for name in using))
            ):
                for result in rows_of(*arguments):
                    origins.append(origin)
                    results.append(result)
                    held += sum(
                        memoryview(result[i]).nbytes
                        for i in bulky
                        if result[i] is not None
                    )
                    if held >= _BYTES_PER_BATCH:
                        yield finished(batch, origins, results)
                        origins, results, held = [], [], 0
            if results:
                yield finished(batch, origins, results)

    schema = StructType([*(rows.schema[name] for name in keep), *added_fields])
    return rows.select(*dict.fromkeys([*keep, *using])).mapInArrow(apply, schema)


def map_files(
    files: DataFrame,
    rows_of: RowMapper,
    added: str,
    *,
    keep: Sequence[str] = ("file_path",),
    using: Sequence[str] = (),
) -> DataFrame:
    """:func:`flat_map_rows` with ``rows_of(picture, *using)``. The picture is None unless ``content`` decodes."""
    gathered = bytearray()

    # A file is cut up and put together within one task, so its pieces arrive one after the other.
    def of_piece(
        piece: bytes | None, is_last: bool, *others: object
    ) -> Iterable[tuple]:
        nonlocal gathered
        if not is_last:
            gathered += piece
            return ()
        if gathered:
            gathered += piece
            piece, gathered = gathered, bytearray()
        return rows_of(decode(piece), *others)

    pieces = files.select(
        "*",
        to_decodable_chunks(files.sparkSession, "content").alias("_piece", "_is_last"),
    )
    once = pieces.withColumns(
        {name: when(col("_is_last"), col(name)) for name in (*keep, *using)}
    )
    return flat_map_rows(
        once, of_piece, added, using=["_piece", "_is_last", *using], keep=keep
    )


def map_images(
    files: DataFrame,
    rows_of: RowMapper,
    added: str,
    *,
    keep: Sequence[str] = ("file_path",),
    using: Sequence[str] = (),
) -> DataFrame:
    """:func:`map_files` over only those rows whose ``content`` decodes."""

    def if_decoded(picture: DecodedImage | None, *others: object) -> Iterable[tuple]:
        return () if picture is None else rows_of(picture, *others)

    return map_files(files, if_decoded, added, keep=keep, using=using)


def with_image_size(rows: DataFrame, content: str, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns with ``width`` and ``height``, null where the bytes do not decode, and ``is_oversized``."""

    def size_of(body: bytes | None) -> Iterator[tuple]:
        yield *(get_image_size(body) or (None, None)), is_oversized(body)

    readable = rows.withColumn(
        "_opened", to_decodable(rows.sparkSession, content, size_only=True)
    )
    return flat_map_rows(
        readable,
        size_of,
        "width int, height int, is_oversized boolean",
        using=["_opened"],
        keep=keep,
    )


def resize_to_pixels(files: DataFrame, size: int = 256) -> DataFrame:
    """``rgb``: the ``size`` x ``size`` x 3 bytes of each picture, rows from the top, pixels from the left."""
    resizer = Resizer(size)
    return map_images(
        files,
        lambda picture: [(resizer.to_bytes(picture.rgb).tobytes(),)],
        "rgb binary",
    )


def encode_images(
    files: DataFrame,
    size: int = 256,
    form: ImageFormat = "jpeg",
    key: str = "file_path",
) -> DataFrame:
    """``content``: each picture as a dataset stores it, ``size`` x ``size`` RGB, as a JPEG or as a lossless PNG."""
    resizer = Resizer(size)
    encode = {"jpeg": to_bitmap, "png": encode_png}[form]
    made = map_images(
        files,
        lambda picture: [(encode(resizer.to_bytes(picture.rgb)),)],
        "content binary",
        keep=[key],
    )
    return (
        made.withColumn("content", encode_jpeg(files.sparkSession, "content"))
        if form == "jpeg"
        else made
    )


def encode_jpegs_with_error(
    files: DataFrame, size: int, quality: int = QUALITY
) -> DataFrame:
    """Like :func:`stored_pictures`, with ``modified_at`` and ``mean_error``: how far each JPEG is from its pixels.

    A JPEG is decoded again while the pixels that it was made of are still at hand, so that no picture is shuffled.
    """
    resizer = Resizer(size)
    keep = ["file_path", "modified_at"]

    def error(decoded: DecodedImage, bitmap: bytes) -> Iterator[tuple]:
        after = decoded.rgb.ravel()
        before = np.frombuffer(bitmap, np.uint8)[-after.size :]
        yield (
            int(
                (np.maximum(before, after) - np.minimum(before, after)).sum(
                    dtype=np.uint64
                )
            )
            / after.size,
        )

    resized = map_images(
        files,
        lambda each: [(to_bitmap(resizer.to_bytes(each.rgb)),)],
        "bitmap binary",
        keep=keep,
    )
    encoded = resized.withColumn(
        "content", encode_jpeg(files.sparkSession, "bitmap", quality)
    )
    return map_images(
        encoded, error, "mean_error double", keep=[*keep, "content"], using=["bitmap"]
    )


def build_contact_sheets(drawn: DataFrame, per_side: int, size: int) -> DataFrame:
    """Per ``dataset``, the ``labels`` and one PNG ``content`` of its at most ``per_side`` squared drawn files."""
    resizer = Resizer(size)

    def tiled(files: pa.Table) -> pa.Table:
        files = files.sort_by("slot")
        sheet = np.zeros((per_side, size, per_side, size, 3), np.uint8)
        for slot, content in enumerate(files["content"].to_pylist()):
            if picture := decode(content):
                sheet[slot // per_side, :, slot % per_side] = resizer.to_bytes(
                    picture.rgb
                )
        content = encode_png(sheet.reshape(per_side * size, per_side * size, 3))
        return pa.table(
            {
                "dataset": files["dataset"][:1],
                "labels": [files["label"].to_pylist()],
                "content": [content],
            }
        )

    tiles = drawn.select(
        "dataset",
        "slot",
        "label",
        to_decodable(drawn.sparkSession, "content").alias("content"),
    )
    return tiles.groupBy("dataset").applyInArrow(
        tiled, "dataset string, labels array<string>, content binary"
    )


def with_augmentation(files: DataFrame, seed: int, epoch: int) -> DataFrame:
    """Draw ``flip_h``, ``flip_v`` and 1 to 4 quarter ``turns`` for each train file; others stay as they are."""
    is_train = col("split") == "train"
    return files.withColumns(
        {
            "flip_h": is_train & random_bool(f"flip_h {epoch}", seed, "file_path"),
            "flip_v": is_train & random_bool(f"flip_v {epoch}", seed, "file_path"),
            "turns": when(
                is_train, 1 + random_int_below(4, f"turns {epoch}", seed, "file_path")
            ).otherwise(0),
        }
    )


def map_normalised_images(
    files: DataFrame,
    rows_of: RowMapper,
    added: str,
    *,
    size: int,
    seed: int,
    epoch: int,
) -> DataFrame:
    """Hand ``rows_of`` each picture as channel-normalised model input, channel last.

    Train and val pictures are resized and normalised, and train pictures mirrored at random. Pictures of
    other splits keep their size and their raw values.
    """
    resizer = Resizer(size)

    def prepared(
        picture: DecodedImage, split: str, flip_h: bool, flip_v: bool
    ) -> Iterable[tuple]:
        if split not in ("train", "val"):
            return rows_of(picture.rgb.astype(np.float64))
        return rows_of(
            resizer.to_doubles(orient(picture.rgb, flip_h, flip_v), normalise)
        )

    flips = ["flip_h", "flip_v"]
    drawn = with_augmentation(files, seed, epoch)
    return map_images(
        drawn, prepared, added, keep=["file_path", *flips], using=["split", *flips]
    )


def map_signed_images(
    files: DataFrame,
    rows_of: RowMapper,
    added: str,
    *,
    size: int,
    seed: int,
    epoch: int,
) -> DataFrame:
    """Hand ``rows_of`` each picture resized and scaled to between -1 and 1; train pictures are also augmented."""
    resizer = Resizer(size)

    def prepared(
        picture: DecodedImage, flip_h: bool, flip_v: bool, turns: int
    ) -> Iterable[tuple]:
        return rows_of(
            resizer.to_doubles(orient(picture.rgb, flip_h, flip_v, turns), to_signed)
        )

    draws = ["flip_h", "flip_v", "turns"]
    return map_images(
        with_augmentation(files, seed, epoch),
        prepared,
        added,
        keep=["file_path", *draws],
        using=draws,
    )


def build_normalised_tensors(
    files: DataFrame, *, size: int = 224, seed: int = 42, epoch: int = 1
) -> DataFrame:
    """The full tensors of :func:`map_normalised`, ordered by channel, row, column."""
    return map_normalised_images(
        files, _flatten_channels_first, _TENSOR, size=size, seed=seed, epoch=epoch
    )


def build_signed_tensors(
    files: DataFrame, *, size: int = 224, seed: int = 42, epoch: int = 1
) -> DataFrame:
    """The full tensors of :func:`map_signed`, ordered by row, column, channel."""
    return map_signed_images(
        files, _flatten_channels_last, _TENSOR, size=size, seed=seed, epoch=epoch
    )


def build_device_tensors(files: DataFrame, *, in_bands: bool = False) -> DataFrame:
    """Each picture at its own size as the deployed model sees it, ordered by channel, row, column.

    A tensor takes 24 bytes a pixel, so that of a camera's photo is too large for one row. ``in_bands`` gives it as
    many tensors instead, each of a few whole rows from ``top`` on. They have the whole picture's ``height`` and
    ``width``, and share a ``picture_no`` that tells it from other pictures with the same path.
    """
    if not in_bands:
        return map_images(
            files,
            lambda picture: _flatten_channels_first(normalise_for_device(picture.rgb)),
            _TENSOR,
        )

    def banded(picture: DecodedImage) -> Iterator[tuple]:
        for top, band in bands(picture.rgb):
            yield top, picture.height, picture.width, normalise_for_device(
                band
            ).transpose(2, 0, 1).ravel()

    numbered = files.withColumn("picture_no", monotonically_increasing_id())
    return map_images(
        numbered, banded, f"top int, {_TENSOR}", keep=["file_path", "picture_no"]
    )


def build_previews(
    tensors: DataFrame,
    figures_of: Callable[..., tuple] | None = None,
    added: str = "preview array<double>",
) -> DataFrame:
    """Turn normalised, channel-first tensors back into viewable pictures, or their bands into bands of those.

    ``preview`` holds intensities from 0 to 1 ordered by row, column, channel, and ``n_clipped`` counts the
    values that were above 1. With ``figures_of(preview, height, width, top)`` a preview never leaves its task: the
    figures, whose schema is ``added``, take its place.
    """
    in_bands = _has_band_columns(tensors)

    def viewable(
        tensor: np.ndarray, height: int, width: int, top: int = 0
    ) -> Iterator[tuple]:
        intensities = denormalise(
            tensor.reshape(3, -1 if in_bands else height * width).T
        )
        preview = intensities.clip(0, 1).ravel()
        made = figures_of(preview, height, width, top) if figures_of else [preview]
        yield *made, np.count_nonzero(intensities > 1)

    using = ["tensor", "height", "width"]
    keep = ["file_path", "height", "width"]
    if in_bands:
        using, keep = [*using, "top"], [*keep, *_BAND]
    return flat_map_rows(
        tensors, viewable, f"{added}, n_clipped bigint", using=using, keep=keep
    )


def summarize_previews(tensors: DataFrame) -> DataFrame:
    """Brightness, clipping and the centre pixel of each picture in the :func:`previews`, whole or in bands."""

    def figures(preview: np.ndarray, height: int, width: int, top: int) -> tuple:
        centre = 3 * ((height // 2 - top) * width + width // 2)
        pixel = (
            preview[centre : centre + 3].tolist()
            if 0 <= centre < preview.size
            else [None] * 3
        )
        return float(preview.sum()), preview.size, *pixel

    colours = ("centre_red", "centre_green", "centre_blue")
    added = "brightness double, n_values bigint, " + ", ".join(
        f"{name} double" for name in colours
    )
    summed = build_previews(tensors, figures, added)
    if _has_band_columns(tensors):
        # Dealt out by the path alone, since a retried task may number its pictures differently.
        by_picture = summed.repartition("file_path").groupBy(
            "file_path", "picture_no", "height", "width"
        )
        sums = (
            F.sum(name).alias(name) for name in ("brightness", "n_values", "n_clipped")
        )
        summed = by_picture.agg(*sums, *(F.max(name).alias(name) for name in colours))
    return summed.selectExpr(
        "file_path",
        "height",
        "width",
        "brightness / n_values AS mean_value",
        "n_clipped",
        *colours,
    )


def _has_band_columns(tensors: DataFrame) -> bool:
    return set(_BAND) <= set(tensors.columns)


def _flatten_channels_first(tensor: np.ndarray) -> Iterator[tuple]:
    yield *tensor.shape[:2], tensor.transpose(2, 0, 1).ravel()


def _flatten_channels_last(tensor: np.ndarray) -> Iterator[tuple]:
    yield *tensor.shape[:2], tensor.ravel()


def _iter_values(column: pa.Array) -> Iterable:
    if pa.types.is_list(column.type):
        return (
            cell.values.to_numpy(zero_copy_only=False) if cell.is_valid else None
            for cell in column
        )
    return (cell.as_py() for cell in column)
