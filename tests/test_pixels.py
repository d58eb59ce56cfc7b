import hashlib
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from sporeprint.operators import pictures
from sporeprint.operators.folders import get_labelled_files
from tests.builders import (
    resize_bilinear,
    files,
    make_noise_image,
    png,
    table,
    make_tables,
)
from tests.comparison import assert_same_rows

MEANS = np.array([0.485, 0.456, 0.406])
STDS = np.array([0.229, 0.224, 0.225])
SHAPES = [
    (1, 1, 3),
    (5, 7, 1),
    (12, 9, 4),
    (12, 12, 3),
    (300, 260, 3),
    (2, 3, 3),
    (3, 2, 3),
    (4, 4, 3),
]
SOURCE_IMAGES = {
    f"d/{split}/é +/{i}.jpg": make_noise_image(*shape, seed=i)
    for split in ("train", "val", "test")
    for i, shape in enumerate(SHAPES)
}
RGB = {
    path: source[:, :, [0, 0, 0] if source.shape[2] == 1 else [0, 1, 2]]
    for path, source in SOURCE_IMAGES.items()
}
# Synthetic files that cannot be decoded as images.
UNREADABLE_FILES = {
    "d/train/é +/null.jpg": None,
    "d/train/é +/empty.jpg": b"",
    "d/val/é +/cut.jpg": png(make_noise_image(4, 4))[:-1],
}


@pytest.fixture(scope="module")
def data(spark):
    contents = {
        path: png(pixels, range(5)) for path, pixels in SOURCE_IMAGES.items()
    } | UNREADABLE_FILES
    return make_tables(
        spark,
        image_files=files(
            contents | {"d/train/é +/.hidden.jpg": png(make_noise_image(2, 2))}
        ),
    )


def md5(array):
    return hashlib.md5(array.tobytes()).hexdigest()


def apply_augmentation(tensor, row):
    tensor = np.fliplr(tensor) if row.flip_h else tensor
    tensor = np.flipud(tensor) if row.flip_v else tensor
    return np.rot90(tensor, row.asDict().get("turns", 0))


def expected_normalised(row):
    rgb = RGB[row.file_path]
    if "/test/" in row.file_path:
        return rgb.astype(float)
    return apply_augmentation(
        (np.divide(*resize_bilinear(rgb, 224)) / 255 - MEANS) / STDS, row
    )


def expected_signed(row):
    return apply_augmentation(
        np.divide(*resize_bilinear(RGB[row.file_path], 224)) / 127.5 - 1, row
    )


def test_normalised_tensors_are_chw_and_signed_tensors_are_hwc(spark, data):
    source_df = get_labelled_files(data["image_files"])
    for row in pictures.build_normalised_tensors(source_df).collect():
        np.testing.assert_allclose(
            row.tensor, expected_normalised(row).transpose(2, 0, 1).ravel(), atol=1e-12
        )
    for row in pictures.build_signed_tensors(source_df).collect():
        np.testing.assert_allclose(row.tensor, expected_signed(row).ravel(), atol=1e-12)


def test_augmentation_is_uniform_deterministic_and_varies_by_epoch(spark):
    files_df = get_labelled_files(
        table(spark, "image_files", files(f"d/train/a/{i}.jpg" for i in range(8000)))
    )

    def collect_augmentations(df, epoch):
        return {
            r.file_path: (r.flip_h, r.flip_v, r.turns)
            for r in pictures.with_augmentation(df, 42, epoch).collect()
        }

    first_epoch = collect_augmentations(files_df, 1)
    counts = Counter(first_epoch.values())
    assert len(counts) == 16 and all(400 < count < 600 for count in counts.values())
    assert collect_augmentations(files_df.repartition(3), 1) == first_epoch
    assert (
        sum(
            augmentation == first_epoch[path]
            for path, augmentation in collect_augmentations(files_df, 2).items()
        )
        < 600
    )


def test_previews_are_denormalised_and_clipped(spark, data):
    tensors_df = pictures.build_device_tensors(get_labelled_files(data["image_files"]))
    unclipped = {
        path: (rgb / (0.226 * 255) - MEANS / STDS) * STDS + MEANS
        for path, rgb in RGB.items()
    }
    for row in pictures.build_previews(tensors_df).collect():
        np.testing.assert_allclose(
            row.preview, unclipped[row.file_path].clip(0, 1).ravel(), atol=1e-12
        )
    expected = []
    for path, values in unclipped.items():
        (height, width, _), preview = values.shape, values.clip(0, 1)
        expected.append(
            (
                path,
                height,
                width,
                preview.mean(),
                int((values > 1).sum()),
                *preview[height // 2, width // 2],
            )
        )
    assert any(row[4] for row in expected)
    assert_same_rows(pictures.summarize_previews(tensors_df).collect(), expected)
