"""Test images that are too large to fit in a single DataFrame row. All images are synthetic."""

import tracemalloc

import numpy as np

from sporeprint.imaging.codec import decode
from sporeprint.operators import pictures
from tests.builders import files, make_noise_image, png, table
from tests.comparison import assert_same_rows, picture_rows_below
from tests.jpeg_files import blocks_to_jpeg, blocks_to_pixels

MEANS = np.array([0.485, 0.456, 0.406])
STDS = np.array([0.229, 0.224, 0.225])
# Grayscale blocks decode without rounding error.
BLOCK_LEVELS = make_noise_image(100, 125, 1)
PHOTO = blocks_to_jpeg(BLOCK_LEVELS)
RGB = blocks_to_pixels(BLOCK_LEVELS).astype(np.uint8)


def test_chunks_of_adjacent_files_are_reassembled_separately(spark):
    colour_levels = make_noise_image(50, 70)
    small_image = make_noise_image(3, 2)
    # One file is deliberately truncated.
    contents = {
        "gray": PHOTO,
        "cut": PHOTO[:-9],
        "colour": blocks_to_jpeg(colour_levels),
        "none": None,
        "png": png(small_image),
    }
    expected = {
        "gray": RGB,
        "colour": blocks_to_pixels(colour_levels),
        "png": small_image,
    }
    source_df = table(spark, "image_files", 2 * files(contents)).coalesce(1)
    rows = pictures.map_files(
        source_df, lambda image: [(image and image.rgb.tobytes(),)], "rgb binary"
    ).collect()
    assert [(path, rgb is not None) for path, rgb in rows] == 2 * [
        (path, path in expected) for path in contents
    ]
    for path, rgb in (row for row in rows if row.rgb):
        np.testing.assert_allclose(
            np.frombuffer(rgb, np.uint8),
            expected[path].ravel(),
            atol=int(path == "colour"),
        )


def test_banded_previews_match_full_image_previews(spark):
    # Cover a centre pixel in the first, last and only row of a band. All images share a path, and two are identical.
    source_images = [
        make_noise_image(*shape)
        for shape in ((256, 128), (255, 128), (255, 128), (3, 20_000), (1, 1))
    ]
    source_df = table(
        spark,
        "image_files",
        [{"file_path": "p", "content": png(rgb)} for rgb in source_images],
    )
    tensors_df = pictures.build_device_tensors(source_df, in_bands=True)
    with picture_rows_below(500_000):
        summaries = pictures.summarize_previews(tensors_df).collect()
    expected_summaries, expected_previews = [], []
    for values in (rgb / 255 * STDS / 0.226 for rgb in source_images):
        (height, width, _), preview = values.shape, values.clip(0, 1)
        centre = preview[height // 2, width // 2]
        expected_summaries.append(
            ("p", height, width, preview.mean(), int((values > 1).sum()), *centre)
        )
        expected_previews.append(preview.ravel())
    assert_same_rows(summaries, expected_summaries)
    bands = sorted(
        pictures.build_previews(tensors_df)
        .select("picture_no", "top", "preview")
        .collect()
    )
    np.testing.assert_allclose(
        np.concatenate([band.preview for band in bands]),
        np.concatenate(expected_previews),
        atol=1e-12,
    )
