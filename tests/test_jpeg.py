"""Test JPEG decoding and encoding against an independent encoder and decoder. All images are synthetic."""

import re
from dataclasses import replace

import numpy as np
import pytest

from sporeprint.imaging.codec import decode
from sporeprint.operators.pictures import map_images, encode_images, with_image_size
from sporeprint.sources.catalog import read_table
from tests.builders import files, make_noise_image, png, table
from tests.comparison import get_physical_plan
from tests.jpeg_files import blocks_to_jpeg, blocks_to_pixels, decode_baseline_jpeg


def test_decodes_grayscale_colour_and_progressive_jpegs(spark):
    block_levels = {
        f"{n} {progressive}": make_noise_image(3, 5, n)
        for n in (1, 3)
        for progressive in (False, True)
    }
    contents = {
        name: blocks_to_jpeg(values, name.endswith("True"))
        for name, values in block_levels.items()
    }

    def extract_image_fields(image):
        yield image.width, image.height, image.source_channels, image.rgb.tobytes()

    added_schema = "width int, height int, channels int, rgb binary"
    rows = map_images(
        table(spark, "image_files", files(contents)), extract_image_fields, added_schema
    ).collect()
    assert sorted(row[:4] for row in rows) == [
        (name, 40, 24, int(name[0])) for name in block_levels
    ]
    for row in rows:
        np.testing.assert_allclose(
            list(row.rgb), blocks_to_pixels(block_levels[row.file_path]).ravel(), atol=1
        )


@pytest.mark.parametrize("progressive", [False, True])
def test_rejects_truncated_jpeg_and_flags_oversized_jpeg(spark, progressive):
    valid_jpeg = blocks_to_jpeg(make_noise_image(2, 3), progressive)
    # Corrupt variants of the same file: truncated at every length, and with a header declaring 900 million pixels.
    contents = {str(length): valid_jpeg[:length] for length in range(len(valid_jpeg))}
    contents |= {
        "huge": valid_jpeg.replace(b"\x08\0\x10\0\x18", b"\x08\x75\x30\x75\x30"),
        "whole": valid_jpeg,
    }
    rows = with_image_size(
        table(spark, "image_files", files(contents)), "content", ["file_path"]
    ).collect()
    assert len(rows) == len(contents)
    assert sorted(row for row in rows if any(row[1:])) == [
        ("huge", None, None, True),
        ("whole", 24, 16, False),
    ]


def test_encoding_avoids_shuffle_and_is_deterministic(spark):
    contents = {
        "plain": png(make_noise_image(5, 4)),
        "filtered": png(make_noise_image(5, 4), [4]),
    }
    encoded_df = encode_images(table(spark, "image_files", files(contents)))
    first_jpeg, second_jpeg = (row.content for row in encoded_df.collect())
    _, quant_tables = decode_baseline_jpeg(first_jpeg)
    assert first_jpeg == second_jpeg and not re.search(
        "Exchange|BatchEvalPython", get_physical_plan(encoded_df)
    )
    # The first entries of the JPEG standard's two example quantisation tables, halved for quality 75.
    assert (quant_tables[0][:6], quant_tables[1][:6]) == (
        [8, 6, 6, 7, 6, 5],
        [9, 9, 9, 12, 11, 12],
    )
