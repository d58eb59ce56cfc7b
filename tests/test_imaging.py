import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sporeprint.imaging import codec
from sporeprint.imaging.codec import decode, encode_png, is_oversized, get_image_size
from sporeprint.imaging.scaling import denormalise, normalise
from tests.builders import make_noise_image, png, build_png

side_lengths = st.integers(1, 20)
seeds = st.integers(0, 1000)


@settings(deadline=None)
@given(
    side_lengths,
    side_lengths,
    st.sampled_from([1, 3, 4]),
    st.lists(st.integers(0, 4), min_size=1),
    seeds,
)
def test_decodes_every_filter_and_colour_type(height, width, channels, filters, seed):
    pixels = make_noise_image(height, width, channels, seed) // (1 + seed % 100)
    image = decode(png(pixels, filters))
    assert image.source_channels == channels
    np.testing.assert_array_equal(
        image.rgb, pixels[:, :, [0, 0, 0] if channels == 1 else [0, 1, 2]]
    )


@settings(deadline=None)
@given(side_lengths, side_lengths, seeds)
def test_encoding_is_lossless(height, width, seed):
    pixels = make_noise_image(height, width, 4, seed)[:, :, :3]
    np.testing.assert_array_equal(decode(encode_png(pixels)).rgb, pixels)


def test_get_image_size_skips_unfiltering(monkeypatch):
    monkeypatch.delattr(codec, "_unfilter")
    valid_png = png(make_noise_image(3, 4), [4])
    assert (get_image_size(valid_png), get_image_size(valid_png[:-1])) == ((4, 3), None)


def test_rejects_truncated_or_corrupted_png():
    # Truncate a synthetic image at every length, then flip a bit in each byte in turn.
    valid_png = png(make_noise_image(3, 4), [4])
    assert all(decode(valid_png[:length]) is None for length in range(len(valid_png)))
    assert all(
        decode(valid_png[:i] + bytes([valid_png[i] ^ 1]) + valid_png[i + 1 :]) is None
        for i in range(len(valid_png))
    )


@pytest.mark.parametrize(
    "content",
    [
        None,
        b"<html>made-up error page</html>",
        b"\xff\xd8\xff made-up bytes that only start like a JPEG",
        build_png(1, 1, 0, zlib.compress(b"\0")),
        build_png(1, 1, 0, zlib.compress(b"\0\0\0")),
        build_png(1, 1, 0, zlib.compress(b"\5\0")),
        build_png(1, 1, 0, zlib.compress(b"\0\0")[:-1]),
        build_png(1, 1, 0, b"not compressed"),
        build_png(0, 1, 0, zlib.compress(b"\0")),
        build_png(1, 0, 0, zlib.compress(b"")),
        build_png(2**32 - 1, 2**32 - 1, 6, zlib.compress(b"\0\0")),
    ],
)
def test_decode_returns_none_for_invalid_content(content):
    assert decode(content) is None


def test_large_image_is_validated_in_chunks_and_oversized_image_is_not_decompressed():
    # Synthetic all-black images, which compress at about 1000:1.
    large_png, oversized_png = (
        build_png(side, side, 0, zlib.compress(bytes(side * (side + 1))))
        for side in (8000, 8200)
    )
    tracemalloc.start()
    try:
        assert (get_image_size(large_png), is_oversized(large_png)) == (
            (8000, 8000),
            False,
        )
        assert (
            get_image_size(oversized_png),
            decode(oversized_png),
            is_oversized(oversized_png),
        ) == (None, None, True)
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
    assert is_oversized(build_png(1, 40_000, 0, zlib.compress(bytes(80_000))))


def test_decodes_image_spanning_multiple_chunks():
    pixels = make_noise_image(90, 70)
    np.testing.assert_array_equal(decode(png(pixels, range(5))).rgb, pixels)


def test_denormalise_inverts_normalise():
    pixels = make_noise_image(4, 5)
    np.testing.assert_allclose(denormalise(normalise(pixels)) * 255, pixels, atol=1e-12)
