"""Bytes to pixels and back, inside tasks.

Plain PNG (8 bits, gray, RGB or RGBA, not interlaced) needs nothing but zlib; other kinds of PNG are read only where
Pillow is installed. A JPEG arrives as the bitmap that the JVM made of it (see ``jpeg``). Bytes that cannot be read give
None, never an error. So does an oversized picture, since a few kilobytes can stand for more pixels than a task holds.
"""

from __future__ import annotations

import io
import struct
import zlib
from typing import NamedTuple

import numpy as np

MAX_PIXELS = 1 << 26
MAX_SIDE = 1 << 15
PNG_START = b"\x89PNG\r\n\x1a\n"
BITMAP_START = b"bitmap\n"
# Width, height and channels.
BITMAP_HEADER, BITMAP_HEADER_BYTES = ">III", 12

_HEADER = ">IIBBBBB"
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 6: 4}
_SUB, _UP, _AVERAGE, _PAETH = range(1, 5)
# Deflate grows data at most about a thousandfold, so this many bytes come to no more than four megabytes.
_INFLATED_AT_ONCE = 4096


class DecodedImage(NamedTuple):
    """``rgb`` is height x width x 3 bytes: gray is repeated three times and alpha is dropped without blending."""

    rgb: np.ndarray
    source_channels: int

    @property
    def height(self) -> int:
        return self.rgb.shape[0]

    @property
    def width(self) -> int:
        return self.rgb.shape[1]


def decode(content: bytes | None) -> DecodedImage | None:
    size = _read_header_size(content)
    if size is None or is_oversized(content):
        return None
    if content.startswith(BITMAP_START):
        values = np.frombuffer(
            content, np.uint8, offset=len(BITMAP_START) + BITMAP_HEADER_BYTES
        )
        return _to_rgb(values.reshape(*size[::-1], -1))
    if (png := _PlainPng.parse(content)) is None:
        return _decode_with_pillow(content)
    lines = np.empty((png.height, png.stride), np.uint8)
    if not png.inflate(lines.reshape(-1)):
        return None
    return _to_rgb(
        _unfilter(
            lines[:, 1:].reshape(png.height, png.width, -1), lines[:, 0].tobytes()
        )
    )


def get_image_size(content: bytes | None) -> tuple[int, int] | None:
    """Width and height of bytes that would decode, found in a few megabytes. Undoing row filters cannot fail."""
    size = _read_header_size(content)
    if size is None or is_oversized(content):
        return None
    if content.startswith(BITMAP_START):
        return size
    png = _PlainPng.parse(content)
    return size if (png.inflate() if png else _decode_with_pillow(content)) else None


def is_oversized(content: bytes | None) -> bool:
    width, height = _read_header_size(content) or (0, 0)
    return width * height > MAX_PIXELS or max(width, height) > MAX_SIDE


def to_bitmap(rgb: np.ndarray) -> bytes:
    """Pixels as the JVM's encoder takes them."""
    height, width, channels = rgb.shape
    return struct.pack(BITMAP_HEADER, width, height, channels) + rgb.tobytes()


class _PlainPng(NamedTuple):
    width: int
    height: int
    stride: int
    compressed: bytes

    @classmethod
    def parse(cls, content: bytes) -> _PlainPng | None:
        chunks = _parse_png_chunks(content)
        if (
            not chunks
            or chunks[0][0] != b"IHDR"
            or len(chunks[0][1]) != struct.calcsize(_HEADER)
        ):
            return None
        width, height, depth, colour_type, *methods = struct.unpack(
            _HEADER, chunks[0][1]
        )
        channels = _CHANNELS_BY_COLOUR_TYPE.get(colour_type)
        if not (width and height and channels) or depth != 8 or any(methods):
            return None
        return cls(
            width,
            height,
            1 + width * channels,
            b"".join(data for kind, data in chunks if kind == b"IDAT"),
        )

    def inflate(self, into: np.ndarray | None = None) -> bool:
        """Whether the data are exactly the picture's rows, each with a known filter. They are kept only ``into``."""
        inflater = zlib.decompressobj()
        done = 0
        total = self.height * self.stride
        for start in range(0, len(self.compressed), _INFLATED_AT_ONCE):
            try:
                piece = inflater.decompress(
                    self.compressed[start : start + _INFLATED_AT_ONCE]
                )
            except zlib.error:
                return False
            if (
                done + len(piece) > total
                or max(piece[-done % self.stride :: self.stride], default=0) > _PAETH
            ):
                return False
            if into is not None:
                into[done : done + len(piece)] = np.frombuffer(piece, np.uint8)
            done += len(piece)
            if inflater.eof:
                break
        return inflater.eof and done == total


def _read_header_size(content: bytes | None) -> tuple[int, int] | None:
    """Both forms state width and height near their start."""
    for start, offset in (
        (PNG_START, len(PNG_START) + 8),
        (BITMAP_START, len(BITMAP_START)),
    ):
        if content and content.startswith(start) and len(content) >= offset + 8:
            return struct.unpack_from(">II", content, offset)
    return None


def _to_rgb(pixels: np.ndarray) -> DecodedImage:
    channels = pixels.shape[2]
    return DecodedImage(
        pixels[:, :, :1].repeat(3, axis=2) if channels < 3 else pixels[:, :, :3],
        channels,
    )


def encode_png(rgb: np.ndarray) -> bytes:
    """Lossless and fast: every row is stored as its difference from the row above, at the lightest zlib level."""
    height, width, _ = rgb.shape
    rows = rgb.reshape(height, -1)
    lines = np.empty((height, 1 + width * 3), np.uint8)
    lines[:, 0] = _UP
    lines[0, 1:] = rows[0]
    np.subtract(rows[1:], rows[:-1], out=lines[1:, 1:])
    chunks = (
        b"IHDR" + struct.pack(_HEADER, width, height, 8, 2, 0, 0, 0),
        b"IDAT" + zlib.compress(lines, 1),
        b"IEND",
    )
    return PNG_START + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def _parse_png_chunks(content: bytes) -> list[tuple[bytes, bytes]] | None:
    """Kind and data of each chunk; None unless every checksum is right and the closing chunk is there."""
    chunks, start = [], len(PNG_START)
    while not chunks or chunks[-1][0] != b"IEND":
        end = start + 8 + int.from_bytes(content[start : start + 4], "big")
        chunk = content[start + 4 : end]
        if content[end : end + 4] != struct.pack(">I", zlib.crc32(chunk)):
            return None
        chunks.append((chunk[:4], chunk[4:]))
        start = end + 4
    return chunks


def _unfilter(residuals: np.ndarray, filters: bytes) -> np.ndarray:
    if not any(filters):
        return residuals
    pixels = residuals.copy()
    if max(filters) >= _AVERAGE:
        _unfilter_by_diagonals(pixels, np.frombuffer(filters, np.uint8))
        return pixels
    for y, kind in enumerate(filters):
        if kind == _SUB:
            np.cumsum(pixels[y], axis=0, dtype=np.uint8, out=pixels[y])
        elif kind == _UP and y:
            pixels[y] += pixels[y - 1]
    return pixels


def _unfilter_by_diagonals(pixels: np.ndarray, filters: np.ndarray) -> None:
    """A pixel depends on those to its left and above, so all pixels of an anti-diagonal can be undone at once."""
    height, width, channels = pixels.shape
    whole_pixels = pixels.reshape(-1).view(f"V{channels}")
    kinds = filters.repeat(channels)
    # All filters but Paeth predict (left * a + up * b) / 2, with these a and b for none, sub, up and average.
    of_left, of_up = np.array([[0, 2, 0, 1, 0], [0, 0, 2, 1, 0]], np.int16)[:, kinds]
    is_paeth = (kinds == _PAETH).astype(np.int16)
    # The last two diagonals, by row, after one row of zeros that stands for what lies above the picture.
    last, older = np.zeros((2, (height + 1) * channels), np.int16)
    for diagonal in range(height + width - 1):
        top, bottom = max(diagonal - width + 1, 0), min(diagonal, height - 1)
        rows, below = (
            slice((top + shift) * channels, (bottom + 1 + shift) * channels)
            for shift in (0, 1)
        )
        left = last[below]
        up = last[rows]
        corner = older[rows]
        across, down = left - corner, up - corner
        to_left = np.abs(down)
        to_up = np.abs(across)
        to_corner = np.abs(across + down)
        from_corner = down * (to_up <= to_corner)
        from_corner += (across - from_corner) * (
            to_left <= np.minimum(to_up, to_corner)
        )
        predicted = (corner + from_corner) * is_paeth[rows] + (
            (left * of_left[rows] + up * of_up[rows]) >> 1
        )
        places = slice(
            diagonal + top * (width - 1),
            diagonal + bottom * (width - 1) + 1,
            max(width - 1, 1),
        )
        values = whole_pixels[places].copy().view(np.uint8) + predicted.astype(np.uint8)
        whole_pixels[places], older[below] = values.view(whole_pixels.dtype), values
        last, older = older, last


def _decode_with_pillow(content: bytes) -> DecodedImage | None:
    try:
        from PIL import Image
    except ImportError:
        return None
    try:
        with Image.open(io.BytesIO(content)) as image:
            return DecodedImage(np.asarray(image.convert("RGB")), len(image.getbands()))
    except (OSError, SyntaxError, ValueError, Image.DecompressionBombError):
        return None
