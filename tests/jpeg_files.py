"""A minimal reference JPEG encoder and decoder, written from the standard and independent of the codec under test."""

import re
import struct
from itertools import product

import numpy as np

ZIGZAG_ORDER = sorted(
    product(range(8), repeat=2), key=lambda cell: (sum(cell), cell[1 - sum(cell) % 2])
)
DCT_BASIS = np.cos(np.outer(np.arange(8), 2 * np.arange(8) + 1) * np.pi / 16) * np.sqrt(
    [[1 / 8], *[[1 / 4]] * 7]
)
# JFIF conversion matrix from YCbCr to RGB.
YCBCR_TO_RGB = np.array([[1, 1, 1], [0, -0.344136, 1.772], [1.402, -0.714136, 0]])


def build_segment(marker, data):
    return struct.pack(">BBH", 0xFF, marker, len(data) + 2) + bytes(data)


def blocks_to_jpeg(levels, progressive=False):
    """Encode a JPEG of uniform 8 x 8 blocks. ``levels`` has shape rows x columns x components (grayscale or YCbCr)."""
    rows, columns, n_components = levels.shape

    def build_scan(component, spectral_start, spectral_end, bits):
        padded = bits + "1" * (-len(bits) % 8)
        data = int(padded, 2).to_bytes(len(padded) // 8).replace(b"\xff", b"\xff\0")
        return (
            build_segment(0xDA, [1, component + 1, 0, spectral_start, spectral_end, 0])
            + data
        )

    def encode_dc_diff(diff):
        size = abs(diff).bit_length()
        return (
            f"{size:04b}"
            + bin((diff if diff > 0 else diff + (1 << size) - 1) + (1 << size))[3:]
        )

    component_specs = [
        value for component in range(n_components) for value in (component + 1, 0x11, 0)
    ]
    jpeg = (
        b"\xff\xd8"
        + build_segment(0xE0, b"JFIF\0\1\1\0\0\1\0\1\0\0")
        + build_segment(0xDB, [0, *[8] * 64])
    )
    jpeg += build_segment(
        0xC2 if progressive else 0xC0,
        [
            *struct.pack(">BHHB", 8, 8 * rows, 8 * columns, n_components),
            *component_specs,
        ],
    )
    jpeg += build_segment(
        0xC4, [0x00, 0, 0, 0, 12, *[0] * 12, *range(12)]
    ) + build_segment(0xC4, [0x10, 1, *[0] * 15, 0])
    for component in range(n_components):
        dc_codes = list(
            map(
                encode_dc_diff,
                np.diff(
                    levels[:, :, component].ravel().astype(int), prepend=128
                ).tolist(),
            )
        )
        if progressive:
            jpeg += build_scan(component, 0, 0, "".join(dc_codes)) + build_scan(
                component, 1, 63, "0" * len(dc_codes)
            )
        else:
            jpeg += build_scan(component, 0, 63, "0".join(dc_codes) + "0")
    return jpeg + b"\xff\xd9"


def blocks_to_pixels(levels):
    rgb = (
        levels.repeat(3, axis=2)
        if levels.shape[2] == 1
        else (levels - np.array([0, 128, 128])) @ YCBCR_TO_RGB
    )
    return rgb.clip(0, 255).astype(float).repeat(8, axis=0).repeat(8, axis=1)


def decode_baseline_jpeg(jpeg):
    """Return the RGB pixels and quantisation tables of a baseline 4:2:0 JPEG with dimensions divisible by 16."""
    quant_tables, huffman_codes, offset, marker = {}, {}, 2, None
    while marker != 0xDA:
        marker, length = struct.unpack_from(">xBH", jpeg, offset)
        data, offset = jpeg[offset + 4 : offset + 2 + length], offset + 2 + length
        if marker == 0xDB:
            quant_tables[data[0]] = list(data[1:])
        elif marker == 0xC0:
            height, width, n_components = struct.unpack_from(">xHHB", data)
            assert n_components == 3 and list(data[7::3]) == [0x22, 0x11, 0x11]
        elif marker == 0xC4:
            symbols, code = iter(data[17:]), 0
            for size, count in enumerate(data[1:17], 1):
                huffman_codes.update(
                    {
                        (data[0], f"{code + i:0{size}b}"): next(symbols)
                        for i in range(count)
                    }
                )
                code = 2 * (code + count)
    assert jpeg.endswith(b"\xff\xd9") and not re.search(b"\xff[^\0]", jpeg[offset:-2])
    bits = iter(
        "".join(f"{byte:08b}" for byte in jpeg[offset:-2].replace(b"\xff\0", b"\xff"))
    )

    def read_run_and_value(table_id):
        code = ""
        while (table_id, code) not in huffman_codes:
            code += next(bits)
        zero_run, size = divmod(huffman_codes[table_id, code], 16)
        value = int("0" + "".join(next(bits) for _ in range(size)), 2)
        return zero_run, value if 2 * value >= 1 << size else value + 1 - (1 << size)

    def decode_block(component):
        table_id, ac_values = min(component, 1), []
        dc_predictors[component] += read_run_and_value(table_id)[1]
        while len(ac_values) < 63 and (
            run_and_value := read_run_and_value(0x10 + table_id)
        ) != (0, 0):
            ac_values += [0] * run_and_value[0] + [run_and_value[1]]
        coefficients = np.zeros((8, 8))
        for cell, value, quant_step in zip(
            ZIGZAG_ORDER, [dc_predictors[component], *ac_values], quant_tables[table_id]
        ):
            coefficients[cell] = value * quant_step
        return DCT_BASIS.T @ coefficients @ DCT_BASIS

    planes = np.zeros((height, width, 3))
    dc_predictors = [0, 0, 0]
    for top, left in product(range(0, height, 16), range(0, width, 16)):
        luma = (
            np.block(
                [[decode_block(0), decode_block(0)], [decode_block(0), decode_block(0)]]
            )
            + 128
        )
        chroma = (
            np.kron(decode_block(component), np.ones((2, 2))) for component in (1, 2)
        )
        planes[top : top + 16, left : left + 16] = np.dstack([luma, *chroma])
    return (planes @ YCBCR_TO_RGB).clip(0, 255), quant_tables
