"""Builders for small test tables and images. All names, URLs and contents are synthetic."""

import struct
import zlib
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq

from sporeprint.sources.locations import resolve_location
from sporeprint.sources.schemas import CORE_COLUMNS
from sporeprint.sources.tables import Table, resolve_current_version
from sporeprint.workspace import create_local_df

DEFAULT_TIMESTAMP = datetime(2025, 2, 1, 12)

# Table name -> (schema, default values for the columns that a test omits).
_TABLE_SPECS = {
    "occurrences": (
        "line_no bigint, gbif_id bigint, "
        + ", ".join(f"{name} string" for name in CORE_COLUMNS[1:]),
        dict.fromkeys(CORE_COLUMNS[1:], "7")
        | {"obs_year": "2020", "phylum": "Ascomycota", "species": "Alpha"},
    ),
    "multimedia": ("line_no bigint, gbif_id bigint, identifier string", {}),
    "photo_responses": (
        "response_id bigint, url string, fetched_at timestamp_ntz, status int, body binary",
        {"fetched_at": DEFAULT_TIMESTAMP, "status": 200},
    ),
    "taxon_pages": ("url string, status int, html string", {"status": 200}),
    "species_summaries": ("title string, summary string", {}),
    "image_files": (
        "file_path string, modified_at timestamp_ntz, content binary",
        {"modified_at": DEFAULT_TIMESTAMP},
    ),
    "meta_files": ("dataset string, content string", {"dataset": "photos_main"}),
    "image_features": (
        "sample_id bigint, split string, species string, features array<float>",
        {"split": "val"},
    ),
    "head_weights": (
        "checkpoint_name string, head string, class_idx int, class_name string, weights array<float>, bias float",
        {"checkpoint_name": "ckpt_main", "head": "species", "bias": 0.0},
    ),
    "training_runs": (
        "run_id bigint, parent_run_id bigint, model_name string, stage string, epochs int, batch_size int, lr double,"
        " patience int, cooldown int, min_delta double, factor double, started_at timestamp_ntz,"
        " ended_at timestamp_ntz, label_map string",
        {
            "model_name": "net",
            "stage": "pretrain",
            "epochs": 9,
            "batch_size": 8,
            "lr": 0.001,
            "patience": 1,
        }
        | {
            "cooldown": 0,
            "min_delta": 0.01,
            "factor": 0.25,
            "started_at": DEFAULT_TIMESTAMP,
        },
    ),
    "epoch_metrics": (
        "run_id bigint, epoch int, phase string, loss double, species_loss double, genus_loss double,"
        " accuracy double, lr double",
        {"run_id": 1, "phase": "val"},
    ),
    "sample_logits": (
        "run_id bigint, epoch int, phase string, batch_no int, sample_id bigint, species_logits array<float>,"
        " species_label int, genus_logits array<float>, genus_label int",
        {"run_id": 1, "epoch": 1, "phase": "val", "batch_no": 0, "species_label": 0},
    ),
}
TABLE_NAMES = tuple(_TABLE_SPECS)


def table(spark, name, rows):
    """Build a DataFrame from dicts. ``line_no``, ``response_id`` and ``sample_id`` default to the 1-based row number."""
    schema, defaults = _TABLE_SPECS[name]
    column_names = [column.split()[0] for column in schema.split(", ")]
    filled_rows = (
        dict.fromkeys(("line_no", "response_id", "sample_id"), row_number)
        | defaults
        | row
        for row_number, row in enumerate(rows, 1)
    )
    return create_local_df(
        spark,
        [tuple(row.get(column) for column in column_names) for row in filled_rows],
        schema,
    )


def make_tables(spark, **rows_by_table):
    return {name: table(spark, name, rows) for name, rows in rows_by_table.items()}


def save_tables(tables, directory):
    """Write tables as Parquet files that both the jobs and the reference SQL can read."""
    directory.mkdir(exist_ok=True)
    for name, df in tables.items():
        pq.write_table(df.toArrow(), directory / f"{name}.parquet")
    return str(directory)


def files(contents):
    """Build ``image_files`` rows from paths, or from a mapping of path to content."""
    contents = contents if isinstance(contents, dict) else dict.fromkeys(contents)
    return [
        {"file_path": path, "content": content} for path, content in contents.items()
    ]


def make_vector(*values):
    """Return the given values as a feature or weight vector, zero-padded to length 32."""
    return [*values, *[0.0] * (32 - len(values))]


def read_rows(directory, name):
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def read_output_rows(spark, path):
    """Collect the rows of a job's output table."""
    return Table(spark, path).read().collect()


def published(spark, path):
    """Return the local directory that holds the current version of a job's output."""
    return path / resolve_current_version(resolve_location(spark, path)).name


def make_noise_image(height, width, channels=3, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def build_png(width, height, colour_type, compressed, bit_depth=8):
    """Build a PNG from compressed image data, split across two IDAT chunks and preceded by a tEXt chunk."""
    header = chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, 0)
    )
    data = chunk(b"IDAT", compressed[:5]) + chunk(b"IDAT", compressed[5:])
    return (
        b"\x89PNG\r\n\x1a\n"
        + header
        + chunk(b"tEXt", b"Title\0test")
        + data
        + chunk(b"IEND", b"")
    )


def png(pixels, filters=(0,)):
    """Encode pixels according to the PNG specification, cycling through the given scanline filters."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    paeth_index = np.abs(
        left + up - upper_left - np.stack([left, up, upper_left])
    ).argmin(axis=0)
    predictions = [
        0 * left,
        left,
        up,
        (left + up) // 2,
        np.choose(paeth_index, [left, up, upper_left]),
    ]
    filter_types = [filters[y % len(filters)] for y in range(height)]
    scanlines = (
        bytes([filter_type, *((pixels[y] - predictions[filter_type][y]) % 256).ravel()])
        for y, filter_type in enumerate(filter_types)
    )
    return build_png(
        width, height, {1: 0, 3: 2, 4: 6}[channels], zlib.compress(b"".join(scanlines))
    )


def resize_bilinear(pixels, size):
    """Resize with bilinear interpolation in integer arithmetic; return the numerators and their common denominator."""
    scale, taps = 2 * size, []
    for length in pixels.shape[:2]:
        low, weight = np.divmod(
            np.clip((2 * np.arange(size) + 1) * length - size, 0, (length - 1) * scale),
            scale,
        )
        taps.append([(low, scale - weight), (np.minimum(low + 1, length - 1), weight)])
    numerators = sum(
        pixels[np.ix_(rows, columns)].astype(np.int64)
        * np.outer(row_weights, column_weights)[:, :, None]
        for rows, row_weights in taps[0]
        for columns, column_weights in taps[1]
    )
    return numerators, scale * scale


def resize_to_uint8(pixels, size):
    numerators, denominator = resize_bilinear(pixels, size)
    return ((2 * numerators + denominator) // (2 * denominator)).astype(np.uint8)
