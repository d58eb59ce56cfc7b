"""Helpers for passing texts between Spark and NumPy in size-bounded batches, and compressing them for shuffles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sporeprint.llm.columns import null_to_empty

# Arrays derived from a batch take about 20 times its size, and should roughly fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 19


def iter_text_batches(
    texts: Iterable[bytes], batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) for consecutive batches of about ``batch_bytes`` bytes. Texts are never split."""
    batch, size, start = [], 0, 0
    for text in texts:
        batch.append(text)
        size += len(text) + 1
        if size >= batch_bytes:
            yield slice(start, start + len(batch)), batch
            batch, size, start = [], 0, start + len(batch)
    if batch:
        yield slice(start, start + len(batch)), batch
    release_freed_memory()


def release_freed_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise hold their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() for text in texts.cast(pa.large_binary()))


def map_texts(
    text: str | Column,
    result_type: str,
    func: Callable[[list[bytes]], pa.Array],
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to batches of UTF-8 texts in an Arrow UDF, producing one value per text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch)
                for _, batch in iter_text_batches(iter_bytes(texts), batch_bytes)
            ]
        )

    return arrow_udf(apply_in_batches, result_type)(null_to_empty(text))


def compress_text(text: str | Column) -> Column:
    """Compress text with Zstandard, which shuffles about a third less data for prose than Spark's default codec."""

    def compress(texts: list[bytes]) -> pa.Array:
        return pa.array(
            map(zstandard.ZstdCompressor(level=1).compress, texts), pa.binary()
        )

    return map_texts(text, "binary", compress)


def decompress_texts(compressed: pa.Array) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, iter_bytes(compressed))


def iter_decompressed_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield size-bounded record batches, each with the decompressed texts of its ``body`` column."""
    for batch in batches:
        for row_slice, texts in iter_text_batches(
            decompress_texts(batch["body"]), batch_bytes
        ):
            yield batch[row_slice], texts


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated items with these lengths, followed by the total length."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
