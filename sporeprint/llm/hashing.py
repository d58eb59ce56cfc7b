"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from sporeprint.functions.randomness import mix_hash64
from sporeprint.llm.batches import lengths_to_offsets, concat_ranges

# 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each window of ``width`` unsigned values by combining half-width hashes."""
    if width == 1:
        return values
    half_width = width // 2
    modulus = 1 << 8 * values.itemsize
    half_hashes = rolling_hash(values, half_width)
    combined = (
        half_hashes[:-half_width]
        * values.dtype.type(pow(_GOLDEN_RATIO_64, half_width, modulus))
        + half_hashes[half_width:]
    )
    return (
        combined[:-1] * values.dtype.type(_GOLDEN_RATIO_64 % modulus)
        + values[width - 1 :]
        if width % 2
        else combined
    )


class WordIndex:
    """An index of the words in a batch of UTF-8 texts, numbered consecutively across the batch.

    buffer, data: the concatenated texts, each followed by a newline, as bytes and as an array.
    text_starts: the buffer offset of each text, followed by the offset where the next text would start.
    starts, ends: the start and end buffer offsets of each word.
    firsts: the index of each text's first word, followed by the total word count.
    counts: the word count of each text.
    owners: the index of the text that contains each word.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.buffer = b"\n".join([b"", *texts, b"\n" * 7])
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.text_starts = 1 + lengths_to_offsets(len(text) + 1 for text in texts)
        is_whitespace = (self.data == ord(" ")) | (
            (self.data >= ord("\t")) & (self.data <= ord("\r"))
        )
        boundaries = np.flatnonzero(is_whitespace[:-1] != is_whitespace[1:]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=1)

        def hash_blocks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = (ends - offsets).astype(np.uint64)
            return mix_hash64(
                (uint64_view[offsets] << (64 - 8 * np.minimum(remaining_bytes, 8)))
                + remaining_bytes * np.uint64(_GOLDEN_RATIO_64)
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_blocks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices]
                + 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks),
                self.ends[word_indices],
            ),
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))
