"""Detect and collapse periodic runs (consecutively repeated word sequences), such as a looping generator's output.

A run with a period in [L, 2L), where L is a power of two, contains a full dyadic block of L words that recurs one
period later. For each block, the suffix array is therefore queried for occurrences between L and 2L words ahead.
These occurrences overlap, so they form a single arithmetic progression that two range-successor queries determine
(Kociumaka, Radoszewski, Rytter and Walen, 2015). Each progression yields at most four candidate periods, which are
extended in both directions. Words are compared exactly, and there is no upper limit on the period.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from sporeprint.llm.batches import list_array, map_texts
from sporeprint.llm.hashing import WordIndex
from sporeprint.llm.suffix_index import SuffixIndex
from sporeprint.operators.joins import unique_column_name

_RESULT_SCHEMA = "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def collapse_periodic_runs(
    docs: DataFrame,
    *,
    min_repeats: int = 4,
    min_words: int = 6,
    text_column: str = "text",
) -> DataFrame:
    """Collapse each run to its first period, and add ``n_words``, ``n_dropped`` and ``runs`` for the original text.

    A run is a maximal periodic span of at least ``min_words`` words that repeats its smallest period at least
    ``min_repeats`` times. Each run has a ``start`` (zero-based word offset), a ``length`` and a ``period``; runs are
    sorted by start, then period. Runs may overlap or nest, and a word is dropped if it falls after the first period
    of any run that contains it. Retained words keep their leading whitespace.

    All rows are preserved, including duplicates, and no shuffle is needed. Null texts and texts without runs are
    unchanged, and empty input returns an empty DataFrame. Existing columns with the same name as an added column are
    overwritten. Each text is indexed in full, using about 200 bytes per word, or up to 400 if it is fully repetitive.
    """
    if min_repeats < 3:
        raise ValueError(
            "Only runs of three periods or more are certain to hold a dyadic block and its repeat."
        )
    temp_col = unique_column_name(docs, "found")
    collapse = partial(
        _detect_and_collapse_runs, min_repeats=min_repeats, min_words=min_words
    )
    new_cols = {
        field: col(temp_col)[field] for field in ("n_words", "n_dropped", "runs")
    }
    new_cols[text_column] = coalesce(col(temp_col)["collapsed"], text_column)
    return (
        docs.withColumn(temp_col, map_texts(text_column, _RESULT_SCHEMA, collapse))
        .withColumns(new_cols)
        .drop(temp_col)
    )


def _detect_and_collapse_runs(
    texts: list[bytes], min_repeats: int, min_words: int
) -> pa.StructArray:
    """Detect and collapse runs in a batch of texts.

    The batch shares one suffix index, so each text gets a disjoint symbol range and a unique terminator.
    """
    words = WordIndex(texts)
    word_ids, vocab_size = _assign_word_ids(words)
    text_starts = words.firsts + np.arange(len(texts) + 1)
    symbols = np.repeat(np.arange(len(texts)) * (vocab_size + 1), words.counts + 1)
    symbols[np.arange(len(word_ids)) + words.owners] += word_ids + 1

    start, length, period = _find_runs(SuffixIndex(symbols), min_repeats, min_words)
    text_ids = np.searchsorted(text_starts, start, "right") - 1
    runs = pa.StructArray.from_arrays(
        [start - text_starts[text_ids], length, period], ["start", "length", "period"]
    )
    n_runs = np.bincount(text_ids, minlength=len(texts))

    opened, closed = (
        np.bincount(start - text_ids + offset, minlength=len(word_ids) + 1)
        for offset in (period, length)
    )
    drop_mask = np.cumsum(opened - closed)[:-1] > 0
    n_dropped = np.bincount(words.owners[drop_mask], minlength=len(texts))
    collapsed = [
        _remove_words(words, i, drop_mask) if count else None
        for i, count in enumerate(n_runs.tolist())
    ]
    fields = [
        words.counts,
        n_dropped,
        list_array(runs, n_runs),
        pa.array(collapsed, pa.string()),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_words", "n_dropped", "runs", "collapsed"]
    )


def _assign_word_ids(words: WordIndex) -> tuple[np.ndarray, int]:
    """Dictionary-encode the words and return their ids and the vocabulary size."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.buffer))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.buffer)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    encoded = words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ).dictionary_encode()
    return encoded.indices.to_numpy(), len(encoded.dictionary)


def _find_runs(index: SuffixIndex, min_repeats: int, min_words: int) -> np.ndarray:
    """Return the starts, lengths and periods of all runs."""
    position, period = _find_run_candidates(index)
    start, end = index.periodic_stretch(position, period)
    runs = np.stack([start, end - start, period], dtype=np.int64)
    runs = runs[:, runs[1] >= np.maximum(min_words, min_repeats * runs[2])]
    # Multiples of a run's period yield the same span, so deduplicate by span and keep the smallest period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort(runs[::-2])]


def _find_run_candidates(index: SuffixIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate positions and periods. Every run contains at least one candidate with that run's period."""
    blocks = index.blocks
    first = index.next_occurrence(blocks, blocks.start + blocks.length)
    in_window = first - blocks.start < 2 * blocks.length
    blocks, first = blocks.only(in_window), first[in_window]
    positions = [blocks.start]
    periods = [first - blocks.start]

    second = index.next_occurrence(blocks, first + 1)
    in_window = second - blocks.start < 2 * blocks.length
    blocks, first, second = blocks.only(in_window), first[in_window], second[in_window]
    # The block and its later occurrences lie in two spans whose period is the progression's step. A run with a
    # longer period cannot fit inside either span, so its period is the offset between their starts or their ends.
    block_span, match_span = (
        index.periodic_stretch(position, second - first)
        for position in (blocks.start, first)
    )
    for period in (
        second - blocks.start,
        match_span[0] - block_span[0],
        match_span[1] - block_span[1],
    ):
        in_window = (
            (blocks.length <= period)
            & (period < 2 * blocks.length)
            & (blocks.start + period < match_span[1])
        )
        positions.append(blocks.start[in_window])
        periods.append(period[in_window])
    return np.concatenate(positions), np.concatenate(periods)


def _remove_words(words: WordIndex, text_id: int, drop_mask: np.ndarray) -> str:
    """Return the text at ``text_id`` with the masked words removed. Assumes its first word is never masked."""
    first, end = words.firsts[text_id : text_id + 2]
    transitions = first + np.flatnonzero(np.diff(drop_mask[first:end], append=False))
    offsets = [
        words.text_starts[text_id],
        *words.ends[transitions].tolist(),
        words.text_starts[text_id + 1] - 1,
    ]
    return b"".join(
        words.buffer[a:b] for a, b in zip(offsets[0::2], offsets[1::2])
    ).decode(errors="replace")
