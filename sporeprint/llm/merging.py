"""Batched implementations of the two byte-level BPE steps: pre-tokenization and applying merge rules."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pandas as pd

from sporeprint.llm.batches import lengths_to_offsets

# The pre-tokenization pattern used by byte-level tokenizers, restricted to ASCII.
_PRETOKEN_PATTERN = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
)
_UNSEEN = 0xFF


class PreTokenizer:
    """Splits text into the same pre-tokens as ``split``.

    ``split`` is only called to classify each unseen character as a letter, digit, punctuation or whitespace. These
    classes vary between Unicode versions, so our own lookup table would not always match the tokenizer.
    """

    def __init__(self, split: Callable[[str], list]) -> None:
        self._split = split
        self._stand_ins = np.full(0x110000, _UNSEEN, np.uint8)
        self._stand_ins[:0x80] = range(0x80)

    def piece_starts(self, texts: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offset of each pre-token in concatenated UTF-8 texts delimited by ``bounds``."""
        code_points = np.frombuffer(texts.decode().encode("utf-32-le"), "<u4")
        for code_point in np.unique(
            code_points[self._stand_ins[code_points] == _UNSEEN]
        ).tolist():
            same_class = (
                probe
                for probe in "x0!"
                if len(self._split(probe + chr(code_point))) == 1
            )
            self._stand_ins[code_point] = ord(next(same_class, "\t"))
        ascii_text = self._stand_ins[code_points].tobytes()
        char_offsets = np.flatnonzero(np.frombuffer(texts, np.uint8) & 0xC0 != 0x80)
        pretokens = (
            _PRETOKEN_PATTERN.findall(ascii_text, *span)
            for span in pairwise(char_offsets.searchsorted(bounds).tolist())
        )
        return char_offsets[
            lengths_to_offsets(map(len, chain.from_iterable(pretokens)))[:-1]
        ]


class MergeRules:
    """BPE merge rules in rank order, given as rows of (left, right, merged) token ids."""

    def __init__(self, rules: np.ndarray) -> None:
        left, right, merged = rules.reshape(-1, 3).T
        pairs = pd.Index(left << 32 | right)
        is_last_occurrence = ~pairs.duplicated(keep="last")
        self._pairs = pairs[is_last_occurrence]
        self._joined = merged[is_last_occurrence]

    def apply(self, ids: np.ndarray, piece_starts: np.ndarray) -> np.ndarray:
        """Repeatedly merge the leftmost lowest-rank pair in each pre-token until no rule applies."""
        result = ids.copy()
        sentinel_rank = len(self._pairs)
        positions = np.arange(len(ids))
        lengths = np.diff(piece_starts, append=len(ids))
        while len(positions):
            tokens = result[positions]
            bounds = lengths_to_offsets(lengths)
            ranks = self._pairs.get_indexer(tokens << 32 | np.roll(tokens, -1))
            ranks[ranks < 0] = ranks[bounds[1:] - 1] = sentinel_rank
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1])
            has_merge = best >> 32 < sentinel_rank
            merge_idx = best[has_merge] & 0xFFFFFFFF
            result[positions[merge_idx]], result[positions[merge_idx + 1]] = (
                self._joined[ranks[merge_idx]],
                -1,
            )
            is_active = np.repeat(has_merge, lengths)
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1
        return result[result >= 0]
