"""A byte-level BPE vocabulary for encoding and decoding inside a Spark task."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sporeprint.llm.batches import lengths_to_offsets, concat_ranges
from sporeprint.llm.merging import MergeRules, PreTokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Bulk merging takes one pass per merge in the longest pre-token, so cap the word length.
_MAX_BULK_WORD_LENGTH = 128
_WORD_BATCH_SIZE = 8192
# Byte-level BPE maps printable Latin-1 bytes to themselves, and these remaining bytes to code points from 256 up.
_NON_PRINTABLE_BYTES = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 256))


def read_tokenizer_definition(tokenizer_file: str | os.PathLike | None = None) -> str:
    """Read and validate a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Rejects tokenizers for which chunks of a text cannot be encoded independently and then concatenated.
    """
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER_FILE}."
        )
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_bpe = model.get("type") == "BPE" and not any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    added_tokens_span_whitespace = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config.get("added_tokens", ())
    )
    if (
        not is_plain_bpe
        or not is_byte_level
        or modifies_text
        or added_tokens_span_whitespace
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer, a prefix space or spaced added tokens will do."
        )
    return definition


def broadcast_vocabulary(
    spark: SparkSession, tokenizer_file: str | os.PathLike | None
) -> Callable[[], Vocabulary]:
    """Return a vocabulary getter for tasks. Only the definition is broadcast; each worker builds its tables once."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": read_tokenizer_definition(tokenizer_file)}
    )
    return lambda: broadcast.value.setdefault(
        "built", Vocabulary(broadcast.value["definition"])
    )


class Vocabulary:
    """Encodes and decodes UTF-8 bytes. Lookup tables are built lazily."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    @cached_property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.token_lengths) - 1)

    @cached_property
    def token_lengths(self) -> np.ndarray:
        return np.diff(self._spellings[1])

    def seams(self, text: bytes) -> np.ndarray:
        """Return safe split points: offsets of spaces that always start a token, so both sides encode independently."""
        data = np.frombuffer(text, np.uint8)
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        return space_offsets[self._takes_a_space[data[space_offsets + 1]]]

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode a small batch of texts to token ids with the ``tokenizers`` library."""
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [np.array(encoding.ids, self.id_type) for encoding in encodings]

    def encode_in_bulk(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Like ``encode``, but encode each distinct word between split points once. Faster for megabytes of text."""
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets(map(len, texts))
        if not joined:
            return self.encode(texts)
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[self.seams(joined)] = True
        is_boundary[text_offsets - 1], is_boundary[text_offsets] = False, True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids, token_offsets, token_counts = self._encode_words(words.dictionary)
        indices_by_text = np.split(
            words.indices.to_numpy(), word_offsets.searchsorted(text_offsets[1:-1])
        )
        return [
            ids[concat_ranges(token_offsets[indices], token_counts[indices])]
            for indices in indices_by_text
        ]

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, skipping ids outside the vocabulary."""
        token_bytes, offsets = self._spellings
        ids = ids[(ids >= 0) & (ids < len(self.token_lengths))]
        return token_bytes[
            concat_ranges(offsets[ids], self.token_lengths[ids])
        ].tobytes()

    def _encode_words(
        self, words: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all words, with each word's offset into it and token count."""
        lengths = pc.binary_length(words).to_numpy()
        needs_fallback = lengths > _MAX_BULK_WORD_LENGTH
        for token in self._added_tokens:
            needs_fallback |= pc.match_substring(words, token).to_numpy(
                zero_copy_only=False
            )
        bulk_words = words.filter(~needs_fallback)
        bulk_ids = (
            self._merge_words(bulk_words.slice(start, _WORD_BATCH_SIZE))
            for start in range(0, len(bulk_words), _WORD_BATCH_SIZE)
        )
        ids = np.concatenate(
            [*bulk_ids, *self.encode(words.filter(needs_fallback).to_pylist())]
        )
        order = np.argsort(needs_fallback, kind="stable")
        token_offsets = lengths_to_offsets(self.token_lengths[ids]).searchsorted(
            lengths_to_offsets(lengths[order])
        )
        inverse_order = np.argsort(order)
        return ids, token_offsets[inverse_order], np.diff(token_offsets)[inverse_order]

    def _merge_words(self, words: pa.LargeBinaryArray) -> np.ndarray:
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset)
        text = data[offsets[0] : offsets[-1]].to_pybytes()
        offsets = offsets - offsets[0]
        # A word that starts at a safe split point can be pre-tokenized together with the previous word.
        joins_previous = np.isin(offsets[1:-1], self.seams(text)) & (
            np.diff(offsets[1:]) > 1
        )
        starts = self._splitter.piece_starts(
            text, offsets[np.concatenate([[True], ~joins_previous, [True]])]
        )
        return self._merges.apply(
            self._byte_ids[np.frombuffer(text, np.uint8)], starts
        ).astype(self.id_type)

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(self._tokenizer.pre_tokenizer.pre_tokenize_str)

    @cached_property
    def _merges(self) -> MergeRules:
        model = json.loads(self._definition)["model"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        return MergeRules(
            np.fromiter(
                (model["vocab"][token] for a, b in pairs for token in (a, b, a + b)),
                np.int64,
            )
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        byte_to_code_point = {
            byte: code_point for code_point, byte in _NON_PRINTABLE_BYTES.items()
        }
        return np.array(
            [
                self._tokenizer.token_to_id(chr(byte_to_code_point.get(byte, byte)))
                for byte in range(256)
            ],
            np.int64,
        )

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _takes_a_space(self) -> np.ndarray:
        """Whether the pre-tokenizer always attaches a preceding space to a character, indexed by its first byte.

        False for added tokens and for whitespace, which outside ASCII starts with one of the four lead bytes below.
        """
        added_token_first_bytes = (token.encode()[0] for token in self._added_tokens)
        return ~np.isin(
            np.arange(256),
            [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, *added_token_first_bytes],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core to this task, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens concatenated in id order, and each token's offset."""
        config = json.loads(self._definition)
        bytes_by_id = {
            token["id"]: token["content"].encode()
            for token in config.get("added_tokens", ())
        }
        for token, token_id in config["model"]["vocab"].items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = token.translate(_NON_PRINTABLE_BYTES).encode(
                    "latin-1"
                )
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        return np.frombuffer(b"".join(tokens), np.uint8), lengths_to_offsets(
            map(len, tokens)
        )
