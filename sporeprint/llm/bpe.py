"""Byte-level BPE encoding and decoding, with duplicate passages encoded only once.

Texts are split by content-defined chunking with a rolling hash, so a duplicate passage produces the same chunks
wherever it appears. Each chunk that occurs more than once in the corpus is encoded once, and its token ids are joined
back to the texts that contain it. A chunk boundary may fall inside a word, so a window around each boundary is
re-encoded and widened until the tokens at both ends match the existing ones. The result is identical to encoding the
whole text directly.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from sporeprint.functions.randomness import mix_hash64
from sporeprint.llm.batches import (
    list_array,
    map_texts,
    lengths_to_offsets,
    compress_text,
    release_freed_memory,
    iter_decompressed_batches,
)
from sporeprint.llm.columns import null_to_empty
from sporeprint.llm.hashing import rolling_hash
from sporeprint.llm.vocabulary import Vocabulary, broadcast_vocabulary
from sporeprint.operators.joins import find_hot_keys, adaptive_skew_join
from sporeprint.workspace import materialize

# (start offset, packed token ids) for the cached chunks of one text, ordered by offset.
EncodedChunks = Sequence[tuple[int, bytes]]

_BULK_BYTES = 4 << 20
_HASHED_BYTES = 16
_MIN_CHUNK_BYTES = 64
_BYTE_HASH_TABLE = mix_hash64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_CHUNKS_SCHEMA = "array<struct<digest: long, start: int, end: int>>"


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike | None = None,
    *,
    round_trip: bool = False,
    chunk_bytes: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text and return its id, ``token_ids`` and ``reused_bytes`` (the total size of its shared chunks).

    Token ids match the ``tokenizers`` library without added special tokens, truncation or padding. The tokenizer file
    (see ``read_tokenizer_definition``) is only needed on the driver. ``chunk_bytes``, the average chunk size, affects
    performance but never the result. Texts are shuffled once, in compressed form. ``round_trip`` adds a ``decoded``
    column, equal to the output of ``decode_tokens``, without sending the ids to a second Python worker.

    Null or empty text has no tokens, and invalid UTF-8 is read as U+FFFD. Each input row produces one output row, even
    if its id is null or duplicated. Other columns are not read, and empty input gives empty output. Each text is
    encoded whole, which takes about 30 times its size in memory.
    """
    get_vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)
    texts = docs.select(
        col(id_column).alias("id"),
        null_to_empty(make_valid_utf8(text_column)).alias("text"),
    )
    texts = _with_salted_keys(texts)
    compressed = texts.select("id", "key", compress_text("text").alias("body"))

    chunk_spans = map_texts(
        "text",
        _CHUNKS_SCHEMA,
        lambda text_batch: _describe_chunks(text_batch, chunk_bytes),
    )
    chunks = materialize(texts.select("key", inline(chunk_spans)))
    chunk_counts = chunks.groupBy("digest").agg(
        count("*").alias("uses"), F.min(struct("key", "start", "end")).alias("at")
    )
    spans_to_extract = collect_list(struct("digest", "at.start", "at.end")).alias(
        "wanted"
    )
    chunk_sources = (
        chunk_counts.filter("uses > 1").groupBy("at.key").agg(spans_to_extract)
    )
    shared_chunks = adaptive_skew_join(compressed, chunk_sources, ["key"]).mapInArrow(
        _extract_chunks, "digest long, chunk string"
    )

    def encode_chunks(chunk_batch: list[bytes]) -> pa.Array:
        return pa.array(
            [ids.tobytes() for ids in get_vocabulary().encode_in_bulk(chunk_batch)],
            pa.binary(),
        )

    chunk_ids = map_texts("chunk", "binary", encode_chunks, _BULK_BYTES).alias("ids")
    encoded_chunks = shared_chunks.dropDuplicates(["digest"]).select(
        "digest", chunk_ids
    )
    occurrences = adaptive_skew_join(chunks, encoded_chunks, ["digest"])
    chunks_by_key = occurrences.groupBy("key").agg(
        sort_array(collect_set(struct("start", "ids"))).alias("ready")
    )

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_batch in iter_decompressed_batches(batches, _BULK_BYTES):
            cached_chunks = [
                [(chunk["start"], chunk["ids"]) for chunk in row_chunks or ()]
                for row_chunks in batch["ready"].to_pylist()
            ]
            ids, reused_bytes = zip(
                *encode_with_cached_chunks(get_vocabulary(), text_batch, cached_chunks)
            )
            token_ids = list_array(np.concatenate(ids).astype(np.int32), map(len, ids))
            columns = {
                "id": batch["id"],
                "token_ids": token_ids,
                "reused_bytes": pa.array(reused_bytes),
            }
            yield pa.record_batch(
                columns
                | (
                    {"decoded": _decode_token_arrays(get_vocabulary(), ids)}
                    if round_trip
                    else {}
                )
            )
            release_freed_memory()

    added_columns_ddl = (
        "token_ids array<int>, reused_bytes long" + ", decoded string" * round_trip
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(added_columns_ddl)])
    result = adaptive_skew_join(compressed, chunks_by_key, ["key"], "left").mapInArrow(
        encode_documents, schema
    )
    return result.withColumnRenamed("id", id_column)


def decode_tokens(
    df: DataFrame,
    tokenizer_file: str | os.PathLike | None = None,
    *,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each array of token ids, including special tokens, into ``text_column``, replacing it if it exists.

    A null array decodes to an empty string, null and unknown ids are skipped, and a truncated character becomes U+FFFD.
    """
    get_vocabulary = broadcast_vocabulary(df.sparkSession, tokenizer_file)

    def decode_batch(token_arrays: pa.Array) -> pa.Array:
        return _decode_token_arrays(
            get_vocabulary(),
            (ids.values.drop_null().to_numpy() for ids in token_arrays),
        )

    return df.withColumn(
        text_column, arrow_udf(decode_batch, "string")(coalesce(ids_column, array()))
    )


def find_chunk_boundaries(text: bytes, chunk_bytes: int) -> list[int]:
    """Return the chunk start offsets, followed by the text length.

    A boundary requires a rolling hash of the preceding bytes below the threshold, and no other candidate just before it.
    """
    data = np.frombuffer(text, np.uint8)
    hashes = rolling_hash(_BYTE_HASH_TABLE.take(data[:-1]), _HASHED_BYTES)
    candidates = np.flatnonzero(hashes < (1 << 32) // chunk_bytes) + _HASHED_BYTES
    char_aligned = candidates[data[candidates] & 0xC0 != 0x80].tolist()
    boundaries = (
        offset
        for previous, offset in pairwise([0, *char_aligned])
        if offset - previous >= _MIN_CHUNK_BYTES
    )
    return [0, *boundaries, len(text)]


def encode_with_cached_chunks(
    vocabulary: Vocabulary, texts: Sequence[bytes], chunks: Sequence[EncodedChunks]
) -> Iterator[tuple[np.ndarray, int]]:
    """Encode each text using its cached chunks, and yield its token ids and the number of bytes reused."""
    matches = [
        _match_cached_chunks(vocabulary, *text_and_chunks)
        for text_and_chunks in zip(texts, chunks)
    ]
    gap_texts = [
        text[start:end]
        for text, (_, gaps) in zip(texts, matches)
        for start, end in gaps
    ]
    encoded_gaps = iter(vocabulary.encode_in_bulk(gap_texts))
    for text, (cached_ids, gaps) in zip(texts, matches):
        *gap_ids, tail_ids = islice(encoded_gaps, len(gaps))
        draft_ids = np.concatenate(
            [*(ids for pair in zip(gap_ids, cached_ids) for ids in pair), tail_ids]
        )
        boundaries = sorted({offset for gap in gaps for offset in gap} - {0, len(text)})
        yield (
            _reencode_boundaries(vocabulary, text, draft_ids, boundaries)
            if boundaries
            else draft_ids
        ), len(text) - sum(b - a for a, b in gaps)


def _with_salted_keys(texts: DataFrame) -> DataFrame:
    """Add a join ``key`` shared by duplicate texts, so their chunks are shuffled once. Hot keys are salted to avoid skew.

    The salt includes the partition id, so even rows with the same id are spread out. If two scans partition a row
    differently, fewer chunks are reused but the token ids are unaffected.
    """
    hashed = texts.withColumn("key", xxhash64("text"))
    with_salt_counts = hashed.join(
        broadcast(find_hot_keys(hashed, "key")), "key", "left"
    )
    salt = pmod(xxhash64("id", spark_partition_id()), coalesce("lanes", lit(1)))
    return with_salt_counts.select("id", "text", xxhash64("key", salt).alias("key"))


def _match_cached_chunks(
    vocabulary: Vocabulary, text: bytes, chunks: EncodedChunks
) -> tuple[list, list[tuple[int, int]]]:
    """Return the token ids of the matching chunks, and the byte ranges before, between and after them.

    Chunks whose ids do not decode to the text at their offset are ignored, so hash collisions cannot affect the result.
    """
    cached_ids, gaps, cursor = [], [], 0
    for start, packed_ids in chunks:
        ids = np.frombuffer(packed_ids, vocabulary.id_type)
        decoded = vocabulary.decode(ids)
        if start >= cursor and text.startswith(decoded, start):
            cached_ids.append(ids)
            gaps.append((cursor, start))
            cursor = start + len(decoded)
    return cached_ids, [*gaps, (cursor, len(text))]


def _reencode_boundaries(
    vocabulary: Vocabulary,
    text: bytes,
    draft_ids: np.ndarray,
    boundaries: Sequence[int],
) -> np.ndarray:
    """Re-encode windows around the chunk boundaries, doubling their radius until all match the draft at both ends.

    Windows start and end at the split points returned by ``Vocabulary.seams``.
    """
    split_points = np.concatenate([[0], vocabulary.seams(text), [len(text)]])
    offsets = lengths_to_offsets(vocabulary.token_lengths[draft_ids])
    radius = 2
    while True:
        starts = split_points[
            np.maximum(np.searchsorted(split_points, boundaries, "left") - radius, 0)
        ]
        ends = split_points[
            np.minimum(
                np.searchsorted(split_points, boundaries, "right") + radius - 1,
                len(split_points) - 1,
            )
        ]
        is_disjoint = starts[1:] > ends[:-1]
        windows = np.column_stack(
            [starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]]
        )
        encoded = vocabulary.encode(
            [text[start:end] for start, end in windows.tolist()]
        )
        segments, cursor = [], 0
        for (start, end), (token_start, token_end), ids in zip(
            windows.tolist(), offsets.searchsorted(windows).tolist(), encoded
        ):
            start_matches = start == 0 or (
                offsets[token_start] == start and draft_ids[token_start] == ids[0]
            )
            end_matches = end == len(text) or (
                offsets[token_end] == end and draft_ids[token_end - 1] == ids[-1]
            )
            if not (start_matches and end_matches):
                break
            segments += [draft_ids[cursor:token_start], ids]
            cursor = token_end
        else:
            return np.concatenate([*segments, draft_ids[cursor:]])
        radius *= 2


def _decode_token_arrays(
    vocabulary: Vocabulary, token_arrays: Iterable[np.ndarray]
) -> pa.Array:
    return pa.array(
        [
            vocabulary.decode(ids).decode(errors="replace").encode()
            for ids in token_arrays
        ],
        pa.string(),
    )


def _describe_chunks(texts: list[bytes], chunk_bytes: int) -> pa.Array:
    def hash_chunks(text: bytes) -> list[tuple[int, int, int]]:
        spans = (
            span
            for span in pairwise(find_chunk_boundaries(text, chunk_bytes))
            if span[1] - span[0] >= _MIN_CHUNK_BYTES
        )
        return [
            (xxhash.xxh3_64_intdigest(text[start:end]) - (1 << 63), start, end)
            for start, end in spans
        ]

    chunk_type = pa.struct(
        {"digest": pa.int64(), "start": pa.int32(), "end": pa.int32()}
    )
    return pa.array(map(hash_chunks, texts), pa.list_(chunk_type))


def _extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_decompressed_batches(batches):
        chunks_by_digest = {
            span["digest"]: text[span["start"] : span["end"]].decode(errors="replace")
            for text, spans in zip(texts, batch["wanted"].to_pylist())
            for span in spans
        }
        yield pa.record_batch(
            {
                "digest": pa.array(chunks_by_digest.keys(), pa.int64()),
                "chunk": pa.array(chunks_by_digest.values()),
            }
        )
