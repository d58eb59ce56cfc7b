"""Exact substring deduplication across a corpus, using seed-and-extend matching.

Each window of ``min_words`` words selects its minimum-hash n-gram as an anchor (winnowing: Schleimer, Wilkerson and
Aiken, 2003). Adjacent windows usually select the same n-gram, so anchors are sparse, and identical windows always do,
so no duplicate is missed. Positions that share an anchor are the seeds. They are compared word by word in both
directions, and sufficiently long matches are merged into maximal repeats.

To handle skew, the seeds of a frequent anchor are salted across many tasks and all extended against the same pivot
seed. A seed that diverges from the pivot is re-keyed with a longer anchor that ends at the mismatching word. Its
duplicates diverge at the same word, so groups shrink quickly and seed pairs are never enumerated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sporeprint.functions.randomness import mix_hash64
from sporeprint.llm.batches import (
    list_array,
    map_texts,
    compress_text,
    iter_decompressed_batches,
)
from sporeprint.llm.columns import text_digest
from sporeprint.llm.hashing import WordIndex, rolling_hash
from sporeprint.operators.joins import salted_hot_key_join, adaptive_skew_join
from sporeprint.workspace import materialize_as_parquet

Batches = Iterator[pa.RecordBatch]

_INT = pa.int32()
_SPAN = {"start": _INT, "end": _INT}
# Positions are word offsets. The span is the union of the windows that selected the anchor at position ``at``.
_ANCHOR = {"anchor": pa.int64(), "at": _INT, **_SPAN}
_WINNOWED = "array<struct<anchor: long, at: int, start: int, end: int>>"
# Each row is either a seed with the ``words`` of its span, or a match if ``words`` is null.
_FOUND = pa.schema({**_ANCHOR, "digest": pa.binary(), "words": pa.binary()})
_SEEDS = pa.schema(
    [*_FOUND, ("lanes", _INT), ("is_pivot", pa.bool_()), ("twins", pa.list_(_INT))]
)
_CUT = pa.schema(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": pa.list_(pa.struct(_SPAN)),
    }
)
_GROUPS_AT_ONCE = 128


def remove_repeats(
    docs: DataFrame,
    *,
    min_words: int = 35,
    anchor_words: int = 8,
    max_group: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs elsewhere in the corpus.

    All occurrences are removed, including those within one document, and matching is done on the original input.
    Returns the id, the remaining ``text`` with its original whitespace, ``n_words``, ``n_removed`` and ``repeats``,
    the maximal removed spans as ``start`` and ``end`` (zero-based word offsets, end exclusive).

    ``anchor_words`` and ``max_group`` (the approximate maximum number of seeds extended together) affect performance
    only, never the result.

    Null text becomes an empty string. Each input row produces one output row, even if its id is null or duplicated,
    and duplicate rows are treated like any other duplicate text. Other columns are not read, and empty input returns
    an empty DataFrame. Each text is winnowed in full, using about 20 times its size in memory.
    """
    if not 1 <= anchor_words <= min_words or max_group < 1:
        raise ValueError(
            "anchor_words must lie between 1 and min_words, and a group needs a seed."
        )
    df = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    df = df.withColumns({"digest": text_digest("text"), "body": compress_text("text")})
    matches = _find_matches(df, min_words, anchor_words, max_group)
    spans = matches.groupBy("digest").agg(
        flatten(collect_set(array("start", "end"))).alias("spans")
    )
    docs_with_spans = salted_hot_key_join(
        df.drop("text"), spans.hint("merge"), "digest", "left"
    )
    deduped = docs_with_spans.mapInArrow(
        _remove_spans, from_arrow_schema(_CUT).add(df.schema["id"])
    )
    return deduped.select(col("id").alias(id_column), *_CUT.names)


def _find_matches(
    df: DataFrame, min_words: int, anchor_words: int, max_group: int
) -> DataFrame:
    """Return word spans (``digest``, ``start``, ``end``) that together cover all repeats."""
    anchors = map_texts(
        "text",
        _WINNOWED,
        partial(_winnow, min_words=min_words, anchor_words=anchor_words),
    )
    by_digest = df.select("digest", anchors.alias("anchors")).groupBy("digest")
    texts = materialize_as_parquet(
        by_digest.agg(count("*").alias("copies"), F.first("anchors").alias("anchors"))
    )
    exact_duplicates = texts.where("copies > 1 AND size(anchors) > 0")
    matches = exact_duplicates.selectExpr(
        "digest", "0 AS start", "array_max(anchors.end) AS end"
    )

    candidates = _group_seeds_by_anchor(
        texts.select("digest", inline("anchors")), max_group
    )
    text_seeds = candidates.groupBy("digest").agg(
        collect_list(struct(*_ANCHOR, "lanes", "is_pivot")).alias("seeds")
    )
    bodies = df.select("digest", "body").dropDuplicates(["digest"])
    seeds = bodies.join(text_seeds.hint("merge"), "digest").mapInArrow(
        _extract_seeds, from_arrow_schema(_SEEDS)
    )
    while True:
        results = materialize_as_parquet(_extend_seeds(seeds, min_words))
        matches = matches.union(results.where("words IS NULL").select(matches.columns))
        if (pending_seeds := results.where("words IS NOT NULL")).isEmpty():
            return matches
        seeds = _group_seeds_by_anchor(pending_seeds, max_group).withColumn(
            "twins", lit(None).cast("array<int>")
        )


def _group_seeds_by_anchor(seeds: DataFrame, max_group: int) -> DataFrame:
    """Keep the seeds whose anchor occurs more than once.

    Adds ``lanes``, the anchor's number of salt buckets, and ``is_pivot``, which flags one seed per anchor.
    """
    seed_hash = xxhash64("digest", "at", "start")
    groups = (
        seeds.groupBy("anchor")
        .agg(count("*").alias("count"), F.min(seed_hash).alias("lot"))
        .where("count > 1")
    )
    new_cols = {
        "lanes": ceil(col("count") / max_group).cast("int"),
        "is_pivot": seed_hash == col("lot"),
    }
    return adaptive_skew_join(seeds, groups, ["anchor"]).withColumns(new_cols)


def _extend_seeds(seeds: DataFrame, min_words: int) -> DataFrame:
    """Extend the seeds in each salt bucket against their anchor's pivot, which is replicated to all its buckets."""
    hash_bucket = array(pmod(F.hash("digest", "at"), "lanes"))
    buckets = when(col("is_pivot"), sequence(lit(0), col("lanes") - 1)).otherwise(
        hash_bucket
    )
    salted = seeds.select("*", posexplode(buckets).alias("trip", "lane"))
    salted = salted.withColumn("twins", when(col("trip") == 0, col("twins")))
    seed_list = collect_list(
        struct("digest", "at", "start", "words", "is_pivot", "twins")
    ).alias("seeds")
    groups = salted.groupBy("anchor", "lanes", "lane").agg(seed_list)
    return groups.mapInArrow(
        partial(_extend_groups, min_words=min_words), from_arrow_schema(_FOUND)
    )


def _winnow(texts: list[bytes], min_words: int, anchor_words: int) -> pa.ListArray:
    words = WordIndex(texts)
    starts = words.window_starts(min_words)
    if not len(starts):
        return pa.array([[]] * len(texts), pa.list_(pa.struct(_ANCHOR)))
    ngram_hashes = mix_hash64(rolling_hash(words.hashes(), anchor_words))
    # Pack the position into the low 32 bits so that hash ties resolve to the leftmost n-gram.
    min_keys = (ngram_hashes >> 32 << 32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, min_words - anchor_words + 1 - width):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    min_positions = min_keys[starts].astype(np.uint32).astype(np.int64)
    transitions = np.flatnonzero(np.diff(min_positions)) + 1
    first_idx = np.append(0, transitions)
    last_idx = np.append(transitions, len(min_positions)) - 1
    pos = min_positions[first_idx]
    text_ids = words.owners[pos]
    offsets = (
        np.array([pos, starts[first_idx], starts[last_idx] + min_words])
        - words.firsts[text_ids]
    ).astype(np.int32)
    anchors = pa.StructArray.from_arrays(
        [ngram_hashes[pos].view(np.int64), *offsets], list(_ANCHOR)
    )
    return list_array(anchors, np.bincount(text_ids, minlength=len(texts)))


def _extract_seeds(batches: Batches) -> Batches:
    """Attach the words of each seed's span and deduplicate identical seeds within a text.

    The first seed is kept, and the start offsets of its duplicates are recorded in ``twins``.
    """
    for batch, texts in iter_decompressed_batches(batches):
        words, seeds = WordIndex(texts), {}
        text_ids = np.repeat(
            np.arange(len(texts)), batch["seeds"].value_lengths().to_numpy()
        )
        fields = [
            field.to_numpy(zero_copy_only=False)
            for field in batch["seeds"].flatten().flatten()
        ]
        offsets = (
            words.starts[words.firsts[text_ids] + fields[2]],
            words.ends[words.firsts[text_ids] + fields[3] - 1],
        )
        columns = batch["digest"].take(text_ids).to_pylist(), *(
            values.tolist() for values in (*fields, *offsets)
        )
        for (
            digest,
            anchor,
            pos,
            start,
            end,
            n_buckets,
            is_pivot,
            byte_start,
            byte_end,
        ) in zip(*columns):
            dedup_key = digest, pos - start, is_pivot, words.buffer[byte_start:byte_end]
            if dedup_key in seeds:
                seeds[dedup_key][-1].append(start)
            else:
                seeds[dedup_key] = (
                    anchor,
                    pos,
                    start,
                    end,
                    digest,
                    dedup_key[-1],
                    n_buckets,
                    is_pivot,
                    [],
                )
        yield _to_record_batch(list(seeds.values()), _SEEDS)


class _Seed(NamedTuple):
    """An anchor occurrence with its left and right context, both ordered outwards from the anchor's first word."""

    digest: bytes
    at: int
    backwards: list[bytes]
    forwards: list[bytes]

    def under(self, anchor: int) -> tuple:
        words = b" ".join([*reversed(self.backwards), *self.forwards])
        return (
            anchor,
            self.at,
            self.at - len(self.backwards),
            self.at + len(self.forwards),
            self.digest,
            words,
        )


def _extend_groups(batches: Batches, min_words: int) -> Batches:
    for batch in batches:
        for offset in range(0, len(batch), _GROUPS_AT_ONCE):
            groups = batch[offset : offset + _GROUPS_AT_ONCE].to_pylist()
            yield _to_record_batch(
                [row for group in groups for row in _extend_group(group, min_words)],
                _FOUND,
            )


def _extend_group(group: dict, min_words: int) -> Iterator[tuple]:
    """Yield the matches in one salt bucket.

    Seeds that diverge from the pivot are resolved locally if the anchor has only one bucket. Otherwise they are
    re-keyed and yielded for the next iteration.
    """
    seeds, extents = [], defaultdict(lambda: (0, 0))
    for row in sorted(group["seeds"], key=lambda row: not row["is_pivot"]):
        words = row["words"].split()
        n_before = row["at"] - row["start"]
        seeds.append(
            _Seed(row["digest"], row["at"], words[:n_before][::-1], words[n_before:])
        )
        for start in (row["start"], *row["twins"]) if row["twins"] else ():
            extents[row["digest"], start + n_before] = n_before, len(words) - n_before
    stack = [seeds]
    while stack:
        (pivot, *others), seeds_by_mismatch = stack.pop(), defaultdict(list)
        for seed in others:
            left, right = _common_prefix_length(
                pivot.backwards, seed.backwards
            ), _common_prefix_length(pivot.forwards, seed.forwards)
            # Every match of a seed contains its anchor, so their union is one contiguous span.
            for key in (pivot[:2], seed[:2]) if left + right >= min_words else ():
                extents[key] = max(extents[key][0], left), max(extents[key][1], right)
            for mismatch, trimmed_seed in _split_seed_at_mismatch(
                seed, left, right, min_words
            ):
                seeds_by_mismatch[mismatch].append(trimmed_seed)
        for mismatch, subgroup in seeds_by_mismatch.items():
            if group["lanes"] > 1:
                extended_anchor = xxhash.xxh3_64_intdigest(
                    b"%d %b" % (group["anchor"], mismatch)
                ) - (1 << 63)
                yield from (seed.under(extended_anchor) for seed in subgroup)
            elif len(subgroup) > 1:
                stack.append(subgroup)
    yield from (
        (None, None, pos - left, pos + right, digest, None)
        for (digest, pos), (left, right) in extents.items()
    )


def _common_prefix_length(first: list[bytes], second: list[bytes]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(first, second)) if a != b),
        min(len(first), len(second)),
    )


def _split_seed_at_mismatch(
    seed: _Seed, left: int, right: int, min_words: int
) -> Iterator[tuple[bytes, _Seed]]:
    """Yield (mismatch key, trimmed seed) pairs.

    One seed covers the windows containing the first mismatch on the left, and another covers the remaining windows
    containing the first mismatch on the right. Either is omitted if there are no such windows.
    """
    if left < len(seed.backwards):
        yield b"-%d %b" % (left, seed.backwards[left]), seed._replace(
            forwards=seed.forwards[: min_words - left - 1]
        )
    if right < len(seed.forwards):
        left_context = seed.backwards[: min(left, min_words - right - 1)]
        if len(left_context) + len(seed.forwards) >= min_words:
            yield b"+%d %b" % (right, seed.forwards[right]), seed._replace(
                backwards=left_context
            )


def _remove_spans(batches: Batches) -> Batches:
    for batch, texts in iter_decompressed_batches(batches):
        words, results = WordIndex(texts), []
        for i, (text, spans) in enumerate(zip(texts, batch["spans"])):
            repeats = (
                _merge_spans(spans.values.to_numpy().reshape(-1, 2))
                if spans.is_valid
                else []
            )
            if repeats:
                starts = (
                    words.starts[words.firsts[i] : words.firsts[i + 1]]
                    - words.text_starts[i]
                )
                offsets = [
                    0,
                    *np.append(starts, len(text))[np.ravel(repeats)].tolist(),
                    len(text),
                ]
                text = b"".join(
                    text[start:end] for start, end in zip(offsets[0::2], offsets[1::2])
                )
            results.append(
                (
                    text.decode(errors="replace"),
                    words.counts[i],
                    sum(b - a for a, b in repeats),
                    repeats,
                )
            )
        yield _to_record_batch(results, _CUT).append_column("id", batch["id"])


def _merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(spans, axis=0).T
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
