"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997; Cohen and Kaplan, 2007).

1. Sketch each distinct text as the k smallest hashes of its shingles, using a single hash function.
2. Similar texts share many of these hashes, so index each text only under its rarest ones (prefix filtering). Texts
   with mostly unique hashes are not indexed, and shared boilerplate alone produces no candidates.
3. Texts in the same inverted list are candidates. Estimate their similarity from the sketch of their union, which
   prunes most pairs.
4. Link the remaining pairs if the Jaccard similarity of their full shingle sets meets the threshold.

Only connected components are needed, so a list is never expanded into all pairs: its members are compared with a few
pivots at a time, and texts that are already connected are skipped. Thousands of near duplicates cost a few edges each.
Each pair is compared at most once, and comparisons run in blocks, so a text is shuffled once per block, not per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sized
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sporeprint.functions.randomness import mix_hash64
from sporeprint.llm.batches import (
    list_array,
    map_texts,
    compress_text,
    iter_text_batches,
    decompress_texts,
    iter_decompressed_batches,
)
from sporeprint.llm.columns import (
    BROADCAST_BYTES,
    join_by_text_digest,
    record,
    text_digest,
)
from sporeprint.llm.components import connected_components
from sporeprint.llm.hashing import WordIndex, rolling_hash
from sporeprint.operators.joins import (
    salted_hot_key_join,
    is_broadcastable,
    adaptive_skew_join,
)
from sporeprint.operators.partitioning import get_parallelism, colocate_by_key
from sporeprint.workspace import materialize

_SKETCH = "n int, values array<long>"
_BLOCK_TEXTS = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    threshold: minimum Jaccard similarity between the shingle sets of two texts.
    shingle_words: consecutive words per shingle, with A to Z lowercased. A shorter text forms a single shingle.
    sketch_size: number of hash values (k) kept per text.
    miss_rate: false negative rate of the sketches for a pair exactly at the threshold; much lower for closer pairs.
    long_list: texts in inverted lists longer than this are reindexed by all their shingles. Never affects the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9
    long_list: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.long_list < 2:
            raise ValueError(
                "The threshold must lie in (0, 1], a shingle needs a word, and a list two members."
            )
        if self.least_shared == 0:
            raise ValueError(
                "Sketches of this size cannot reach the miss rate at this threshold."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @property
    def least_shared(self) -> int:
        """Minimum overlap of two similar texts in the bottom-k sketch of their union, allowing for ``miss_rate``."""
        k, p = self.sketch_size, self.threshold
        binomial_cdf = accumulate(
            math.comb(k, shared) * p**shared * (1 - p) ** (k - shared)
            for shared in range(k)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def reached(self, part: Column, whole: Column) -> Column:
        numerator, denominator = self.ratio
        return part.cast("long") * denominator >= whole.cast("long") * numerator


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (smallest id in the connected component) and ``kept`` (row has that id).

    All rows are preserved. Null texts and texts without words have no shingles and are never linked. Null ids sort
    last. If several texts in a group share its smallest id, one is chosen deterministically and every row with that id
    and text is marked as kept. Existing columns with the same names are overwritten, and empty input produces empty
    output. Texts are compared in full, using about 200 bytes of memory per word.
    """
    rows, group_col = join_by_text_digest(
        docs,
        text_column,
        _assign_duplicate_groups(docs, similarity, id_column, text_column),
    )
    group, doc_id = col(group_col), col(id_column)
    is_empty = group["n_shingles"] == 0
    new_columns = {
        "n_shingles": group["n_shingles"].cast("long"),
        "component_id": when(is_empty, doc_id).otherwise(group["component_id"]),
        "kept": is_empty | (group["leads"] & doc_id.eqNullSafe(group["component_id"])),
    }
    return rows.withColumns(new_columns).drop(group_col)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, unchanged and deduplicated by id and text.

    Rows without words belong to no group and are all retained.
    """
    assignments = _assign_duplicate_groups(
        docs, similarity, id_column, text_column
    ).filter("has_company AND value.n_shingles > 0")
    rows, group_col = join_by_text_digest(docs, text_column, assignments)
    group = col(group_col)
    # A bare id equality would become a join key, preventing the two branches from reusing the join's shuffle.
    is_canonical = group["leads"] & col(id_column).eqNullSafe(group["component_id"])
    canonical_rows = rows.filter(coalesce(is_canonical, lit(False)))
    deduplicated = canonical_rows.withColumn(
        group_col, text_digest(text_column)
    ).dropDuplicates([group_col])
    return (
        rows.filter(group.isNull()).drop(group_col).union(deduplicated.drop(group_col))
    )


def sketch(
    text: str | Column, similarity: SimilarityConfig = SimilarityConfig()
) -> Column:
    """Return a struct of the full text's distinct shingle count (``n``) and smallest shingle hashes (``values``)."""
    sketch_batch = partial(
        _bottom_k_hashes,
        shingle_words=similarity.shingle_words,
        keep=similarity.sketch_size,
    )
    return map_texts(text, _SKETCH, sketch_batch)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Map each text ``digest`` to a duplicate flag (``has_company``) and its group's canonical row (``value``)."""
    rows = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    rows = rows.withColumn("digest", text_digest("text"))
    distinct = rows.withColumn("sketch", sketch("text", similarity)).groupBy("digest")
    distinct = distinct.agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    # Materialize the node ids before first use so they stay stable across task retries.
    node = monotonically_increasing_id().alias("node")
    texts = materialize(distinct.select(node, "digest", "id", "copies", "sketch.*"))

    def is_in_prefix(suffix_length: Column, n: Column) -> Column:
        return (suffix_length >= similarity.least_shared) | similarity.reached(
            suffix_length, n
        )

    lists = materialize(
        _build_inverted_lists(texts).filter(is_in_prefix(col("rest"), col("n")))
    )
    compressed_texts = _fetch_compressed_texts(
        texts.select("node", "digest").join(lists, "node", "left_semi"), rows
    )
    candidates = materialize(
        _compute_sketches(
            compressed_texts, similarity, similarity.sketch_size, ["node", "body"]
        ).drop("n")
    )

    labels = _label_components(
        _refine_long_lists(lists, candidates, similarity), candidates, similarity
    )
    labelled = texts.drop("values").join(labels, "node", "left")
    sort_key = record(has_no_id=isnull("id"), id=col("id"), digest=col("digest"))
    canonical_keys = (
        texts.drop("values")
        .join(labels, "node")
        .groupBy("label")
        .agg(F.min(sort_key).alias("leader"))
    )
    with_canonical = adaptive_skew_join(
        labelled.withColumn("label", coalesce("label", "node")),
        canonical_keys,
        ["label"],
        "left",
    )
    canonical = coalesce("leader", sort_key)
    value = record(
        n_shingles=col("n"),
        component_id=canonical["id"],
        leads=canonical["digest"] == col("digest"),
    )
    has_duplicates = isnotnull("leader") | (col("copies") > 1)
    return with_canonical.select(
        "digest", has_duplicates.alias("has_company"), value.alias("value")
    )


def _fetch_compressed_texts(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each of the ``nodes`` with its compressed text as ``body``.

    Texts are compressed and deduplicated before the shuffle, so each task writes a heavily duplicated text only once.
    """
    nodes = materialize(nodes)
    body = compress_text("text").alias("body")
    if is_broadcastable(nodes, BROADCAST_BYTES):
        return (
            rows.join(broadcast(nodes), "digest")
            .select("node", body)
            .dropDuplicates(["node"])
        )
    return (
        rows.select("digest", body)
        .dropDuplicates(["digest"])
        .join(nodes.hint("merge"), "digest")
        .drop("digest")
    )


def _compute_sketches(
    compressed_texts: DataFrame,
    similarity: SimilarityConfig,
    keep: int | None,
    beside: list[str],
) -> DataFrame:
    """Return each text's shingle count ``n`` and ``keep`` smallest hash ``values``, plus the ``beside`` columns."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_decompressed_batches(batches):
            n, values = _bottom_k_hashes(
                texts, similarity.shingle_words, keep
            ).flatten()
            yield rows.select(beside).append_column("n", n).append_column(
                "values", values
            )

    schema = StructType(
        [*compressed_texts.select(beside).schema, *StructType.fromDDL(_SKETCH)]
    )
    return compressed_texts.mapInArrow(sketch_batches, schema)


def _build_inverted_lists(hash_sets: DataFrame) -> DataFrame:
    """Build inverted lists with at least two members, as rows of ``value``, ``count``, ``node``, ``n`` and ``rest``.

    All texts use the same value ordering, rarest first, and ``rest`` is the length of the suffix starting at this
    value. It is therefore an upper bound on the overlap with any text for which this is the first shared value.
    """
    postings = hash_sets.select("node", "n", explode("values").alias("value"))
    counts = postings.groupBy("value").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "value")
    return adaptive_skew_join(postings, counts, ["value"]).withColumn(
        "rest", row_number().over(frequency_window)
    )


def _refine_long_lists(
    lists: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Reindex the members of long lists, which are mostly boilerplate or heavily duplicated, by all their shingles.

    A sketch cannot distinguish a text that is 60% boilerplate from one that is 90%, but full shingle counts can. In
    the result, ``rest`` bounds the overlap of the full sets, which prunes most members without any comparison.
    """
    is_long = col("count") > similarity.long_list
    long_list_texts = suspects.select("node", "body").join(
        lists.filter(is_long), "node", "left_semi"
    )
    refined = _build_inverted_lists(
        _compute_sketches(long_list_texts, similarity, keep=None, beside=["node"])
    )
    refined = refined.filter(similarity.reached(col("rest"), col("n"))).withColumn(
        "value", xxhash64("value")
    )
    return materialize(
        lists.filter(~is_long)
        .withColumn("rest", col("n"))
        .unionByName(refined)
        .drop("count")
    )


def _label_components(
    lists: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected component ``label`` of each linked ``node``.

    Each iteration compares pivots with the members of their list that are in other components, then removes the pivots
    from the list. A list is finished once all its members are in one component. The first pivot is the most typical
    member; later ones are sampled from outside the list's largest component, in exponentially growing numbers.
    """
    lists = lists.withColumn("label", col("node"))
    edges = None
    compared_pairs = None
    for iteration in count():
        members = materialize(_with_pivots(lists, similarity, iteration))
        pairs = _generate_candidate_pairs(members, similarity)
        pairs = materialize(
            pairs
            if compared_pairs is None
            else pairs.join(compared_pairs, ["low", "high"], "left_anti")
        )
        compared_pairs = (
            pairs if compared_pairs is None else compared_pairs.union(pairs)
        )
        new_edges = _confirmed(pairs.select("a", "b"), suspects, similarity)
        edges = materialize(new_edges if edges is None else new_edges.union(edges))
        labels = connected_components(edges)
        pending = members.filter("NOT is_pivot AND NOT is_last_turn").select(
            "value", "node", "n", "rest"
        )
        if pending.count() == 0:
            return labels
        lists = pending.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )


def _with_pivots(
    lists: DataFrame, similarity: SimilarityConfig, turn: int
) -> DataFrame:
    """Keep members of unfinished lists that can still match within them, adding ``is_pivot`` and ``is_last_turn``."""
    suffix_length, n = col("rest"), col("n")
    # The smaller text of a similar pair would also meet the threshold against a text of its own size.
    may_be_smaller = similarity.reached(suffix_length, 2 * n - suffix_length)
    components = lists.groupBy("value", "label").agg(
        F.count("*").alias("size"),
        F.min(when(may_be_smaller, n)).alias("least_n"),
        F.min(record(rarer=n - suffix_length, n=n, node=col("node"))).alias("typical"),
    )
    list_stats = components.groupBy("value").agg(
        F.sum("size").alias("length"),
        (F.sum("size") - F.max("size")).alias("strays"),
        F.max(struct("size", "label"))["label"].alias("largest"),
        F.min("least_n").alias("least_n"),
        F.min("typical")["node"].alias("typical"),
    )
    members = adaptive_skew_join(lists, list_stats.filter("strays > 0"), ["value"])
    members = members.filter(
        similarity.reached(suffix_length, n + col("least_n") - suffix_length)
    )
    if turn == 0:
        is_pivot = col("node") == col("typical")
        is_last_iteration = col("length") == 2
    else:
        sample_rate = float(similarity.long_list**turn) / col("strays")
        # The hash does not depend on the list, so all lists of a duplicate group sample the same pivots.
        is_sampled = xxhash64(lit(turn), "node") / 2.0**64 + 0.5 <= sample_rate
        is_pivot = (col("label") != col("largest")) & is_sampled
        is_last_iteration = sample_rate >= 1
    return members.select(
        *lists.columns,
        is_pivot.alias("is_pivot"),
        is_last_iteration.alias("is_last_turn"),
    )


def _generate_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs of member ``a`` and pivot ``b``, deduplicated across lists and regardless of order."""
    pairs = members.alias("member").join(
        members.filter("is_pivot").alias("pivot"), "value"
    )
    max_overlap = least("member.rest", "pivot.rest")
    can_match = similarity.reached(
        max_overlap, col("member.n") + col("pivot.n") - max_overlap
    )
    pair_key = least("member.node", "pivot.node").alias("low"), greatest(
        "member.node", "pivot.node"
    ).alias("high")
    candidate_pairs = pairs.filter(
        (col("member.label") != col("pivot.label")) & can_match
    )
    member = when(col("low") == col("b"), col("high")).otherwise(col("low"))
    return (
        candidate_pairs.groupBy(*pair_key)
        .agg(F.min("pivot.node").alias("b"))
        .withColumn("a", member)
    )


def _confirmed(
    pairs: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter the materialized pairs by their sketch estimate, then by exact Jaccard similarity."""
    (numerator, denominator), k, min_shared = (
        similarity.ratio,
        similarity.sketch_size,
        similarity.least_shared,
    )

    def iter_hash_arrays(values: pa.Array) -> Iterator[np.ndarray]:
        return (hash_list.values.to_numpy() for hash_list in values)

    def passes_sketch_filter(first: np.ndarray, second: np.ndarray) -> bool:
        positions = _intersection_positions(first, second)
        shared = np.count_nonzero(positions - np.arange(len(positions)) < k)
        return (
            shared >= min_shared
            or shared * denominator
            >= min(len(first) + len(second) - len(positions), k) * numerator
        )

    def iter_shingle_sets(compressed_texts: pa.Array) -> Iterator[_ShingleSet]:
        # A small cache is enough: a member is compared with its pivots consecutively, and most blocks have one pivot.
        cached_shingles = lru_cache(maxsize=3)(
            partial(_exact_shingles, shingle_words=similarity.shingle_words)
        )
        for _, texts in iter_text_batches(decompress_texts(compressed_texts)):
            hashes = iter_hash_arrays(
                _bottom_k_hashes(texts, similarity.shingle_words, keep=None).field(
                    "values"
                )
            )
            yield from (
                _ShingleSet(values, partial(cached_shingles, text))
                for values, text in zip(hashes, texts)
            )

    def is_similar(first: _ShingleSet, second: _ShingleSet) -> bool:
        def meets_threshold(shared: int, *sets: Sized) -> bool:
            return shared * denominator >= (sum(map(len, sets)) - shared) * numerator

        if not meets_threshold(
            len(_intersection_positions(first.hashes, second.hashes)),
            first.hashes,
            second.hashes,
        ):
            return False
        return meets_threshold(
            len(first.spelled() & second.spelled()), first.spelled(), second.spelled()
        )

    likely_pairs = _sifted(
        _collect_by_cell(_assign_cells(pairs), suspects, "values"),
        iter_hash_arrays,
        passes_sketch_filter,
    )
    return _sifted(
        _collect_by_cell(likely_pairs, suspects, "body"), iter_shingle_sets, is_similar
    ).drop("cell")


class _ShingleSet(NamedTuple):
    """A text's shingles, as sorted hashes for fast rejection and as lazily built word tuples for exact verification."""

    hashes: np.ndarray
    spelled: Callable[[], set]


def _assign_cells(pairs: DataFrame) -> DataFrame:
    """Assign each pair a comparison ``cell``, made up of a block of pivots and a shard of their members.

    Pivots with the same smallest neighbour mostly share their members, so they are grouped into the same blocks. One
    pivot can be paired with a third of all texts, in which case its members are split into one shard per task.
    """
    pivots = pairs.groupBy("b").agg(
        F.min(least("a", "b")).alias("family"), F.count("*").alias("n_members")
    )
    n_shards = least(
        ceil(F.max("n_members") / _BLOCK_TEXTS),
        lit(get_parallelism(pairs.sparkSession)),
    )
    pivot_groups = pivots.groupBy("family").agg(
        ceil(F.count("*") / _BLOCK_TEXTS).alias("blocks"), n_shards.alias("lanes")
    )
    block = pmod(xxhash64("b"), "blocks")
    shard = pmod(xxhash64("a"), "lanes")
    joined = salted_hot_key_join(
        pairs, adaptive_skew_join(pivots, pivot_groups, ["family"]), "b"
    )
    return joined.select(xxhash64("family", block, shard).alias("cell"), "a", "b")


def _collect_by_cell(pairs: DataFrame, suspects: DataFrame, name: str) -> DataFrame:
    """Colocate each cell's nodes with column ``name`` as ``item``: pivots first, then members with their pivot ids."""
    endpoints = array(
        record(node=col("a"), pivot=col("b")), record(node=col("b"), pivot=lit(None))
    )
    by_role = pairs.select("cell", inline(endpoints)).groupBy(
        "cell", "node", isnotnull("pivot").alias("is_member")
    )
    items = suspects.select("node", col(name).alias("item")).hint("merge")
    cell_nodes = by_role.agg(collect_list("pivot").alias("pivots")).join(items, "node")
    return colocate_by_key(
        cell_nodes, "cell", get_parallelism(pairs.sparkSession)
    ).sortWithinPartitions("cell", "is_member")


def _sifted(
    visits: DataFrame,
    opened: Callable[[pa.Array], Iterable],
    passes: Callable[..., bool],
) -> DataFrame:
    """Return the pairs that satisfy ``passes``. Each task buffers one cell's pivots and streams its members."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_items, current_cell = {}, None
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("cell", "node", "pivots"))
            matches = []
            for item, cell, node, pivots in zip(opened(batch["item"]), *columns):
                if cell != current_cell:
                    pivot_items, current_cell = {}, cell
                if not pivots:
                    pivot_items[node] = item
                matches += [
                    (cell, node, pivot)
                    for pivot in pivots
                    if passes(item, pivot_items[pivot])
                ]
            yield pa.record_batch(
                list(np.array(matches, np.int64).reshape(-1, 3).T), ["cell", "a", "b"]
            )

    return visits.mapInArrow(filter_batches, "cell long, a long, b long")


def _intersection_positions(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the positions of the values shared by two sorted sets within their sorted concatenation."""
    merged = np.sort(np.concatenate([first, second]), kind="stable")
    return np.flatnonzero(merged[1:] == merged[:-1])


def _exact_shingles(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def _bottom_k_hashes(
    texts: list[bytes], shingle_words: int, keep: int | None
) -> pa.StructArray:
    words = WordIndex([text.lower() for text in texts])
    word_hashes = words.hashes()
    shingle_hashes = mix_hash64(rolling_hash(word_hashes, shingle_words))
    shingle_counts, sketches = [], []
    for start, end in pairwise(words.firsts.tolist()):
        if end - start >= shingle_words:
            hashes = np.sort(
                shingle_hashes[start : end - shingle_words + 1].view(np.int64)
            )
            hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
        else:
            hashes = mix_hash64(
                rolling_hash(word_hashes[start:end], max(end - start, 1))
            ).view(np.int64)
        shingle_counts.append(len(hashes))
        sketches.append(hashes[:keep])
    fields = [
        pa.array(shingle_counts, pa.int32()),
        list_array(np.concatenate(sketches), map(len, sketches)),
    ]
    return pa.StructArray.from_arrays(fields, ["n", "values"])
