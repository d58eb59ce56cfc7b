"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from sporeprint.operators.joins import adaptive_skew_join
from sporeprint.workspace import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return a component ``label`` for every ``node`` in a materialized edge list with long columns ``a`` and ``b``.

    Two nodes get the same label if and only if they are connected. The label is one of the component's nodes.

    The graph is reduced by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): each node is mapped to the minimum
    of itself and its neighbours under a new random order in each round. This removes a constant fraction of the nodes,
    even on long chains, and needs only aggregations and joins that can handle skew from high-degree nodes. Once at
    most ``links_per_task`` edges remain, a single task finishes with union-find.
    """
    contractions: list[DataFrame] = []
    while edges.count() > links_per_task:
        pairs = array(
            *(
                struct(col(x).alias("node"), col(y).alias("other"))
                for x in "ab"
                for y in "ab"
            )
        )
        min_neighbour = min_by("other", xxhash64(lit(len(contractions)), "other"))
        contractions.append(
            materialize(
                edges.select(inline(pairs))
                .groupBy("node")
                .agg(min_neighbour.alias("label"))
            )
        )
        for endpoint in "ab":
            mapping = adaptive_skew_join(
                edges, contractions[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = mapping.withColumn(endpoint, col("label")).drop("label")
        canonical_edges = edges.filter("a <> b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.distinct())

    labels = materialize(
        edges.select("a", "b")
        .coalesce(1)
        .mapInArrow(_union_find, "node long, label long")
    )
    for mapping in reversed(contractions):
        joined = adaptive_skew_join(
            mapping, labels.toDF("label", "root"), ["label"], "left"
        )
        labels = materialize(
            joined.select("node", coalesce("root", "label").alias("label"))
        )
    return labels


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorised union-find: attach each edge's higher root to its lower root, compress paths, and repeat."""
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([batch[endpoint].to_numpy() for endpoint in "ab"] for batch in batches),
        ]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges.reshape(2, -1)[:, np.not_equal(*edges.reshape(2, -1))]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})
