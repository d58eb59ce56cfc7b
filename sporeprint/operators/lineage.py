"""Resolve the lineage of runs that were resumed from other runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, isnotnull, isnull

from sporeprint.operators.joins import salted_hot_key_join
from sporeprint.workspace import materialize


def resolve_root_paths(nodes: DataFrame) -> DataFrame:
    """Return each node's ``root`` and the '/'-separated ``path`` of names from it, given ``id``, ``parent`` and ``name``.

    Nodes whose ancestry has a missing parent or a cycle are dropped. Each join doubles the distance covered
    (pointer jumping), so a chain of a million nodes takes twenty joins. Iteration stops once a join resolves
    no new nodes, since the remaining ones can never reach a root.
    """
    paths = nodes.select(
        "id", col("id").alias("root"), "parent", col("name").alias("path")
    )
    n_resolved = None
    while True:
        ancestors = paths.toDF("parent", "upper_root", "upper_parent", "upper_path")
        extended_paths = salted_hot_key_join(
            paths.filter(isnotnull("parent")), ancestors, "parent"
        ).select(
            "id", "upper_root", "upper_parent", concat_ws("/", "upper_path", "path")
        )
        paths = materialize(paths.filter(isnull("parent")).union(extended_paths))
        prev_n_resolved = n_resolved
        n_resolved, n_unresolved = paths.agg(
            count_if(isnull("parent")), count("parent")
        ).first()
        if n_unresolved == 0 or n_resolved == prev_n_resolved:
            return paths.filter(isnull("parent")).drop("parent")
