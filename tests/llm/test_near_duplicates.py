import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from sporeprint.llm import near_duplicates
from sporeprint.llm.components import connected_components
from sporeprint.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from sporeprint.llm.queries import find_near_duplicates
from sporeprint.workspace import create_local_df
from tests.comparison import settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SKEW_JOIN_CONF,
    make_edge_case_docs,
    documents,
    generate_text,
    read_parquet_rows,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_duplicates_brute_force(texts_by_id):
    """Return the expected (doc_id, n_shingles, component_id, kept) rows using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts_by_id.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n_shared in overlaps
        if n_shared
        and 4 * n_shared >= 3 * (len(shingles[a]) + len(shingles[b]) - n_shared)
    ]
    return sorted(
        (node, len(shingles[node]), min_id, node == min_id)
        for node, min_id in reference_connected_components(shingles, edges).items()
    )


def collect_duplicate_groups(spark, texts, similarity=SimilarityConfig()):
    result = group_near_duplicates(documents(spark, texts), similarity)
    return sorted(
        result.select("doc_id", "n_shingles", "component_id", "kept").collect()
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def test_groups_match_brute_force(spark, tables):
    expected = find_duplicates_brute_force(
        {doc["doc_id"]: doc["text"] for doc in read_parquet_rows(tables)}
    )
    assert sorted(find_near_duplicates(spark, tables).collect()) == expected


def test_threshold_transitivity_case_folding_and_short_texts(spark):
    words = [f"w{i}" for i in range(400)]
    spans = [(0, 104), (0, 79), (200, 304), (200, 278), (10, 114), (20, 124), (30, 134)]
    texts = [" ".join(words[start:end]) for start, end in spans] + [
        "One  TWO",
        "one\ntwo",
        "two one",
        "É",
        "é",
        "",
        "",
    ]
    assert [row.component_id for row in collect_duplicate_groups(spark, texts)] == [
        0,
        0,
        2,
        3,
        0,
        0,
        0,
        7,
        7,
        9,
        10,
        11,
        12,
        13,
    ]


@pytest.mark.parametrize("long_list", [6, 32])
def test_clusters_near_threshold_match_brute_force(spark, long_list):
    rng, texts = random.Random(long_list), []
    for cluster_id, length in enumerate([12, 40, 70, 150, 400]):
        variants = [generate_text(length, cluster_id)]
        for _ in range(50):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(1, 1 + length // 25), rng
                )
            )
        texts += variants
    texts += [
        f"{generate_text(rng.randint(1, 30), f'own {i}')} {generate_text(60, 'notice')}"
        for i in range(80)
    ]
    rng.shuffle(texts)
    expected = find_duplicates_brute_force(dict(enumerate(texts)))
    assert 50 < sum(kept for *_, kept in expected) < 250
    assert (
        collect_duplicate_groups(spark, texts, SimilarityConfig(long_list=long_list))
        == expected
    )


def test_large_clusters_and_shared_boilerplate_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    base_text = generate_text(150, "base")
    pair_counts = []
    texts = [apply_random_edits(base_text, 2, rng) for _ in range(800)] + [
        generate_text(80, "copy")
    ] * 800
    texts += [
        f"{generate_text(40, i)} {generate_text(80, 'notice')}" for i in range(800)
    ]
    original_confirmed = near_duplicates._confirmed

    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", record_pair_count)
    component_sizes = Counter(
        row.component_id for row in collect_duplicate_groups(spark, texts)
    )
    assert Counter(component_sizes.values()) == {800: 2, 1: 800}
    assert sum(pair_counts) < 10 * 800


def test_skewed_pivot_is_spread_across_partitions_without_aqe(spark):
    pairs = spark.range(1, 6401).selectExpr("id AS a", "0L AS b")
    candidates = spark.range(6401).selectExpr("id AS node", "string(id) AS body")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, SKEW_JOIN_CONF | no_aqe_conf):
        cell_items = near_duplicates._collect_by_cell(
            near_duplicates._assign_cells(pairs), candidates, "body"
        )
        rows = cell_items.withColumn("task", spark_partition_id()).collect()
    pivots = {row.cell: row.item for row in rows if not row.is_member}
    actual_pairs = sorted(
        (row.node, row.item, pivots[row.cell]) for row in rows if row.pivots == [0]
    )
    assert actual_pairs == [(a, str(a), "0") for a in range(1, 6401)]
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5


def test_templated_documents_avoid_repeat_comparisons_and_per_pair_text_shuffle(
    spark, monkeypatch
):
    rng = random.Random(0)
    template = generate_text(200, "template")
    compared_pairs = []
    shuffled_row_counts = []
    original_confirmed = near_duplicates._confirmed
    original_sifted = near_duplicates._sifted

    def record_pairs(pairs, *args):
        compared_pairs.extend(frozenset(pair) for pair in pairs.collect())
        return original_confirmed(pairs, *args)

    def record_shuffled_row_count(cell_items, *args):
        shuffled_row_counts.append(cell_items.count())
        return original_sifted(cell_items, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", record_pairs)
    monkeypatch.setattr(near_duplicates, "_sifted", record_shuffled_row_count)
    texts = [apply_random_edits(template, 4, rng) for _ in range(900)]
    assert collect_duplicate_groups(spark, texts) == find_duplicates_brute_force(
        dict(enumerate(texts))
    )
    assert (
        len(set(compared_pairs))
        == len(compared_pairs)
        > 15 * sum(shuffled_row_counts[1::2])
    )


def test_connected_components_merges_chains_and_hubs_across_tasks(spark):
    nodes = random.Random(0).sample(range(-1000, 1000), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[201:300]),
    ]
    edges += [*zip(nodes[300::2], nodes[301::2]), (nodes[0], nodes[0]), edges[0]]
    with settings(spark, SKEW_JOIN_CONF):
        labels = connected_components(
            create_local_df(spark, edges, "a long, b long"), links_per_task=40
        ).collect()
    components = defaultdict(list)
    for node, label in labels:
        components[label].append(node)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted((node, min(components[label])) for node, label in labels) == sorted(
        expected.items()
    )
    assert all(label in component for label, component in components.items())


def test_rejects_sketch_size_too_small_for_miss_rate():
    assert (
        SimilarityConfig().least_shared,
        SimilarityConfig(threshold=1).least_shared,
    ) == (25, 64)
    with pytest.raises(ValueError, match="miss rate"):
        SimilarityConfig(sketch_size=8)


def test_edge_case_rows(spark):
    docs = make_edge_case_docs(spark)
    rows = group_near_duplicates(docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row.kept is True and row.component_id == row.doc_id for row in rows
    )
    assert sorted(drop_near_duplicates(docs).collect(), key=str) == sorted(
        set(docs.collect()), key=str
    )
    assert collect_duplicate_groups(spark, []) == []
