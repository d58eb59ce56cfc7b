from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from sporeprint.functions.randomness import draw
from sporeprint.llm.flow import compute_capped_targets, solve_min_cost_flow
from sporeprint.llm.mixing import plan_mix
from sporeprint.llm.queries import mix_sources, source_weights
from sporeprint.llm.queries_sql import DOCUMENT_AND_SOURCE_SIZES_SQL
from sporeprint.workspace import create_local_df
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    collect_by_id,
    documents,
    generate_text,
    read_parquet_rows,
    table,
    split_words,
)

GROUPS = [group for size in (1, 2, 3) for group in combinations("abc", size)]


def assert_targets_are_met(spark, data_dir):
    result = mix_sources(spark, data_dir)
    assert_matches_sql(
        result.select("doc_id", "size", "source_size"),
        data_dir,
        DOCUMENT_AND_SOURCE_SIZES_SQL,
    )
    rows = collect_by_id(result)
    sampled_words = Counter()
    partial_doc_counts = Counter()
    targets = {}
    for doc in read_parquet_rows(data_dir):
        row = rows[doc["doc_id"]]
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[doc["source"]] += row.taken
        partial_doc_counts[doc["source"]] += row.taken != row.copies * row.size
        targets[doc["source"]] = row.target
    assert (
        sampled_words == pytest.approx(targets, rel=0.0105)
        and max(partial_doc_counts.values()) <= 1
    )
    assert sum(targets.values()) == pytest.approx(
        sum(row.size for row in rows.values())
    )
    return targets


def test_sources_meet_targets_within_tolerance(spark, tables):
    targets = assert_targets_are_met(spark, tables)
    assert targets["src1"] == pytest.approx(2 * targets["src10"])


def test_small_sources_meet_targets_within_tolerance(spark, tiny):
    assert_targets_are_met(spark, tiny)


def test_single_document_source_is_truncated_to_target(spark):
    book = " " + generate_text(3000, "book").replace(" the ", "\nthe  ")
    mix = plan_mix(
        table(
            spark, [(1, book, "en", "a"), (2, generate_text(1500, "web"), "en", "b")]
        ),
        {"a": 1, "b": 3},
    )
    assert sorted(mix.counts().select("id", "copies", "taken").collect()) == [
        (1, 0, 1125),
        (2, 2, 3375),
    ]
    rows = sorted(mix.documents().collect())
    assert [len(split_words(row.text)) for row in rows] == [
        1125,
        375,
        1500,
        1500,
    ] and book.startswith(rows[0].text)


def test_targets_are_met_with_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, generate_text(20 + i % 50, i), "en", "abc"[i % 3]) for i in range(900)
    ]
    mix = plan_mix(
        table(spark, rows + [(7, generate_text(200, "copied"), "en", "d")] * 300),
        source_weights,
    )
    sampled_words = Counter()
    for row in mix.documents().collect():
        sampled_words[row.source] += len(split_words(row.text))
    assert (
        sampled_words
        == dict(mix.counts().groupBy("source").sum("taken").collect())
        == pytest.approx(mix.targets, rel=0.01)
    )


def test_sampling_matches_greedy_reference_in_seeded_order(spark):
    docs = documents(spark, ["w " * (1 + i % 90) for i in range(1000)])
    random_keys = docs.select(draw("mix", 0, "doc_id", "text"), "doc_id").collect()
    mix = plan_mix(docs, {"web": 1}, share=0.37, tolerance=0)
    n_buckets = 1000 // 128 + 1
    remaining = round(mix.targets["web"])
    cutoff_bucket = n_buckets
    expected = Counter()
    skipped = []
    for bucket, key, doc_id in sorted(
        (key % n_buckets, key, doc_id) for key, doc_id in random_keys
    ):
        if bucket <= cutoff_bucket and (size := 1 + doc_id % 90) <= remaining:
            expected[doc_id], remaining = size, remaining - size
        elif bucket <= cutoff_bucket:
            cutoff_bucket = bucket
            skipped.append((size, key, doc_id))
    expected[min(skipped)[2]] = remaining
    assert +Counter(dict(mix.counts().select("id", "taken").collect())) == +expected


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    weights = {"a": 5, "b": 2, "c": 1, None: 1, "empty": 5}
    caps = {"a": 10, "b": 30, "c": 900, None: 900, "empty": 0, "unweighted": 50}
    assert compute_capped_targets(100, weights, caps) == {
        "a": 10,
        "b": 30,
        "c": 30,
        None: 30,
        "empty": 0,
        "unweighted": 0,
    }


@hypothesis_settings(max_examples=150, deadline=None)
@given(
    groups=st.lists(st.sampled_from(GROUPS), min_size=1, max_size=4, unique=True),
    quotas=st.fixed_dictionaries({source: st.integers(0, 6) for source in "abc"}),
)
def test_solver_finds_min_cost_max_flow(groups, quotas):
    def is_feasible(group_flows):
        subset_flow = lambda sources: sum(
            amount
            for group, amount in zip(groups, group_flows)
            if set(group) <= set(sources)
        )
        return all(
            subset_flow(sources) <= sum(quotas[source] for source in sources)
            for sources in GROUPS
        )

    def objective(group_flows):
        return sum(group_flows), -sum(amount**2 for amount in group_flows)

    routes = solve_min_cost_flow(
        dict.fromkeys(groups, 2), quotas, max_passes=2, steps_per_pass=2
    )
    for source, supply in routes.items():
        assert supply.total() <= quotas[source] and all(
            source in group for group in supply
        )
    group_flows = [sum(supply[group] for supply in routes.values()) for group in groups]
    assert objective(group_flows) == max(
        map(objective, filter(is_feasible, product(range(5), repeat=len(groups))))
    )


def test_shared_documents_are_assigned_to_avoid_oversampling(spark):
    memberships = (
        [["code"]] * 10
        + [["web", "code"]] * 20
        + [["code", "web", "web"]] * 20
        + [["web"]] * 50
    )
    rows = [
        (doc_id, "two words", sources) for doc_id, sources in enumerate(memberships)
    ]
    mix = plan_mix(
        create_local_df(spark, rows, "doc_id long, text string, source array<string>"),
        {"code": 1, "web": 1},
    )
    assert mix.routes == {
        "code": {("code",): 20, ("code", "web"): 80},
        "web": {("web",): 100},
    }
    assert {row.copies for row in mix.counts().collect()} == {1}


def test_sampling_depends_on_seed_not_partitioning_and_avoids_shuffle(spark):
    rows = [
        (i, "w " * (1 + i % 7), "en", "rare" if i % 4 == 0 else "hot")
        for i in range(3000)
    ]
    docs = table(spark, rows)
    weights = {"hot": 1, "rare": 1.4}
    mix = plan_mix(docs, weights)
    mixed_docs = mix.documents()
    copies = Counter(row.doc_id for row in mixed_docs.collect())
    assert "ShuffleQueryStage" not in get_physical_plan(mixed_docs)
    assert copies == +Counter(
        dict(
            plan_mix(docs.repartition(7), weights)
            .counts()
            .select("id", "copies")
            .collect()
        )
    )
    assert copies != Counter(
        row.doc_id for row in plan_mix(docs, weights, seed=1).documents().collect()
    )
    assert dict(mix.counts().groupBy("source").sum("taken").collect()) == pytest.approx(
        mix.targets, abs=4
    )


def test_rejects_too_many_memberships(spark):
    with pytest.raises(ValueError, match="max_memberships"):
        plan_mix(make_edge_case_docs(spark), source_weights, max_memberships=2)


def test_edge_case_rows(spark):
    mix = plan_mix(make_edge_case_docs(spark), source_weights)
    assert list(mix.targets) == ["books", "web", None]
    assert (mix.targets["web"], mix.targets[None]) == (3 * mix.source_sizes["web"], 0)
    assert mix.counts().count() == len(EDGE_CASE_ROWS)
    mixed_docs = mix.documents()
    assert mixed_docs.columns == make_edge_case_docs(spark).columns
    copies = Counter(row.doc_id for row in mixed_docs.collect() if row.copies == "mine")
    assert (copies[7], copies[None], copies[1]) == (6, 3, 0)
    assert plan_mix(documents(spark, []), source_weights).documents().collect() == []
