"""Tests for conversation repair. All chat turns in this file are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import spark_partition_id

from sporeprint.llm.conversations import audit_repairs, repair_conversations
from sporeprint.llm.queries import audit_conversations
from sporeprint.llm.turn_order import EditCosts
from sporeprint.workspace import create_local_df
from tests.comparison import get_physical_plan, settings
from tests.llm.corpora import (
    LONG_TEXT,
    sha256,
    read_parquet_rows,
    with_colliding_columns,
    split_words,
)

SCHEMA = "conv_id long, turn long, role string, text string"
WELL_FORMED_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")
NEW_ROLES = ("user", "assistant")


def reference_audit(rows):
    """Compute one conversation's audit from its ``(turn, role, text)`` rows by exhaustive search over edit scripts."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects = [
        (
            "blank"
            if not split_words(text)
            else (
                "duplicate"
                if (role, text) in [row[1:] for row in rows[:index]]
                else "truncated" if split_words(text)[-1][-1] not in ".!?" else None
            )
        )
        for index, (_, role, text) in enumerate(rows)
    ]

    @cache
    def find_best_script(index, role_prefix, n_inserted):
        if not VALID_PREFIX_PATTERN.fullmatch(role_prefix):
            return None
        scripts = (
            [(0, "", ())]
            if index == len(rows) and WELL_FORMED_PATTERN.fullmatch(role_prefix)
            else []
        )
        edits = [("I", 5, role, "") for role in NEW_ROLES if n_inserted < 3]
        if index < len(rows):
            edits.append(("D", 2, None, None))
            if defects[index] in (None, "truncated"):
                _, original_role, text = rows[index]
                penalty = 5 if defects[index] else 0
                edits += [
                    ("K", penalty, original_role or "?", text),
                    *(("R", penalty + 1, role, text) for role in NEW_ROLES),
                ]
        for edit, cost, role, text in edits:
            next_prefix = (role_prefix + (role or "")[:1]).replace("uaua", "ua")
            if rest := find_best_script(
                index + (edit != "I"), next_prefix, (n_inserted + 1) * (edit == "I")
            ):
                scripts.append(
                    (
                        cost + rest[0],
                        edit + rest[1],
                        ((f"{role}:{text}",) if role else ()) + rest[2],
                    )
                )
        return min(scripts, default=None)

    for index in reversed(range(len(rows))):
        find_best_script(index, "", 0), find_best_script(index, "s", 0)
    cost, audit, lines = find_best_script(0, "", 0)
    turns = {turn for turn, *_ in rows} - {None}
    n_gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_illegal = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    return (
        n_gaps,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        n_illegal,
        cost,
        audit,
        sha256("\n".join(lines)),
    )


def expected_audits(rows):
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return {conv_id: reference_audit(turns) for conv_id, turns in conversations.items()}


def collect_audits(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def generate_random_rows(sizes, seed):
    rng = random.Random(seed)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "usher", "", None]
    endings = [".", "!", "? \n", ".", "", "é", ". "]
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * size)]),
            rng.choice(roles),
            rng.choice(
                [
                    None,
                    " \t",
                    *[f"line {rng.randrange(size)}{rng.choice(endings)}"] * 12,
                ]
            ),
        )
        for conv_id, size in sizes.items()
        for _ in range(size)
    ]


def test_solver_matches_exhaustive_search_on_all_short_shapes():
    for shape in (
        "".join(codes)
        for length in range(5)
        for codes in product("suaoSUA-", repeat=length)
    ):
        texts = (
            "" if code == "-" else f"{index}" + "." * code.islower()
            for index, code in enumerate(shape)
        )
        *_, cost, audit, _ = reference_audit(zip(range(4), shape.lower(), texts))
        assert EditCosts().cheapest_edits(shape)[:2] == (audit, cost), shape


def test_solver_keeps_only_sqrt_n_vectors_in_memory(monkeypatch):
    class TrackedList(list):
        alive = most = 0

        def __init__(self, values):
            super().__init__(values)
            TrackedList.alive += 1
            TrackedList.most = max(TrackedList.most, TrackedList.alive)

        def __del__(self):
            TrackedList.alive -= 1

    original_before_row = EditCosts._before_row
    monkeypatch.setattr(
        EditCosts, "_before_row", lambda *args: TrackedList(original_before_row(*args))
    )
    assert EditCosts().cheapest_edits("ua" * 5000).audit == "K" * 10_000
    assert 100 <= TrackedList.most <= 210


def test_sample_conversations_match_reference(spark, tables):
    rows = [tuple(row.values()) for row in read_parquet_rows(tables, "conversations")]
    assert collect_audits(audit_conversations(spark, tables)) == expected_audits(rows)


@pytest.mark.parametrize("part_rows", [1024, 3])
def test_random_conversations_match_reference_regardless_of_part_size(spark, part_rows):
    rows = generate_random_rows(
        {conv_id: 1 + conv_id % 9 for conv_id in range(300)} | {None: 40, -1: 250},
        seed=1,
    )
    rows += [(-2, turn, "user", "") for turn in range(8)] + [
        (-2, 9, "user", "Last."),
        (-2, 10, "user", "Word."),
    ]
    repaired = repair_conversations(
        create_local_df(spark, rows, SCHEMA), part_rows=part_rows
    )
    assert collect_audits(audit_repairs(repaired)) == expected_audits(rows)


def test_repair_with_default_and_custom_edit_costs(spark):
    turns = [
        (0, "system", "Help."),
        (1, "user", "Hi!"),
        (2, "user", "Hi!"),
        (5, "user", "Hello."),
        (6, "user", "So?"),
    ]
    df = create_local_df(spark, [(7, *turn) for turn in turns], SCHEMA)
    (default,) = repair_conversations(df).collect()
    assert (
        default.audit,
        default.cost,
        default.gaps,
        default.duplicate,
        default.illegal,
    ) == ("KDDKR", 5, 2, 1, 3)
    assert default.turns == [turns[0], turns[3], (6, "assistant", "So?")]
    (custom,) = repair_conversations(
        df, EditCosts(rerole=9, delete=9, insert=1)
    ).collect()
    assert (custom.audit, custom.cost) == ("KKDIKIKI", 12)
    assert custom.turns[:4] == [turns[0], turns[1], (None, "assistant", ""), turns[3]]
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


def test_skewed_conversation_is_spread_across_partitions(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id < 10000, -1, id DIV 4) AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "if(id BETWEEN 5000 AND 9999, 'Again.', concat(id, '.')) AS text",
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        hot_key_df = repair_conversations(df, part_rows=16).filter("conv_id = -1")
        parts = hot_key_df.select(
            spark_partition_id().alias("task"), "part", "audit"
        ).collect()
    assert len(parts) == 100 and len({part.task for part in parts}) >= 6
    assert (
        "".join(part.audit for part in sorted(parts, key=lambda part: part.part))
        == "K" * 5002 + "D" * 4998
    )


def test_short_conversations_shuffle_once_and_pass_no_text_to_udf(spark):
    plan = get_physical_plan(
        repair_conversations(
            create_local_df(spark, generate_random_rows({1: 5, 2: 5}, seed=0), SCHEMA)
        )
    )
    (udf_node,) = re.findall("ArrowEvalPython.*", plan)
    assert plan.count("Exchange") == 1 and "text" not in udf_node


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None,) * 4,
        (1, 0, "user", LONG_TEXT + "."),
        (1, 1, "assistant", "🍄\x00!"),
    ]
    rows += [(2, 2**63 - 1, "user", ".")] * 3
    audits = audit_repairs(
        repair_conversations(
            with_colliding_columns(create_local_df(spark, rows, SCHEMA))
        )
    )
    assert collect_audits(audits) == expected_audits(rows)
    assert (
        audit_repairs(
            repair_conversations(create_local_df(spark, [], SCHEMA))
        ).collect()
        == []
    )
