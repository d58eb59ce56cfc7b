import random
import re

import pytest

from sporeprint.llm.quality_rules import RULES, QualityRule, apply_quality_rules
from sporeprint.llm.queries import check_quality_rules, read_table
from sporeprint.llm.queries_sql import BASE_QUALITY_MEASURES_SQL
from sporeprint.llm.stop_words import ALL_STOP_WORDS
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    collect_by_id,
    documents,
    generate_text,
    read_parquet_rows,
    split_words,
)


def test_metrics_match_sql_and_filter_results_match_labels(spark, tables):
    result = check_quality_rules(spark, tables)
    assert_matches_sql(
        result.drop("kept", "failed_rules"), tables, BASE_QUALITY_MEASURES_SQL
    )
    rows = collect_by_id(result)
    assert not any(row.kept and row.base_failed for row in rows.values())
    labelled_rows = [
        (rows[label["doc_id"]], label["quality"])
        for label in read_parquet_rows(tables, "labels")
    ]
    correct = [
        row.kept == quality
        for row, quality in labelled_rows
        if quality is not None and not row.base_failed
    ]
    assert sum(correct) / len(correct) > 0.99


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_stop_words": sum(
            word[0].lower() + word[1:] in ALL_STOP_WORDS for word in words
        ),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": sum(map(str.isupper, text)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigrams.count(trigram) > 1
                for k in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(
            line.lstrip(" ")[:2] in ("- ", "* ", "• ") for line in lines
        ),
        "n_ellipsis_lines": sum(
            line.rstrip(" ").endswith("...") or line.endswith("…") for line in lines
        ),
    }


def test_metrics_and_filter_results_match_reference_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        *generate_text(12, 0).split(),
        "the",
        "The",
        "ÉTÉ",
        "🍄",
        "42",
        "<b>",
        "\n",
        "\n- ",
        "...\n",
        "…\n",
        "\t",
    ]
    texts = [
        " ".join(rng.choices(rng.sample(fragments, 9), k=rng.randrange(120)))
        for _ in range(300)
    ]
    rows = apply_quality_rules(documents(spark, texts)).collect()
    for row in rows:
        counts = reference_metrics(row.text)
        values = {
            rule: counts[rule.count] / denominator
            for rule in RULES
            if (denominator := counts.get(rule.per, 1))
        }
        failed_rules = [
            rule.name
            for rule, x in values.items()
            if not (rule.at_least or 0) <= x <= (rule.at_most or x)
        ]
        assert {name: row[name] for name in counts} == counts and (
            row.failed_rules,
            row.kept,
        ) == (failed_rules, not failed_rules)
    assert 0 < sum(row.kept for row in rows) < len(rows)


def test_each_rule_flags_its_quality_issue(spark):
    # The low-quality examples are synthetic.
    clean_text = generate_text(100, "good")
    lines = [generate_text(10, i) for i in range(10)]
    expected = {
        clean_text: [],
        generate_text(49, "short"): ["too_short"],
        generate_text(50, "short"): [],
        f"{clean_text} {clean_text}": ["repeated_phrases"],
        f"{clean_text} {'x' * 1000}": ["word_length"],
        clean_text.replace("k", "#"): ["symbols"],
        " ".join([clean_text, *map(str, range(40))]): ["letterless_words"],
        re.sub(r"\w{4,}", lambda match: match[0].upper(), clean_text): ["capitals"],
        re.sub(r"\b(the|of|and) ", "", clean_text): ["stop_words"],
        "\nMenu\nMenu\n".join(lines): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}..." for line in lines): ["ellipsis_lines"],
    }
    assert (
        dict(
            apply_quality_rules(documents(spark, expected))
            .select("text", "failed_rules")
            .collect()
        )
        == expected
    )


def test_repeated_phrase_and_line_counts_match_known_values(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a a a",
        "a b",
        "ab c d a bc d",
        "x\n\n \n \nx\nx \nx",
        "a b c d\nb c d e",
    ]
    actual = (
        apply_quality_rules(documents(spark, texts))
        .select("n_repeat_words", "n_dup_lines")
        .collect()
    )
    assert actual == [(6, 0), (4, 0), (0, 0), (0, 0), (0, 0), (4, 2), (6, 0)]


def test_custom_rules_compute_only_required_metrics(spark):
    docs = documents(spark, ["a b c d", "a b\nc d", None])
    result = apply_quality_rules(
        docs, [QualityRule("short_lines", "n_words", "n_lines", at_least=4)]
    )
    assert result.columns == [
        *docs.columns,
        "n_words",
        "n_lines",
        "failed_rules",
        "kept",
    ]
    assert [row.kept for row in result.collect()] == [True, False, True]
    with pytest.raises(ValueError, match="n_typos"):
        apply_quality_rules(docs, [QualityRule("typos", "n_typos", at_most=0)])


def test_plan_is_projection_only_and_splits_text_once(spark, tiny):
    plan = get_physical_plan(apply_quality_rules(read_table(spark, tiny, "documents")))
    assert (
        not re.search("Exchange|Python|Generate|Join", plan)
        and plan.count("split(") == 1
    )


def test_edge_case_rows(spark):
    rows = apply_quality_rules(make_edge_case_docs(spark)).collect()
    assert [row.n_words for row in rows] == [
        len(split_words(text)) for _, text, *_ in EDGE_CASE_ROWS
    ]
    assert [row.kept for row in rows] == [False] * 5 + [True] * 6 + [False]
    assert {(row.verdict, row["a.b"]) for row in rows} == {("mine", "mine")}
    assert apply_quality_rules(documents(spark, [])).collect() == []
