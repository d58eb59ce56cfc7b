import random
from collections import Counter

import pytest

from sporeprint.llm import repeats
from sporeprint.llm.queries import dedup_substrings
from sporeprint.llm.queries_sql import NON_REPEATED_WORDS_SQL
from sporeprint.llm.repeats import remove_repeats
from tests.comparison import assert_matches_sql, settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SKEW_JOIN_CONF,
    make_edge_case_docs,
    documents,
    generate_text,
    split_words,
)


def remove_repeats_brute_force(texts, width):
    split = [split_words(text) for text in texts]
    windows = [
        [tuple(words[at : at + width]) for at in range(len(words) - width + 1)]
        for words in split
    ]
    counts = Counter(window for listed in windows for window in listed)
    gone = [
        {
            at + k
            for at, found in enumerate(row)
            if counts[found] > 1
            for k in range(width)
        }
        for row in windows
    ]
    return [
        [word for at, word in enumerate(words) if at not in lost]
        for words, lost in zip(split, gone)
    ]


def test_the_result_matches_the_sql(spark, tables):
    assert_matches_sql(dedup_substrings(spark, tables), tables, NON_REPEATED_WORDS_SQL)


@pytest.mark.parametrize(
    ("anchor_words", "max_group"), [(3, 100_000), (3, 1), (6, 8), (9, 3)]
)
def test_dense_repeats_match_counting_in_groups_of_any_size(
    spark, anchor_words, max_group
):
    draw = random.Random(anchor_words)
    texts = [
        " ".join(draw.choices("abc", [5, 3, 2], k=draw.randrange(60)))
        for _ in range(120)
    ]
    with settings(spark, SKEW_JOIN_CONF):
        result = remove_repeats(
            documents(spark, texts),
            min_words=9,
            anchor_words=anchor_words,
            max_group=max_group,
        )
        rows = sorted(result.collect())
    assert [split_words(row.text) for row in rows] == remove_repeats_brute_force(
        texts, 9
    )
    assert (
        0.2
        < sum(row.n_removed for row in rows) / sum(row.n_words for row in rows)
        < 0.9
    )


def test_the_seeds_of_a_common_phrase_are_extended_in_bounded_groups(
    spark, monkeypatch
):
    phrase = generate_text(30, "phrase")
    extend = repeats._extend_group

    def bounded(group, min_words):
        if len(group["seeds"]) > 100:
            raise MemoryError("too many seeds in one place")
        return extend(group, min_words)

    bounded.__module__ = repeats.__name__
    monkeypatch.setattr(repeats, "_extend_group", bounded)
    texts = [
        f"own{i} {generate_text(3, i % 700)} {phrase} {generate_text(3, i % 11)} end{i}"
        for i in range(1500)
    ]
    texts += [f"first {texts[5][5:]}", "la " * 20_000]
    rows = sorted(remove_repeats(documents(spark, texts), max_group=50).collect())
    assert [split_words(row.text) for row in rows] == remove_repeats_brute_force(
        texts, 35
    )
    assert rows[5].n_removed and 0 < sum(row.n_removed == 0 for row in rows)


def test_repeats_are_maximal_and_other_text_keeps_its_spacing(spark):
    long = generate_text(80, "long")
    exact = generate_text(35, "exact")
    short = generate_text(34, "short")
    texts = [
        f"A  b\n{long} c\td {short} e",
        f"F {long.replace(' ', chr(10))} g {short} h",
        f"{exact} between {exact}",
        long.upper(),
        "again " * 36,
        "anew " * 35,
    ]
    rows = sorted(remove_repeats(documents(spark, texts)).collect())
    assert [row.repeats for row in rows] == [
        [(2, 82)],
        [(1, 81)],
        [(0, 35), (36, 71)],
        [],
        [(0, 36)],
        [],
    ]
    assert rows[0].text == f"A  b\nc\td {short} e"


def test_awkward_rows(spark):
    found = Counter(
        row[:4] for row in remove_repeats(make_edge_case_docs(spark)).collect()
    )
    expected = [
        (
            (7, "", 60, 60)
            if doc_id == 7
            else (doc_id, text or "", len(split_words(text)), 0)
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert found == Counter(expected)
    assert remove_repeats(documents(spark, [])).collect() == []
