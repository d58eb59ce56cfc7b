import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from sporeprint.llm.periodic_runs import collapse_periodic_runs
from sporeprint.llm.queries import find_periodic_runs, periodic_run_report
from sporeprint.llm.suffix_index import NOT_FOUND, WaveletTree
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    collect_by_id,
    documents,
    generate_text,
    sha256,
    read_parquet_rows,
    split_words,
)


def find_runs_brute_force(words, min_repeats=4, min_words=6):
    """Return (start, length, period) runs by checking every period at every word position."""
    _, word_ids = np.unique(np.array(words, object), return_inverse=True)
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        ).tolist()
        for start, end in zip(boundaries[0::2], boundaries[1::2]):
            if end + period - start >= max(min_words, min_repeats * period):
                periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def remove_repeated_runs(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_positions]


def expected_report(words):
    runs = find_runs_brute_force(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    kept_words = remove_repeated_runs(words, runs)
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        sha256(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        sha256(" ".join(kept_words)),
        len(words),
        len(words) - len(kept_words),
    )


def generate_nested_repeats(rng, depth):
    """Generate nested repeats with partial periods at the ends, so block positions form long arithmetic progressions."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(0, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ] + generate_nested_repeats(rng, 0)
    return (unit * 9)[rng.randint(0, len(unit)) : rng.randint(len(unit), 9 * len(unit))]


def test_range_successor_matches_linear_scan():
    rng = np.random.default_rng(0)
    for size in (1, 2, 7, 64, 300):
        values = rng.permutation(size).astype(np.int32)
        (low, high), min_values = np.sort(
            rng.integers(size + 1, size=(2, 400)), axis=0
        ), rng.integers(size + 1, size=400)
        expected = [
            min((v for v in values[a:b] if v >= x), default=NOT_FOUND)
            for a, b, x in zip(low, high, min_values)
        ]
        assert WaveletTree(values).successor(low, high, min_values).tolist() == expected


@pytest.mark.parametrize(("min_repeats", "min_words"), [(4, 6), (3, 1)])
def test_runs_match_brute_force(spark, min_repeats, min_words):
    rng = random.Random(min_repeats)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 1000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    sequences = [
        *product("ab", repeat=12),
        *fibonacci,
        *(generate_nested_repeats(rng, 1 + i % 3) for i in range(900)),
    ]
    sequences += [
        ("a" * gap + "b") * 4 + "a" * tail
        for gap in range(40)
        for tail in (0, 1, gap + 3)
    ]
    docs = documents(spark, map(" ".join, sequences))
    rows = collect_by_id(
        collapse_periodic_runs(docs, min_repeats=min_repeats, min_words=min_words)
    )
    for doc_id, words in enumerate(map(list, sequences)):
        runs = find_runs_brute_force(words, min_repeats, min_words)
        assert (rows[doc_id].runs, rows[doc_id].text.split()) == (
            runs,
            remove_repeated_runs(words, runs),
        )


def test_report_matches_reference_on_sample_documents(spark, tiny):
    rows = collect_by_id(find_periodic_runs(spark, tiny))
    assert {doc_id: row[1:] for doc_id, row in rows.items()} == {
        doc["doc_id"]: expected_report(split_words(doc["text"]))
        for doc in read_parquet_rows(tiny)
    }


def test_report_selects_most_repeated_run_and_breaks_ties_by_position(spark):
    texts = ["a b " * 6 + "c " * 6, "x " * 6 + "a b c " * 6 + "a", None]
    rows = sorted(periodic_run_report(documents(spark, texts)).collect())
    assert [row[1:6] for row in rows] == [
        (2, 0, 12, 2, 6000),
        (2, 6, 19, 3, 6333),
        (0, None, None, None, None),
    ]
    assert [row[1:] for row in rows] == [
        expected_report(split_words(text)) for text in texts
    ]


def test_collapse_preserves_whitespace_and_avoids_shuffle(spark):
    result = collapse_periodic_runs(
        documents(
            spark, [" Go\tné 🍄  né\n🍄 né 🍄 né 🍄\n\nend. ", "ha Ha ha ha ha ha ha"]
        )
    )
    assert [row.text for row in sorted(result.collect())] == [
        " Go\tné 🍄\n\nend. ",
        "ha Ha ha ha ha ha ha",
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_finds_very_long_periods_and_runs(spark):
    texts = ["start " + (generate_text(30_001, "unit") + " stop ") * 4, "la " * 200_000]
    first, second = sorted(collapse_periodic_runs(documents(spark, texts)).collect())
    assert (1, 4 * 30_002, 30_002) in first.runs and first.text.count("stop") == 1
    assert (second.runs, second.text) == ([(0, 200_000, 1)], "la ")


def test_edge_case_rows(spark):
    result = collapse_periodic_runs(make_edge_case_docs(spark))
    rows = result.select(
        "doc_id", "text", "n_words", "n_dropped", "runs", "value"
    ).collect()
    expected = [
        (doc_id, text, len(split_words(text)), 0, [], "mine")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert collapse_periodic_runs(documents(spark, [])).collect() == []
    assert [
        row.runs for row in collapse_periodic_runs(documents(spark, [None])).collect()
    ] == [[]]
    with pytest.raises(ValueError, match="three periods"):
        collapse_periodic_runs(result, min_repeats=2)
