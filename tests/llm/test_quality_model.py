import math
import re
from itertools import pairwise

import numpy as np
import pytest

from sporeprint.llm.additive_model import fit_additive_model
from sporeprint.llm.quality_model import (
    FEATURES,
    extract_text_features,
    train_quality_model,
)
from sporeprint.llm.queries import fit_quality_model, score_quality
from sporeprint.llm.stop_words import ALL_STOP_WORDS
from sporeprint.workspace import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    collect_by_id,
    documents,
    assign_fold,
    generate_text,
    read_parquet_rows,
    copy_with_modified_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_label_of_held_out_documents(spark, tables):
    rows = collect_by_id(score_quality(spark, tables))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    for quality in (0, 1):
        class_rows = [
            rows[label["doc_id"]]
            for label in read_parquet_rows(tables, "labels")
            if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            > 0.93
        )


def test_held_out_labels_do_not_affect_scores(spark, tiny, tmp_path):
    def flip_held_out_label(row):
        return (
            {"quality": 1 - row["quality"]}
            if assign_fold(row["doc_id"], 3) == 1
            else {}
        )

    rows = collect_by_id(score_quality(spark, tiny))
    assert all(
        row.held_out == (assign_fold(doc_id, 3) == 1) for doc_id, row in rows.items()
    )
    assert (
        collect_by_id(
            score_quality(
                spark,
                copy_with_modified_rows(tiny, tmp_path, "labels", flip_held_out_label),
            )
        )
        == rows
    )


def reference_features(text):
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    n = max(len(words), 1)
    char_classes = (
        rb"[a-z]",
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,;:?]",
        rb"[!#$%&*+/<=>@\\^_`{|}~]",
        rb"[\x80-\xff]",
    )
    return [
        *(
            len(re.findall(char_class, text)) / max(sum(map(len, words)), 1)
            for char_class in char_classes
        ),
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        np.log1p(len(words) / max(len(lines), 1)),
        sum(len(word) == 1 for word in words) / n,
        sum(word.decode() in ALL_STOP_WORDS for word in words) / n,
        sum(a == b for a, b in pairwise(words)) / n,
        1 - (len(words) - len(set(words))) / n,
        (len(trigrams) - len(set(trigrams))) / n,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]


def test_scores_match_model_contributions_on_reference_features(spark, tiny):
    model = fit_quality_model(spark, tiny).model
    rows = collect_by_id(score_quality(spark, tiny))
    for doc in read_parquet_rows(tiny):
        contributions = model.contributions(
            np.array([reference_features(doc["text"].encode())])
        )
        assert rows[doc["doc_id"]].score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - contributions.sum()))
        )


def test_pairwise_interaction_learns_xor():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)
    main_effects_model, interaction_model = (
        fit_additive_model(features[:3000], labels[:3000], n_pairs=n) for n in (0, 1)
    )
    accuracies = [
        np.mean((m.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for m in (main_effects_model, interaction_model)
    ]
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95
    assert list(interaction_model.tables)[-1] == (1, 3)


def test_fits_non_monotonic_shape_function():
    values = np.linspace(0, 1, 500)[:, None]
    model = fit_additive_model(values, (np.abs(values[:, 0] - 0.5) < 0.2).astype(float))
    probabilities = model.probabilities(
        np.array([[-9], [0.25], [0.35], [0.65], [0.75], [9]])
    )
    assert probabilities.round().tolist() == [0, 0, 1, 1, 0, 0]


def test_features_match_known_values_regardless_of_batch():
    text = b"the cat cat sat\nthe cat cat sat\nB #"
    single, batched = (
        extract_text_features([text])[0],
        extract_text_features([b"the cat cat", b"", text, b"# the"])[2],
    )
    expected = {
        "stop_words": 0.2,
        "stutters": 0.2,
        "distinct_words": 0.5,
        "repeated_phrases": 0.2,
    }
    expected |= {
        "repeated_lines": 1 / 3,
        "one_byte_words": 0.2,
        "capitals": 1 / 26,
        "word_length": 2.6,
    }
    assert {name: single[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert single.tolist() == batched.tolist()


def test_trains_on_sample_and_explains_rejections(spark):
    # Every second text is a synthetic low-quality example.
    texts = [
        generate_text(80, i).upper() if i % 2 else generate_text(80, i)
        for i in range(200)
    ]
    docs = documents(spark, texts)
    labels = create_local_df(
        spark, [(n, 1 - n % 2) for n in range(5000)], LABELS_SCHEMA
    )
    model = train_quality_model(docs, labels, sample_size=60)
    rows = docs.select(
        model.score("text") >= 0.5, model.weakest_point("text")
    ).collect()
    assert [accepted for accepted, _ in rows] == [True, False] * 100
    assert {reason for accepted, reason in rows if not accepted} <= {
        "lower_case",
        "capitals",
        "stop_words",
    }


def test_edge_case_rows(spark):
    docs = make_edge_case_docs(spark)
    labels = create_local_df(
        spark,
        [(1, 0), (6, 1), (7, 1), (7, 0), (8, 1), (None, 1), (4, None), (5, 7), (99, 0)],
        LABELS_SCHEMA,
    )
    scores = [
        row[0]
        for row in docs.select(
            train_quality_model(docs, labels).score("text")
        ).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] and scores[6] == scores[7]
    untrained_model = train_quality_model(documents(spark, []), labels)
    assert set(docs.select(untrained_model.score("text")).collect()) == {(0.5,)}
    assert documents(spark, []).select(untrained_model.score("text")).collect() == []
