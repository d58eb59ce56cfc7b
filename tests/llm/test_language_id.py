import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import reverse

from sporeprint.llm.language_id import LanguageModel, codewords, train_language_model
from sporeprint.llm.queries import identify_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    collect_by_id,
    documents,
    assign_fold,
    read_parquet_rows,
    table,
    copy_with_modified_rows,
)

ALPHABETS = {
    "aa": "abcd",
    "bb": "efgh",
    "cc": "ijkl",
    "dd": "mnop",
    "ee": "абвг",
    "ff": "αβγδ",
    "gg": "aeim",
}


def generate_language_text(lang, seed, n_words=40):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(ALPHABETS[lang], k=4)) for _ in range(n_words))


def predict_languages(model, docs):
    return [
        row.guess
        for row in docs.select(model.identify("text").alias("guess")).collect()
    ]


@pytest.fixture(scope="module")
def lessons(spark):
    return table(
        spark,
        [
            (None, generate_language_text(lang, seed), lang, None)
            for lang in ALPHABETS
            for seed in range(40)
        ],
    )


@pytest.fixture(scope="module")
def model(lessons):
    return train_language_model(lessons)


def test_predicts_language_of_held_out_documents(spark, tables):
    result = collect_by_id(identify_languages(spark, tables))
    rows = [(row, result[row["doc_id"]]) for row in read_parquet_rows(tables)]
    correct = [
        pred.lang_pred == row["lang"]
        for row, pred in rows
        if pred.held_out and row["lang"] and row["text"]
    ]
    assert len(correct) > 200 and np.mean(correct) > 0.98
    assert all(
        0 <= pred.score <= 1 and (row["text"] or pred.lang_pred == "und")
        for row, pred in rows
    )


def test_held_out_labels_and_source_column_do_not_affect_predictions(
    spark, tiny, tmp_path
):
    def corrupt_labels(row):
        return {"source": "other"} | (
            {"lang": "xx"} if assign_fold(row["doc_id"], 4) == 2 else {}
        )

    rows = collect_by_id(identify_languages(spark, tiny))
    assert all(
        row.held_out == (assign_fold(doc_id, 4) == 2) for doc_id, row in rows.items()
    )
    assert (
        collect_by_id(
            identify_languages(
                spark,
                copy_with_modified_rows(tiny, tmp_path, "documents", corrupt_labels),
            )
        )
        == rows
    )


def test_predictions_match_reference_ngram_scoring(spark, model):
    texts = [
        f"{generate_language_text(a, 0, 1)}, {generate_language_text(b, 0, 1).upper()}!"
        for a, b in combinations(ALPHABETS, 2)
    ]
    for text, pred in zip(
        texts, predict_languages(model, documents(spark, texts)), strict=True
    ):
        normalized = " " + "".join(
            char if char.isalpha() else " " for char in text.lower()
        )
        ngrams = [
            f"{normalized}   ".encode()[i : i + n]
            for i in range(len(normalized.encode()))
            for n in (1, 2, 3, 4)
        ]
        buckets = [
            int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 16
            for ngram in ngrams
        ]
        margins = [
            sum(weights[bucket] for bucket in buckets) / math.sqrt(len(ngrams))
            for weights in model.weights
        ]
        likelihoods = {
            lang: math.prod(
                (1 + math.exp(-bit * margin)) ** -weight
                for bit, weight, margin in zip(*rows, margins)
            )
            for lang, *rows in zip(model.languages, model.codewords, model.trust)
        }
        best_lang = max(likelihoods, key=likelihoods.get)
        assert pred[:2] == (
            best_lang,
            pytest.approx(likelihoods[best_lang] / sum(likelihoods.values()), rel=1e-4),
        )


def test_distinguishes_seven_languages_case_insensitively(spark, model):
    predictions = predict_languages(
        model,
        documents(
            spark, [generate_language_text(lang, "new").upper() for lang in ALPHABETS]
        ),
    )
    assert [(pred.lang, pred.ambiguous) for pred in predictions] == [
        (lang, False) for lang in ALPHABETS
    ]


def test_long_text_is_not_truncated(spark, model):
    text = (
        generate_language_text("aa", 1, 3000)
        + " "
        + generate_language_text("ee", 1, 30_000)
    )
    assert predict_languages(model, documents(spark, [text]))[0].lang == "ee"


def test_unknown_script_is_flagged_as_ambiguous(spark, model):
    assert predict_languages(model, documents(spark, ["菌"]))[0].ambiguous


def test_training_ignores_row_order_and_duplicates(lessons, model):
    retrained = train_language_model(
        lessons.union(lessons).repartition(5, reverse("text"))
    )
    assert np.array_equal(retrained.weights, model.weights)


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (5, 8), (12, 12), (100, 18)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, distance):
    assert (
        min((a != b).sum() for a, b in combinations(codewords(n_languages), 2))
        >= distance
    )


def test_decode_corrects_single_bit_error():
    codebook = codewords(4)
    model = LanguageModel(
        tuple("abcd"), codebook, np.empty((7, 0)), np.ones(codebook.shape)
    )
    assert (
        model.decode(3 * codebook[2] * (1 - 2 * np.eye(7))).argmax(axis=1) == 2
    ).all()


def test_decode_downweights_unreliable_bits():
    codebook = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[1.0, -2.0]])
    unweighted, weighted = (
        LanguageModel(
            ("a", "b"), codebook, np.empty((2, 0)), np.array([bit_weights, bit_weights])
        )
        .decode(margins)
        .argmax()
        for bit_weights in ([1.0, 1.0], [1.8, 0.2])
    )
    assert (unweighted, weighted) == (1, 0)


def test_edge_case_rows(spark):
    predictions = predict_languages(
        train_language_model(make_edge_case_docs(spark)), make_edge_case_docs(spark)
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert [(pred.lang, pred.score) for pred in predictions[:3]] == [("und", 0.0)] * 3
    assert {pred.lang for pred in predictions[3:]} <= {"en", "de"}


def test_single_language_and_empty_training_sets(spark):
    docs = documents(spark, ["some words", "12 + 3"])
    empty_docs = documents(spark, [])
    assert [
        pred[:2] for pred in predict_languages(train_language_model(docs), docs)
    ] == [("en", 1.0), ("und", 0.0)]
    assert [
        pred.lang for pred in predict_languages(train_language_model(empty_docs), docs)
    ] == ["und", "und"]
    assert predict_languages(train_language_model(empty_docs), empty_docs) == []


def test_byte_limit_shrinks_sample_but_keeps_every_language(spark, lessons):
    def count_nonzero_buckets(model):
        return np.count_nonzero(model.weights.any(axis=0))

    minimal_model, partial_model, full_model = (
        train_language_model(lessons, sample_bytes=limit)
        for limit in (0, 300_000, 1 << 30)
    )
    assert (
        minimal_model.languages
        == partial_model.languages
        == full_model.languages
        == tuple(ALPHABETS)
    )
    assert (
        count_nonzero_buckets(minimal_model)
        < count_nonzero_buckets(partial_model)
        < count_nonzero_buckets(full_model)
    )
    unseen_docs = documents(
        spark, [generate_language_text(lang, "unseen") for lang in ALPHABETS]
    )
    assert [
        pred.lang for pred in predict_languages(partial_model, unseen_docs)
    ] == list(ALPHABETS)
