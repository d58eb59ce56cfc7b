"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a binary codeword. One logistic regression per bit, trained on hashed byte n-grams, separates
the languages that have the bit set from those that do not. Prediction uses loss-weighted decoding: it picks the
codeword with the lowest loss, weighting each bit by its reliability for that language (Escalera, Pujol and Radeva,
2008). Codewords differ in many bits, so a few misclassified bits do not change the prediction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_like,
    row_number,
    when,
    xxhash64,
)

from sporeprint.llm.batches import list_array, map_texts, lengths_to_offsets
from sporeprint.workspace import create_local_df

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_LETTER = r"\p{L}"
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PREDICTION_SCHEMA = "lang string, score double, runner_up string, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model returned by ``train_language_model``.

    codewords: code matrix of shape (languages, bits), with entries 1 or -1.
    weights: classifier weights of shape (bits, n-gram buckets).
    trust: per-bit loss weights of shape (languages, bits), normalised to a mean of 1 per language.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def identify(self, text: str | Column, min_lead: float = 0.5) -> Column:
        """Predict the language as a struct of ``lang``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

        A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_lead``. Ties are broken by
        language name. Null texts and texts without letters return ``und`` with score 0 and are ambiguous, as are all
        texts if the model has no languages. Reads the full text and no other column, using about 30x its size in memory.
        """
        valid_text = when(regexp_like(text, lit(_LETTER)), coalesce(text))
        return map_texts(
            valid_text, _PREDICTION_SCHEMA, lambda texts: self._guesses(texts, min_lead)
        )

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the log odds that each bit is set, with shape (texts, bits)."""
        sums = np.zeros((len(texts), len(self.weights)))
        ngrams = _ByteNgrams(texts)
        for buckets in ngrams.buckets():
            for bit, weights in enumerate(self.weights):
                sums[:, bit] += np.add.reduceat(
                    weights.take(buckets), ngrams.bounds.ravel()
                )[0::2]
        return sums / ngrams.norms[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return the softmax of the negated weighted loss against each codeword, with shape (texts, languages)."""
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        distances = np.einsum(
            "tb,lb->tl", loss_if_set, self.trust * (self.codewords > 0)
        )
        distances += np.einsum(
            "tb,lb->tl", loss_if_clear, self.trust * (self.codewords < 0)
        )
        odds = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return odds / odds.sum(axis=1, keepdims=True)

    def _guesses(self, texts: list[bytes], min_lead: float) -> pa.Array:
        # Pad with two zero-score "und" candidates so there is always a top prediction and a runner-up.
        labels = np.array([*self.languages, UNDETERMINED, UNDETERMINED], object)
        scores = np.zeros((len(texts), len(labels)))
        if self.languages:
            scores[:, :-2] = self.decode(self.margins(texts))
        scores[[not text for text in texts], :-2] = -1
        top_two = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        best_score, second_score = np.take_along_axis(scores, top_two, axis=1).T
        fields = [
            labels[top_two[:, 0]],
            best_score,
            labels[top_two[:, 1]],
            best_score - second_score < min_lead,
        ]
        return pa.StructArray.from_arrays(
            map(pa.array, fields), ["lang", "score", "runner_up", "ambiguous"]
        )


def train_language_model(
    docs: DataFrame,
    *,
    sample_size: int = 4000,
    sample_bytes: int = 256 << 20,
    epochs: int = 1,
    seed: int = 0,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Train the bit classifiers on at most ``sample_size`` distinct full texts, roughly balanced across languages.

    Allow a few hundred texts per language. Only n-gram counts are collected to the driver, up to 0.5 MB for a long
    text. The sample is truncated where these could exceed ``sample_bytes``, but always keeps each language's first text.
    Rows with a null language or no letters are ignored, duplicate rows count once, and empty input produces a model
    with no languages. No other columns are read.
    """
    labelled = docs.select(
        col(lang_column).alias("lang"), col(text_column).alias("text")
    )
    labelled = labelled.filter(isnotnull("lang") & col("text").rlike(_LETTER))
    features = map_texts(
        "text", "buckets array<int>, values array<float>", _vectorise_ngrams
    )
    sample = _limit_sample_bytes(
        _balanced_sample(labelled, sample_size, seed), sample_bytes
    ).withColumn("grams", features)
    table = (
        sample.select("place", "lang", "grams.*")
        .toArrow()
        .sort_by([("place", "ascending"), ("lang", "ascending")])
    )

    languages, class_ids = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )
    vectors = [
        (b.values.to_numpy(), v.values.to_numpy())
        for b, v in zip(table["buckets"], table["values"])
    ]
    code_matrix = codewords(len(languages), seed)
    weights, is_correct = _fit_bit_classifiers(
        vectors, code_matrix[class_ids] > 0, epochs
    )
    loss_weights = np.ones(code_matrix.shape)
    np.add.at(loss_weights, class_ids, is_correct)
    loss_weights *= code_matrix.shape[1] / np.maximum(
        loss_weights.sum(axis=1, keepdims=True), 1
    )
    return LanguageModel(tuple(languages), code_matrix, weights, loss_weights)


def codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Return an exhaustive code for few languages, otherwise the random code with the best minimum Hamming distance."""
    if n_languages < 2:
        return np.ones((n_languages, 0))
    n_bits = math.ceil(10 * math.log2(n_languages))
    if 2 ** (n_languages - 1) <= n_bits:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return 2.0 * ((splits >> np.arange(n_languages)[:, None]) & 1) - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(np.resize([1.0, -1.0], n_languages)[:, None], n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _balanced_sample(labelled: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample evenly by language, estimating a text's random rank (``place``) as its hash scaled by the language size."""
    hashed = labelled.withColumn("draw", xxhash64(lit(seed), "text"))
    counts = (
        hashed.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(size + 1)
        .collect()
    )
    if len(counts) > size:
        raise ValueError(
            f"A sample of {size} texts cannot cover all languages; raise sample_size."
        )
    counts_df = broadcast(
        create_local_df(labelled.sparkSession, counts, "lang string, n_texts long")
    )
    ranked = hashed.join(counts_df, "lang").withColumn(
        "place", (col("draw") / 2.0**64 + 0.5) * col("n_texts")
    )
    sampled = (
        ranked.filter(col("place") <= size / max(len(counts), 1))
        .select("place", "lang", "text")
        .distinct()
    )
    return sampled.orderBy("place", "lang").limit(size)


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Truncate the sample to ``max_bytes`` of features, always keeping the first text of each language.

    The size estimate assumes one n-gram of each length per text byte and eight bytes per non-empty bucket.
    """
    n_bytes = 8 * least(
        _MAX_NGRAM_LENGTH * (octet_length("text").cast("long") + 1),
        lit(1 << _BUCKET_BITS),
    )
    rank_window = Window.orderBy("place", "lang")
    is_first = row_number().over(rank_window.partitionBy("lang")) == 1
    return sample.withColumn(
        "fits", is_first | (F.sum(n_bytes).over(rank_window) <= max_bytes)
    ).filter("fits")


class _ByteNgrams:
    """Byte n-grams over the lowercased letters of a batch of texts. ``bounds[i]`` is the offset range of text i."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        padding = b" " * (_MAX_NGRAM_LENGTH - 1)
        padded = [
            b" " + text.decode(errors="replace").lower().encode() + padding
            for text in texts
        ]
        offsets = lengths_to_offsets(map(len, padded))
        self.bounds = np.column_stack([offsets[:-1], offsets[1:] - len(padding)])
        # Margins scale with sqrt(length), so long texts get higher confidence without dominating training.
        self.norms = np.sqrt(
            _MAX_NGRAM_LENGTH * (self.bounds[:, 1] - self.bounds[:, 0])
        )
        letters = b"".join([*padded, padding]).translate(_LETTERS_ONLY_TABLE)
        self._four_from = np.ndarray(offsets[-1], "<u4", letters, strides=1).copy()

    def buckets(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the bucket index at every position, using multiplicative hashing."""
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            ngrams = self._four_from & np.uint32((1 << 8 * length) - 1)
            yield ((ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)).astype(
                np.intp
            )


def _vectorise_ngrams(texts: list[bytes]) -> pa.Array:
    ngrams = _ByteNgrams(texts)
    by_length = np.stack(list(ngrams.buckets())).astype(np.int32)
    buckets, counts = zip(
        *(
            np.unique(by_length[:, start:end], return_counts=True)
            for start, end in ngrams.bounds
        )
    )
    sizes = np.array([len(text_buckets) for text_buckets in buckets])
    values = (np.concatenate(counts) / np.repeat(ngrams.norms, sizes)).astype(
        np.float32
    )
    fields = [list_array(np.concatenate(buckets), sizes), list_array(values, sizes)]
    return pa.StructArray.from_arrays(fields, ["buckets", "values"])


def _fit_bit_classifiers(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    bit_labels: np.ndarray,
    epochs: int,
    learning_rate: float = 0.02,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic regression per bit with AdaGrad.

    Return the weights and a mask of the bits predicted correctly for each text before training on it.
    """
    weights = np.zeros((1 << _BUCKET_BITS, bit_labels.shape[1]), np.float32)
    squared_grads = np.full_like(weights, 1e-6)
    is_correct = np.zeros(bit_labels.shape, bool)
    for epoch in range(epochs):
        for row, (buckets, values) in enumerate(vectors):
            active_weights = weights.take(buckets, axis=0)
            errors = (
                0.5
                + 0.5 * np.tanh(np.einsum("g,gb->b", values, active_weights) / 2)
                - bit_labels[row]
            )
            if epoch == 0:
                is_correct[row] = np.abs(errors) < 0.5
            gradient = values[:, None] * errors
            squared_grads[buckets] = accumulated = (
                squared_grads.take(buckets, axis=0) + gradient**2
            )
            weights[buckets] = active_weights - learning_rate * gradient / np.sqrt(
                accumulated
            )
    return np.ascontiguousarray(weights.T), is_correct
