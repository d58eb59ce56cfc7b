"""Supervised document quality classifier: an additive model trained on text statistics."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from sporeprint.functions.randomness import draw, mix_hash64
from sporeprint.llm.additive_model import AdditiveModel, fit_additive_model
from sporeprint.llm.batches import list_array, map_texts
from sporeprint.llm.hashing import WordIndex, rolling_hash
from sporeprint.llm.stop_words import ALL_STOP_WORDS

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:?",
    "symbols": b"!#$%&*+/<=>@\\^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "log_words_per_line",
    "one_byte_words",
    "stop_words",
    "stutters",
    "distinct_words",
    "repeated_phrases",
    "repeated_lines",
)


@dataclass(frozen=True)
class QualityModel:
    """Classifier returned by ``train_quality_model``. ``model.tables`` is keyed by indices into ``FEATURES``."""

    model: AdditiveModel

    def score(self, text: str | Column) -> Column:
        """Return the probability that a text is good quality, based on the full text. Null is scored as empty text.

        No other column is read. Memory usage is about 20 times the size of the text.
        """
        return map_texts(
            text,
            "double",
            lambda texts: pa.array(
                self.model.probabilities(extract_text_features(texts))
            ),
        )

    def weakest_point(self, text: str | Column) -> Column:
        """Return the name of the feature or feature pair with the lowest contribution to a text's score."""
        term_names = np.array(
            [" and ".join(FEATURES[i] for i in term) for term in self.model.tables],
            object,
        )

        def find_weakest_terms(texts: list[bytes]) -> pa.Array:
            return pa.array(
                term_names[
                    self.model.contributions(extract_text_features(texts)).argmin(
                        axis=0
                    )
                ]
            )

        return map_texts(text, "string", find_weakest_terms)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 20_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the model on a seeded sample of at most ``sample_size`` labelled documents (1 = good, 0 = bad).

    Only the sample's features and labels are collected to the driver, and no text is shuffled. Labels that are null,
    are not 0 or 1, or have no matching document are ignored. Multiple labels for an id are averaged into one example;
    if an id has multiple texts, one is chosen deterministically. With no labels, every text scores 0.5. Other columns
    are not read.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    raw_labels = labels.select(
        col(id_column).alias("id"), col(label_column).try_cast("double").alias("label")
    )
    mean_labels = (
        raw_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(texts.select("id").distinct(), "id", "left_semi")
    sample = (
        matched_labels.withColumn("draw", draw("quality", seed, "id"))
        .orderBy("draw", "id")
        .limit(sample_size)
    )

    def featurize(batch: list[bytes]) -> pa.Array:
        return list_array(
            extract_text_features(batch).ravel(), [len(FEATURES)] * len(batch)
        )

    features_df = texts.join(broadcast(sample), "id").withColumn(
        "values", map_texts("text", "array<double>", featurize)
    )
    table = (
        features_df.groupBy("draw", "label")
        .agg(F.min("values").alias("values"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        table["values"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    return QualityModel(fit_additive_model(features, table["label"].to_numpy()))


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURES``.

    Character class features are fractions of the bytes in words. The other ratios are per word or per line.
    """
    words = WordIndex(texts)
    n_words = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts
    hashes = words.hashes()

    def mean_per_word(
        values: np.ndarray, text_ids: np.ndarray = words.owners
    ) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / n_words

    def duplicate_rate(item_hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Return duplicates per word, found by sorting on (text, top 40 hash bits) and comparing adjacent keys."""
        keys = np.sort(text_ids.astype(np.uint64) << 40 | item_hashes >> 24)
        return mean_per_word(keys[1:] == keys[:-1], text_ids[1:])

    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts],
        np.int32,
    )
    word_bytes = np.maximum(np.bincount(words.owners, lengths, len(texts)), 1)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    n_lines = np.maximum([len(lines) for lines in lines_by_text], 1)
    stop_hashes = WordIndex([" ".join(ALL_STOP_WORDS).encode()]).hashes()
    bigrams = words.window_starts(2)
    trigrams = words.window_starts(3)

    features = {
        name: byte_counts[:, list(chars)].sum(axis=1) / word_bytes
        for name, chars in _BYTE_CLASSES.items()
    }
    features |= {
        "log_words": np.log1p(words.counts),
        "word_length": mean_per_word(lengths),
        "log_words_per_line": np.log1p(words.counts / n_lines),
        "one_byte_words": mean_per_word(lengths == 1),
        "stop_words": mean_per_word(
            pc.is_in(hashes, pa.array(stop_hashes)).to_numpy(zero_copy_only=False)
        ),
        "stutters": mean_per_word(
            hashes[bigrams] == hashes[bigrams + 1], words.owners[bigrams]
        ),
        "distinct_words": 1 - duplicate_rate(hashes, words.owners),
        "repeated_phrases": duplicate_rate(
            mix_hash64(rolling_hash(hashes, 3))[trigrams], words.owners[trigrams]
        ),
        "repeated_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        )
        / n_lines,
    }
    return np.column_stack([features[name] for name in FEATURES])
