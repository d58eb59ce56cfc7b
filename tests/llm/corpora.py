"""Small test corpora. All texts are synthetic."""

import hashlib
import random
import re
import zlib

import pyarrow.parquet as pq

from sporeprint.workspace import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their own intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    *(
        "id",
        "key",
        "digest",
        "Digest_",
        "value",
        "body",
        "node",
        "label",
        "count",
        "size",
        "copies",
        "draw",
    ),
    *(
        "membership",
        "verdict",
        "kept",
        "score",
        "n_words",
        "findings",
        "token",
        "host",
        "_lane",
        "a.b",
    ),
)
# Disables broadcast joins and makes AQE treat any above-average partition as skewed and split it.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
}


def generate_text(n_words, seed):
    """Generate a pseudo-random word sequence that is distinct for each seed."""
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "tu", "vo", "zé")
    return " ".join(
        (
            rng.choice(("the", "of", "and"))
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, texts):
    """Build a documents DataFrame from texts, with sequential ids starting at 0."""
    return table(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def table(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text, lang, source)`` tuples."""
    return create_local_df(
        spark, [(*row, row[1] and len(row[1]) or 0) for row in rows], SCHEMA
    )


def read_parquet_rows(directory, name="documents"):
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def copy_with_modified_rows(source_dir, target_dir, table_name, get_overrides):
    """Copy the documents and labels tables, updating each row of ``table_name`` with ``get_overrides(row)``."""
    for name in ("documents", "labels"):
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        updated_rows = [
            row | get_overrides(row) if name == table_name else row
            for row in source_table.to_pylist()
        ]
        pq.write_table(
            source_table.from_pylist(updated_rows, source_table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def with_colliding_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    )


LONG_TEXT = "\n".join(generate_text(40, f"line {line_no}") for line_no in range(2500))
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\x0b\x0c\r", "en", None),
    (4, "one", None, "web"),
    (5, "🍄 sp\u00a0ore\x00 İ \u2028 ß\x1c", "de", "books"),
    (6, LONG_TEXT, "en", "books"),
    (7, generate_text(60, "twice"), "en", "web"),
    (7, generate_text(60, "twice"), "en", "web"),
    (8, generate_text(60, "first of one id"), "en", "web"),
    (8, generate_text(60, "second of one id"), "en", "web"),
    (None, generate_text(60, "no id"), "en", "web"),
    (9, "x" * 30_000, "en", "web"),
]


def make_edge_case_docs(spark):
    """Build documents with nulls, blank and very long texts, duplicate rows and ids, and colliding column names."""
    return with_colliding_columns(table(spark, EDGE_CASE_ROWS))
