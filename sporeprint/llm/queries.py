"""Report queries that run each operator on a full table with its standard settings and return one row per item.

Each query takes a folder of Parquet tables, at any path Spark can read:

* ``documents.parquet``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
* ``labels.parquet``: ``doc_id``, ``quality`` (1 = good, 0 = bad), for a subset of documents
* ``pages.parquet``: ``page_id``, ``url``
* ``conversations.parquet``: ``conv_id``, ``turn``, ``role``, ``text``

Texts and token ids are reported as SHA-256 digests to keep reports small and comparable across runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    broadcast,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    lit,
    sha2,
    spark_partition_id,
    transform,
    when,
)

from sporeprint.llm.bpe import encode_texts
from sporeprint.llm.columns import null_to_empty, normalise_whitespace
from sporeprint.llm.conversations import audit_repairs, repair_conversations
from sporeprint.llm.credentials import CREDENTIAL_RULES, find_credentials
from sporeprint.llm.flow import Source
from sporeprint.llm.language_id import train_language_model
from sporeprint.llm.mixing import plan_mix
from sporeprint.llm.near_duplicates import group_near_duplicates
from sporeprint.llm.periodic_runs import collapse_periodic_runs
from sporeprint.llm.quality_model import QualityModel, train_quality_model
from sporeprint.llm.quality_rules import BASE_RULES, apply_quality_rules
from sporeprint.llm.repeats import remove_repeats
from sporeprint.llm.sharding import assign_shards, stored_size
from sporeprint.llm.url_filter import UNWANTED_PATTERNS, classify_urls, build_rule_table
from sporeprint.workspace import create_local_df

SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
GOOD_SCORE_THRESHOLD = 0.5
N_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning only if it has too few input splits to keep the cores busy."""
    docs = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= parallelism:
        return docs
    n_nonempty_partitions = docs.select(spark_partition_id()).distinct().count()
    return (
        docs
        if 2 * n_nonempty_partitions > parallelism
        else docs.repartition(parallelism, "doc_id")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training for evaluation."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(2, of=4)
    model = train_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL using the site rules, falling back to the keyword patterns for unwanted sites."""
    return classify_urls(
        read_table(spark, folder, "pages"),
        build_rule_table(spark, SITE_RULES, UNWANTED_PATTERNS),
    )


def source_weights(sources: Sequence[Source]) -> dict[Source, int]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a corpus-sized mix and report the words ``taken`` from each document and its source's ``target``."""
    mix = plan_mix(read_documents(spark, folder), source_weights)
    source_totals = [
        (source, size, mix.targets[source]) for source, size in mix.source_sizes.items()
    ]
    sources = broadcast(
        create_local_df(
            spark, source_totals, "name string, source_size long, target double"
        )
    )
    joined = mix.counts().join(sources, col("source").eqNullSafe(col("name")))
    return joined.select(
        col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies"
    )


def tokenize(docs: DataFrame) -> DataFrame:
    """Return each row's ``token_ids``, the token count, and digests of the ids and of the decoded text."""
    return encode_texts(docs, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document; ``decoded_sha256`` matches the digest of the original text."""
    return tokenize(read_documents(spark, folder)).drop("token_ids")


def dedup_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings and report each document's removed word count and a digest of the remaining text."""
    deduped = remove_repeats(read_table(spark, folder, "documents"))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalise_whitespace("text"), 256).alias("kept_sha256"),
    )


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's main metrics and rule results. ``base_failed`` flags short or repetitive text."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    return apply_quality_rules(
        read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for credentials.

    Reports per-kind counts and a digest of the high-confidence findings, plus all ``spans`` as ``kind:start:end``.
    """

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_credentials(
        read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_findings(rule.name) for rule in CREDENTIAL_RULES if rule.strong),
        sha2(
            format_spans(F.filter("findings", lambda finding: finding["strong"])), 256
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by its smallest id (the document to keep)."""
    return group_near_duplicates(
        read_documents(spark, folder).select("doc_id", "text")
    ).drop("text")


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality model on two thirds of the folder's labels."""
    train_labels = read_table(spark, folder, "labels").filter(~_in_fold(1, of=3))
    return train_quality_model(read_table(spark, folder, "documents"), train_labels)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. A third of the documents are ``held_out`` of training for evaluation."""
    score = fit_quality_model(spark, folder).score("text")
    scored = read_documents(spark, folder).select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    )


def audit_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Report each conversation's violations, its minimum-cost repair edits, and a digest of the repaired turns."""
    return audit_repairs(
        repair_conversations(read_table(spark, folder, "conversations"))
    )


def find_periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's periodic run count, its most repeated run, and digests of the runs and collapsed text."""
    return periodic_run_report(read_documents(spark, folder))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Build the ``find_periodic_runs`` report for any documents. Ties for most repeated run go to the first run."""

    def pick_most_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = transform(
        "runs",
        lambda run: format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed = collapse_periodic_runs(docs.select("doc_id", "text"))
    return collapsed.withColumn(
        "best", aggregate("runs", get("runs", 0), pick_most_repeated)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(normalise_whitespace("text"), 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot along a Hilbert curve over language, source and length.

    ``law`` names the balancing guarantee: shard row counts differ by at most one. ``grown_shard`` is therefore null,
    because adding a shard moves every boundary. Identical texts with identical metadata get consecutive positions.
    """
    text_stats = stored_size("text").alias("size"), crc32(null_to_empty("text")).alias(
        "text_crc32"
    )
    docs = read_table(spark, folder, "documents").select(
        "doc_id", *text_stats, *SHARD_DIMENSIONS
    )
    return assign_shards(
        docs, SHARD_DIMENSIONS, N_SHARDS, ties=("size", "text_crc32", "doc_id")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
