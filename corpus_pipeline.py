"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Every stage takes the session, the previous stage's output, and the input table directory (see
``sporeprint.llm.queries``). All but the last preserve their input columns, including extra columns of any name. Null
text is treated as empty, all other columns are nullable, and empty input produces empty output. Texts are never
truncated to fit in memory; a task needs up to about 30 times the size of the longest text.
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, length, xxhash64

from sporeprint.llm.credentials import redact_credentials
from sporeprint.llm.mixing import plan_mix
from sporeprint.llm.near_duplicates import drop_near_duplicates
from sporeprint.llm.queries import (
    GOOD_SCORE_THRESHOLD,
    fit_quality_model,
    read_documents,
    read_table,
    source_weights,
    tokenize,
)
from sporeprint.session import build_session
from sporeprint.sources.locations import resolve_location, generate_unique_name
from sporeprint.workspace import get_checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents. Identical texts get the same result."""
    return docs.filter(
        fit_quality_model(spark, sf_dir).score("text") >= GOOD_SCORE_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group. Rows with no words are all kept."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask leaked credentials and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return _recompute_n_chars(redact_credentials(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows to match the source weights. Repeated rows keep their id; null counts as a source.

    If whole documents cannot bring a source close to its target, the leading words of one more document are added.
    """
    return _recompute_n_chars(plan_mix(docs, source_weights).documents())


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per input row, including repeats, with the digest of the decoded text."""
    return tokenize(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet and read back by the next stage, in ``output_dir`` or else in a new
    directory under ``spark.checkpoint.dir``. A rerun with the same ``output_dir`` and unchanged inputs skips completed
    stages. Every stage attempt writes to its own directory, so partial output is never read.
    """
    folder = (
        resolve_location(spark, output_dir).uri
        if output_dir
        else f"{get_checkpoint_dir(spark)}/corpus-{generate_unique_name()}"
    )
    docs = read_documents(spark, sf_dir)
    lineage_id = _input_fingerprint(spark, sf_dir) if output_dir else ""
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        prefix = f"{stage_number}_{name}-{hashlib.sha256(lineage_id.encode()).hexdigest()[:12]}-"
        lineage_id = output_dir and _find_completed_attempt(spark, folder, prefix)
        if not lineage_id:
            lineage_id = prefix + generate_unique_name()
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{lineage_id}")
        docs = spark.read.parquet(f"{folder}/{lineage_id}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars").cast("long"))


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a fingerprint of the path, size and modification time of every input file."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("stamp")
    documents_df, labels_df = (
        read_table(spark, sf_dir, name).select(file_hash)
        for name in ("documents", "labels")
    )
    return str(
        documents_df.union(labels_df).distinct().agg(bit_xor("stamp")).first()[0]
    )


def _find_completed_attempt(
    spark: SparkSession, folder: str, prefix: str
) -> str | None:
    output_location = resolve_location(spark, folder)
    attempts = (name for name in output_location.entries() if name.startswith(prefix))
    return next(
        (name for name in attempts if (output_location / name / "_SUCCESS").exists()),
        None,
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the result of each stage; a rerun goes on where the last stopped",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
