"""Approximate statistics for very large inputs. Mergeable sketches keep shuffle size independent of row count."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from sporeprint.operators.curation import (
    CurationRules,
    filter_valid_media,
    filter_valid_occurrences,
)
from sporeprint.operators.folders import get_labelled_files
from sporeprint.operators.joins import salted_hot_key_join, build_name_pairs
from sporeprint.operators.logged_outputs import EPOCH_KEY, compute_sample_scores
from sporeprint.sources.catalog import Inputs, read_table
from sporeprint.workspace import create_local_df, materialize

__all__ = [
    "approx_dataset_overlap",
    "approx_loss_quantiles",
    "approx_photos_per_taxon",
    "approx_top_species",
]

# Counts are underestimated by at most the total row count divided by this value.
_TRACKED_SPECIES = 20_000
_MERGE_GROUPS = 256
# Log2 of the sketch sizes, giving standard errors of 1.1% (distinct photos) and 0.4% (overlap).
_HLL_BITS = 13
_THETA_BITS = 16
# The relative rank error of a quantile is at most 1 / this value.
_QUANTILE_ACCURACY = 1000


def approx_top_species(
    spark: SparkSession, data: Inputs, *, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Estimate the most frequent train species and their row counts, before curating a very large export.

    Each task builds a bounded heavy-hitters summary (Misra and Gries, 1982), and the summaries are merged by summing.
    """
    train_df = filter_valid_occurrences(
        read_table(spark, data, "occurrences"), rules
    ).filter(col("split") == "train")
    max_counters = max(_TRACKED_SPECIES, rules.n_species)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = pa.schema({"species": pa.string(), "n": pa.int64()}).empty_table()
        for batch in batches:
            batch_counts = pa.table(
                pc.value_counts(batch["species"]).flatten(), ["species", "n"]
            )
            grouped = pa.concat_tables([counters, batch_counts]).group_by(
                "species", use_threads=False
            )
            counters = grouped.aggregate([("n", "sum")]).rename_columns(
                ["species", "n"]
            )
            if len(counters) > max_counters:
                species, counts = counters.sort_by([("n", "descending")]).columns
                counters = pa.table(
                    {
                        "species": species[:max_counters],
                        "n": pc.subtract(counts[:max_counters], counts[max_counters]),
                    }
                )
        yield from counters.to_batches()

    summaries = train_df.select("species").mapInArrow(
        summarize_partition, "species string, n bigint"
    )
    estimates = summaries.groupBy("species").agg(
        greatest(F.sum("n"), lit(1)).alias("n")
    )
    top_species = (
        estimates.orderBy(desc("n"), "species").limit(rules.n_species).collect()
    )
    ranked_rows = [(rank, *row) for rank, row in enumerate(top_species, 1)]
    return create_local_df(
        spark, ranked_rows, "place int, species string, est_rows bigint"
    )


def approx_photos_per_taxon(
    spark: SparkSession, data: Inputs, *, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Estimate the number of distinct photos per species, genus and family, to size a crawl.

    Each photo is added to one HyperLogLog sketch for its lineage; those sketches are then unioned for each rank.
    """
    ranks = ["species", "genus", "family"]
    occurrences = (
        filter_valid_occurrences(read_table(spark, data, "occurrences"), rules)
        .select("gbif_id", *ranks)
        .distinct()
    )
    media = filter_valid_media(read_table(spark, data, "multimedia"), rules)
    photos = salted_hot_key_join(
        media.select("gbif_id", xxhash64("identifier").alias("photo")),
        occurrences,
        "gbif_id",
    )
    lineage_sketches = photos.groupBy(ranks).agg(
        hll_sketch_agg("photo", _HLL_BITS).alias("sketch")
    )
    return (
        lineage_sketches.unpivot("sketch", ranks, "taxon_rank", "taxon")
        .groupBy("taxon_rank", "taxon")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("est_photos"))
    )


def approx_dataset_overlap(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate how many photos each pair of datasets shares, to decide which ones a crawl must exclude."""
    photo_key = concat_ws("/", "label", "file_name")
    files = get_labelled_files(read_table(spark, data, "image_files"))
    partial_sketches = _group_by_merge_bucket(files, "dataset").agg(
        theta_sketch_agg(photo_key, _THETA_BITS).alias("sketch")
    )
    sketches = materialize(
        partial_sketches.groupBy("dataset").agg(theta_union_agg("sketch", _THETA_BITS))
    )
    est_union = theta_sketch_estimate(theta_union("a", "b", _THETA_BITS))
    est_shared = least(theta_sketch_estimate(theta_intersection("a", "b")), est_union)
    return (
        build_name_pairs(sketches, "dataset", "dataset_a", "dataset_b")
        .join(sketches.toDF("dataset_a", "a"), "dataset_a")
        .join(sketches.toDF("dataset_b", "b"), "dataset_b")
        .select(
            "dataset_a",
            "dataset_b",
            est_union.alias("est_union"),
            est_shared.alias("est_shared"),
        )
    )


def approx_loss_quantiles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate the p50, p90 and p99 of per-sample loss for each epoch, since the mean hides the tail."""
    quantiles = percentile_approx("species_loss", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    quantile_cols = (
        quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))
    )
    samples = compute_sample_scores(read_table(spark, data, "sample_logits"))
    return samples.groupBy(EPOCH_KEY).agg(count("*").alias("n_samples"), *quantile_cols)


def _group_by_merge_bucket(df: DataFrame, key: str) -> GroupedData:
    """Group rows for the first stage of a two-stage aggregation.

    The final task for each key then merges a few hundred sketches at most, rather than one per input partition.
    """
    return df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        key, "merge_group"
    )
