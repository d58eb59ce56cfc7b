"""Streaming ingestion jobs for the exports and the crawl log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    length,
    lit,
    when,
    window,
)

from sporeprint.functions.randomness import draw
from sporeprint.operators.curation import (
    CurationRules,
    species_counts,
    filter_valid_media,
    filter_valid_occurrences,
)
from sporeprint.operators.folders import SamplingConfig
from sporeprint.operators.joins import broadcast_if_small
from sporeprint.operators.ranking import top_n_per_group, keep_first_per_group
from sporeprint.sources.catalog import Inputs, read_table
from sporeprint.sources.change_log import ChangeLog
from sporeprint.sources.locations import PathLike
from sporeprint.sources.tables import Table
from sporeprint.streaming.joining import join_micro_batch
from sporeprint.streaming.runner import (
    StreamConfig,
    write_change_log,
    deduplicate_stream,
    read_stream,
)
from sporeprint.workspace import materialize, resolve_output_dir

__all__ = [
    "stream_class_cap",
    "stream_crawl_progress",
    "stream_join_media",
    "stream_new_media",
    "stream_species_counts",
]

_ID_RANGES = 4096


def stream_new_media(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    pace: StreamConfig = StreamConfig(),
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Deduplicate incoming photo URLs and append them to the ``new_media`` table for the crawler."""
    media = filter_valid_media(
        read_stream(spark, data, "multimedia", pace), rules
    ).select("identifier", "gbif_id")
    new_media = deduplicate_stream(media, ["identifier"]).selectExpr(
        "identifier", "md5(identifier) AS unique_id", "gbif_id"
    )
    job_dir = resolve_output_dir(spark, output_dir, "stream_new_media")
    return write_change_log(
        new_media,
        ChangeLog(spark, job_dir / "new_media", ["identifier"], rows_change=False),
        pace,
    )


def stream_join_media(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    pace: StreamConfig = StreamConfig(),
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Join the occurrence and media streams into the ``pairs`` table, regardless of arrival order.

    Each row is stored once in the ``arrived`` state table, where it can match rows however late they arrive. A join
    key is salted across tasks starting with the micro-batch in which it becomes hot (see ``joining``).
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_join_media")
    side_columns = ("line_no", "species", "split"), ("media_line_no", "identifier")
    occurrences = filter_valid_occurrences(
        read_stream(spark, data, "occurrences", pace), rules
    ).select("gbif_id", *side_columns[0])
    media = filter_valid_media(read_stream(spark, data, "multimedia", pace), rules)
    state_table = ChangeLog(
        spark,
        job_dir / "arrived",
        ["gbif_id", "line_no", "media_line_no"],
        rows_change=False,
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return join_micro_batch(
            batch_df, batch_id, state_table, "gbif_id", side_columns, pace.compact_every
        ).selectExpr(
            "line_no",
            "media_line_no",
            "gbif_id",
            "species",
            "split",
            "identifier",
            "md5(identifier) AS unique_id",
        )

    combined_stream = occurrences.unionByName(media, allowMissingColumns=True)
    return write_change_log(
        combined_stream, ChangeLog(spark, job_dir / "pairs"), pace, join_batch
    )


def stream_species_counts(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    pace: StreamConfig = StreamConfig(),
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Maintain train and test counts per species in ``species_counts``, for re-evaluating the class selection."""
    counts = species_counts(
        filter_valid_occurrences(read_stream(spark, data, "occurrences", pace), rules)
    )
    job_dir = resolve_output_dir(spark, output_dir, "stream_species_counts")
    return write_change_log(
        counts, ChangeLog(spark, job_dir / "species_counts", ["species"]), pace
    )


def stream_class_cap(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    sampling: SamplingConfig = SamplingConfig(),
    pace: StreamConfig = StreamConfig(),
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Append distinct photos of train occurrences to the ``worklist`` until each class reaches its cap.

    The worklist doubles as the state, which is bounded by the cap per species regardless of input volume.
    Each micro-batch is limited to the cap on the map side, so a species with a third of the photos causes no skew.
    Occurrences are stored sorted by ID, so each micro-batch reads only the ID ranges that it references.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_class_cap")
    worklist = ChangeLog(
        spark, job_dir / "worklist", ["species", "slot"], rows_change=False
    )
    train = filter_valid_occurrences(
        read_table(spark, data, "occurrences"), rules
    ).filter(col("split") == "train")
    labels = materialize(
        keep_first_per_group(train, ["gbif_id"], "line_no").select("gbif_id", "species")
    )
    min_id, max_id = labels.agg(F.min("gbif_id"), F.max("gbif_id")).first()
    id_range = expr(f"gbif_id DIV {((max_id or 0) - (min_id or 0)) // _ID_RANGES + 1}")
    sorted_labels = labels.withColumn("id_range", id_range).sort("gbif_id")
    species_lookup = Table(
        spark, resolve_output_dir(spark, None, "species_by_sighting")
    ).replace(sorted_labels)
    photo_key = ["species", "identifier"]
    order_by = [draw("admit", sampling.seed, *photo_key), "identifier"]

    def assign_slots(media: DataFrame, batch_id: int) -> DataFrame:
        media = materialize(
            media.filter(col("gbif_id").between(min_id, max_id)).select(
                "gbif_id", "identifier"
            )
        )
        batch_ranges_sql = (
            ", ".join(
                str(row[0]) for row in media.select(id_range).distinct().collect()
            )
            or "NULL"
        )
        occurrences = species_lookup.filter(f"id_range IN ({batch_ranges_sql})")
        candidates = (
            occurrences.join(broadcast_if_small(media), "gbif_id")
            .select(photo_key)
            .distinct()
        )
        if (existing := worklist.read()) is None:
            slots = top_n_per_group(
                candidates, ["species"], order_by, sampling.cap, "slot"
            )
        else:
            ranked = top_n_per_group(
                candidates.join(existing, photo_key, "left_anti"),
                ["species"],
                order_by,
                sampling.cap,
                "place",
            )
            max_slots = existing.groupBy("species").agg(F.max("slot").alias("taken"))
            slots = ranked.join(max_slots, "species", "left").withColumn(
                "slot", expr("place + coalesce(taken, 0)")
            )
        return slots.filter(col("slot") <= sampling.cap).select(
            "species", "slot", "identifier"
        )

    media_stream = filter_valid_media(
        read_stream(spark, data, "multimedia", pace), rules
    )
    return write_change_log(media_stream, worklist, pace, assign_slots)


def stream_crawl_progress(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Track a running crawl's hourly requests, failures and downloaded bytes in the ``progress`` table."""
    is_ok = col("status") < 400
    hourly_stats = (
        read_stream(spark, data, "photo_responses", pace)
        .withColumn("hour_start", window("fetched_at", "1 hour")["start"])
        .groupBy("hour_start")
        .agg(
            count("*").alias("n_requests"),
            count_if(is_ok).alias("n_ok"),
            count_if(~is_ok).alias("n_http_error"),
            count_if(isnull("status")).alias("n_no_answer"),
            coalesce(F.sum(when(is_ok, length("body"))), lit(0)).alias("ok_bytes"),
        )
    )
    job_dir = resolve_output_dir(spark, output_dir, "stream_crawl_progress")
    return write_change_log(
        hourly_stats, ChangeLog(spark, job_dir / "progress", ["hour_start"]), pace
    )
