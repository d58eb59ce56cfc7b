"""Streaming tests that deliver out-of-order rows file by file, with stops, crashes and restarts between files."""

import time
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sporeprint.functions.missing import MISSING_MARKERS
from sporeprint.operators.folders import SamplingConfig
from sporeprint.plans.curation_sql import CURATION_STEPS
from sporeprint.sources.listing import Manifest
from sporeprint.streaming import ingest, ingest_sql, monitoring, monitoring_sql
from sporeprint.streaming.runner import StreamConfig
from tests.builders import save_tables, table, make_tables
from tests.comparison import assert_matches_sql, fetch_sql_rows

STREAM_CONFIG = StreamConfig(files_per_batch=1, compact_every=2)


class StreamFeeder:
    """Deliver each named table to a streaming job in three randomized parts; other tables are read in place."""

    def __init__(self, data_dir, landing_dir, names):
        self.data = {"*": data_dir} | {name: landing_dir / name for name in names}
        self.parts = {}
        for name in names:
            arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
            shuffled_indices = np.random.default_rng(len(name)).permutation(
                len(arrow_table)
            )
            self.parts[name] = [
                arrow_table.take(indices)
                for indices in np.array_split(shuffled_indices, 3)
            ]
            (landing_dir / name).mkdir()

    def deliver(self, part_index):
        for name, parts in self.parts.items():
            pq.write_table(parts[part_index], self.data[name] / f"{part_index}.parquet")
        return self.data


def crash_after_writing(monkeypatch, run_stream):
    """Fail the next micro-batch twice after it writes: before the manifest commit, then before Spark's own commit."""
    original_update = Manifest.update
    for commit_manifest in (False, True):

        def failing_update(self, update_fn, commit_manifest=commit_manifest):
            if commit_manifest:
                original_update(self, update_fn)
            raise InterruptedError("crash made up for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash made up"
        ):
            patch.setattr(Manifest, "update", failing_update)
            run_stream()


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        (ingest.stream_species_counts, "occurrences", ingest_sql.STREAM_SPECIES_COUNTS),
        (
            ingest.stream_crawl_progress,
            "photo_responses",
            ingest_sql.STREAM_CRAWL_PROGRESS,
        ),
        (
            monitoring.stream_epoch_accuracy,
            "sample_logits",
            monitoring_sql.STREAM_EPOCH_ACCURACY,
        ),
        (
            monitoring.stream_early_stop,
            "epoch_metrics",
            monitoring_sql.STREAM_EARLY_STOP,
        ),
    ],
    ids=["species_counts", "crawl_progress", "epoch_accuracy", "early_stop"],
)
def test_updated_tables_match_reference_sql_after_crash(
    spark, small, tmp_path, monkeypatch, job, source, sql
):
    feeder = StreamFeeder(small, tmp_path, [source])
    output_dir = tmp_path / "out"
    assert not job(spark, feeder.deliver(0), output_dir, pace=STREAM_CONFIG).isEmpty()
    crash_after_writing(
        monkeypatch,
        lambda: job(spark, feeder.deliver(1), output_dir, pace=STREAM_CONFIG),
    )
    assert_matches_sql(
        job(spark, feeder.deliver(2), output_dir, pace=STREAM_CONFIG), small, sql
    )


@pytest.mark.parametrize(
    ("job", "sources", "sql"),
    [
        (
            ingest.stream_join_media,
            ["occurrences", "multimedia"],
            ingest_sql.STREAM_JOIN_MEDIA,
        ),
        (
            monitoring.stream_classify,
            ["image_features"],
            monitoring_sql.STREAM_CLASSIFY,
        ),
    ],
    ids=["join_media", "classify"],
)
def test_appended_tables_match_reference_sql_after_batch_replay(
    spark, small, tmp_path, job, sources, sql
):
    feeder = StreamFeeder(small, tmp_path, sources)
    output_dir = tmp_path / "out"
    feeder.deliver(0)
    job(spark, feeder.deliver(1), output_dir, pace=STREAM_CONFIG)
    # Delete the second micro-batch's commit log entry to simulate a crash just before it was committed.
    (commits_dir,) = output_dir.glob("*_checkpoint/commits")
    for file_name in ("1", ".1.crc"):
        (commits_dir / file_name).unlink()
    assert_matches_sql(
        job(spark, feeder.deliver(2), output_dir, pace=STREAM_CONFIG), small, sql
    )


def test_stream_join_splits_only_hot_keys_across_tasks(spark, tmp_path):
    media = [
        {"gbif_id": 1 if i < 3000 else 2, "identifier": f"u{i}"} for i in range(3010)
    ]
    data = make_tables(
        spark, occurrences=[{"gbif_id": 1}, {"gbif_id": 2}], multimedia=media
    )
    joined_df = ingest.stream_join_media(
        spark, save_tables(data, tmp_path / "in"), tmp_path / "out"
    )
    counts_per_file = (
        joined_df.groupBy("gbif_id", "_metadata.file_name").count().groupBy("gbif_id")
    )
    hot_stats, cold_stats = sorted(
        counts_per_file.agg(F.sum("count"), F.max("count")).collect()
    )
    assert hot_stats[1] == 3000 and hot_stats[2] < 800 and cold_stats == (2, 10, 10)


@pytest.mark.parametrize("side", ["multimedia", "occurrences"])
def test_stream_join_handles_late_skew_and_is_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch, side
):
    delivered_ids = {"occurrences": [], "multimedia": []}

    def deliver(name, gbif_ids):
        rows = [
            {"line_no": n, "gbif_id": i, "identifier": "u"}
            for n, i in enumerate(gbif_ids, len(delivered_ids[name]))
        ]
        (tmp_path / name).mkdir(exist_ok=True)
        pq.write_table(
            table(spark, name, rows).toArrow(),
            tmp_path / name / f"{len(delivered_ids[name])}.parquet",
        )
        delivered_ids[name] += gbif_ids

    def run_stream():
        return ingest.stream_join_media(spark, tmp_path, tmp_path / "out")

    for name in delivered_ids:
        deliver(name, [1, 2, 7**20])
    assert run_stream().count() == 3
    deliver(side, [1] * 3000 + [2, 3])
    crash_after_writing(monkeypatch, run_stream)
    assert run_stream().count() == 3004
    deliver(next(name for name in delivered_ids if name != side), [1, 3, 7**20])
    joined_df = run_stream()
    occurrences, media = (
        list(enumerate(gbif_ids)) for gbif_ids in delivered_ids.values()
    )
    expected = [
        (line_no, media_line_no)
        for line_no, i in occurrences
        for media_line_no, j in media
        if i == j
    ]
    assert sorted(joined_df.select("line_no", "media_line_no").collect()) == expected
    assert (
        joined_df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
        < 1500
    )


def test_deduplicates_urls_keeping_row_from_earliest_batch(
    spark, small, tmp_path, monkeypatch
):
    feeder = StreamFeeder(small, tmp_path, ["multimedia"])
    output_dir = tmp_path / "out"
    feeder.deliver(0)
    initial_rows = ingest.stream_new_media(
        spark, feeder.deliver(1), output_dir, pace=STREAM_CONFIG
    ).collect()
    crash_after_writing(
        monkeypatch,
        lambda: ingest.stream_new_media(
            spark, feeder.deliver(2), output_dir, pace=STREAM_CONFIG
        ),
    )
    final_rows = ingest.stream_new_media(
        spark, feeder.data, output_dir, pace=STREAM_CONFIG
    ).collect()

    first_ids_by_url = {}
    for part in feeder.parts["multimedia"]:
        batch_ids_by_url = defaultdict(set)
        for row in part.to_pylist():
            if row["gbif_id"] is not None and row["identifier"] not in (
                None,
                *MISSING_MARKERS,
            ):
                batch_ids_by_url[row["identifier"]].add(row["gbif_id"])
        first_ids_by_url = batch_ids_by_url | first_ids_by_url
    assert set(initial_rows) < set(final_rows)
    assert sorted(row.identifier for row in final_rows) == sorted(first_ids_by_url)
    assert len(final_rows) == len(first_ids_by_url) and all(
        row.gbif_id in first_ids_by_url[row.identifier] for row in final_rows
    )


def test_classes_fill_in_arrival_order_up_to_cap(spark, small, tmp_path, monkeypatch):
    feeder = StreamFeeder(small, tmp_path, ["multimedia"])
    output_dir = tmp_path / "out"
    sql = "SELECT gbif_id, arg_min(species, line_no) FROM sightings WHERE split = 'train' GROUP BY 1"
    species_by_id = dict(fetch_sql_rows(small, f"WITH {CURATION_STEPS} {sql}"))

    def run_stream():
        return ingest.stream_class_cap(
            spark,
            feeder.data,
            output_dir,
            sampling=SamplingConfig(cap=12),
            pace=STREAM_CONFIG,
        )

    urls_by_species = defaultdict(set)
    previous_rows = set()
    for part_index, part in enumerate(feeder.parts["multimedia"]):
        feeder.deliver(part_index)
        for row in part.to_pylist():
            if row["gbif_id"] in species_by_id and row["identifier"] not in (
                None,
                *MISSING_MARKERS,
            ):
                urls_by_species[species_by_id[row["gbif_id"]]].add(row["identifier"])
        crash_after_writing(monkeypatch, run_stream)
        rows = sorted(run_stream().collect())
        expected_slots = [
            (species, slot + 1)
            for species, urls in sorted(urls_by_species.items())
            for slot in range(min(len(urls), 12))
        ]
        assert [row[:2] for row in rows] == expected_slots
        assert all(row.identifier in urls_by_species[row.species] for row in rows)
        assert len({(row.species, row.identifier) for row in rows}) == len(rows)
        assert previous_rows < set(rows)
        previous_rows = set(rows)


@pytest.mark.parametrize(
    "stride",
    [1, 220, 60_000],
    ids=["one_part", "late_in_first_part", "late_in_later_part"],
)
def test_early_stop_updates_on_late_epoch_and_ignores_duplicate_file(
    spark, tmp_path, stride
):
    landing_dir = tmp_path / "epoch_metrics"
    landing_dir.mkdir()

    def deliver_and_run(file_name, losses):
        rows = [
            {"epoch": epoch * stride, "loss": loss} for epoch, loss in losses.items()
        ]
        pq.write_table(
            table(spark, "epoch_metrics", rows).toArrow(), landing_dir / file_name
        )
        return monitoring.stream_early_stop(spark, tmp_path, tmp_path / "out").collect()

    plateau_losses = {1: 1.0, 2: float("nan"), 3: None, 5: 1.0, 6: 2.0, 7: 3.0}
    assert (
        deliver_and_run("a.parquet", plateau_losses)
        == deliver_and_run("b.parquet", plateau_losses)
        == [(1, 7 * stride, 1.0, 5)]
    )
    assert deliver_and_run("c.parquet", {4: 0.5}) == [(1, None, 0.5, 3)]


def test_stream_leaves_session_conf_unchanged(spark, tiny):
    original_conf = spark.conf.getAll
    ingest.stream_crawl_progress(spark, tiny)
    assert spark.conf.getAll == original_conf and not spark.streams.active
