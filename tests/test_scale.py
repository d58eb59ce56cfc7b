"""Scalability tests: scan pruning, splitting of large groups, skew handling and avoiding image shuffles."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, floor
from sporeprint.operators.curation import CurationRules
from sporeprint.operators.folders import (
    SamplingConfig,
    apply_split_moves,
    get_labelled_files,
    deduplicate_files,
    select_files_by_path,
    under,
    assign_splits,
)
from sporeprint.operators.joins import salted_join, adaptive_skew_join
from sporeprint.operators.partitioning import repartition_if_few_splits
from sporeprint.operators.species_meta import enrich_species_records
from sporeprint.plans import curation, datasets, evaluation, logged_outputs
from sporeprint.sources.catalog import read_table
from sporeprint.sources.image_tree import read_image_tree, write_image_tree
from sporeprint.sources.locations import resolve_location
from tests.builders import files, table
from tests.comparison import get_physical_plan, settings

# Lower the thresholds so Spark plans a few megabytes the way it would plan terabytes on a cluster.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.maxMetadataStringLength": "100000",
    "spark.sql.debug.maxToStringFields": "1000",
}


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 120_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS name"
    )


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = df.rdd.mapPartitions(
        lambda rows: [sum(1 for _ in rows)]
    ).collect()
    return max(partition_sizes) / sum(partition_sizes)


def get_scanned_columns(df):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", get_physical_plan(df))
    ]


def test_curation_pushes_down_filters_and_broadcasts_only_selected_species(spark, tiny):
    curated_df = curation.build_curated_list(spark, tiny, CurationRules())
    plan = get_physical_plan(curated_df)
    assert (
        "In(phylum, [Ascomycota,Basidiomycota])" in plan
        and "IsNotNull(state_province)" in plan
    )
    assert not any(
        {"remarks", "media_type"} & columns
        for columns in get_scanned_columns(curated_df)
    )
    assert (
        plan.count("BroadcastExchange")
        == plan.count("TakeOrderedAndProject(limit=1000")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        datasets.folder_split_stats,
        datasets.class_parity_check,
        datasets.genus_label_map,
        datasets.split_overlap_by_name,
    ],
)
def test_path_reports_do_not_read_image_content(spark, tiny, job):
    file_scans = [
        columns
        for columns in get_scanned_columns(job(spark, tiny))
        if "file_path" in columns
    ]
    assert file_scans and all(columns == {"file_path"} for columns in file_scans)


def test_image_tree_opens_only_required_files(spark, tmp_path):
    write_image_tree(
        table(spark, "image_files", files({"a/s/l/1": b"1", "b/s/l/2": b"2"})),
        resolve_location(spark, tmp_path),
    )
    files_df = get_labelled_files(read_image_tree(spark, tmp_path))
    (tmp_path / "b/s/l/2").unlink()
    assert len(files_df.select("file_path").collect()) == 2
    assert files_df.filter(under(["a"])).select("content").collect() == [(b"1",)]
    assert (
        select_files_by_path(
            files_df, files_df.filter(under(["a"])).select("file_path")
        )
        .first()
        .content
        == b"1"
    )


def test_select_files_by_path_opens_only_matching_part_files(spark, tmp_path):
    for name in "ab":
        df = table(spark, "image_files", files({f"d/s/l/{name}": name.encode()}))
        pq.write_table(df.toArrow(), tmp_path / f"{name} é.parquet")
    files_df = get_labelled_files(
        read_table(spark, {"image_files": tmp_path}, "image_files")
    )
    selected_df = select_files_by_path(
        files_df, files_df.filter("file_name = 'a'").select("file_path")
    )
    (tmp_path / "b é.parquet").unlink()
    assert selected_df.select("content").collect() == [(b"a",)]


def test_splitting_and_scoring_do_not_shuffle_payload(spark, tiny):
    moved_df = apply_split_moves(
        assign_splits(read_table(spark, tiny, "image_files"), SamplingConfig(cap=3))
    )
    assert not re.search(r"\bExchange", get_physical_plan(moved_df))
    assert "Exchange" not in get_physical_plan(evaluation.score_heads(spark, tiny))


def test_deduplication_does_not_shuffle_images(spark, tiny):
    copies_df = read_table(spark, tiny, "image_files").selectExpr(
        "*", "file_path AS source_path", "1 AS n_copies"
    )
    assert not re.search(
        r"\bExchange|Aggregate",
        get_physical_plan(deduplicate_files(get_labelled_files(copies_df))),
    )


def test_pages_are_parsed_after_semi_join(spark, tiny):
    records_df = spark.range(1).selectExpr("'A' AS species", "id AS inat_species_id")
    pages_df, summaries_df = (
        read_table(spark, tiny, name) for name in ("taxon_pages", "species_summaries")
    )
    above_join, below_join = get_physical_plan(
        enrich_species_records(records_df, pages_df, summaries_df, "")
    ).split("LeftSemi")
    assert "</title" in above_join and "</title" not in below_join


def test_repartitions_only_scans_with_few_splits(spark, tiny, tmp_path):
    assert "Exchange" in get_physical_plan(
        repartition_if_few_splits(read_table(spark, tiny, "image_files"), "file_path")
    )
    spark.range(0, 1000, 1, 2 * spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "many")
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_few_splits(read_table(spark, tmp_path, "many"), "id")
    )


def test_top_k_accuracy_prunes_losses_and_genus_logits(spark, tiny):
    result_df = logged_outputs.logged_topk_accuracy(spark, tiny)
    assert "EXP(" not in get_physical_plan(
        result_df
    ) and "EqualTo(phase,val)" in get_physical_plan(result_df)
    assert "genus_logits" not in get_scanned_columns(result_df)[0]


def test_skew_joins_distribute_hot_key_unlike_plain_join(hot):
    counts_df = hot.groupBy("key").count()
    assert largest_partition_share(hot.join(counts_df, "key")) > 0.33
    assert largest_partition_share(adaptive_skew_join(hot, counts_df, ["key"])) < 0.1
    with settings(hot.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_partition_share(
                salted_join(hot, counts_df, ["key"], spread_by="id")
            )
            < 0.1
        )


def test_curation_handles_skewed_occurrence(spark, hot):
    occurrences_df = table(spark, "occurrences", [{"gbif_id": i} for i in range(2000)])
    multimedia_df = hot.selectExpr(
        "id AS line_no", "key % 2000 AS gbif_id", "name AS identifier"
    )
    curated_df = curation.build_curated_list(
        spark,
        {"occurrences": occurrences_df, "multimedia": multimedia_df},
        CurationRules(),
    )
    assert largest_partition_share(curated_df.select("species", "identifier")) < 0.1


@pytest.mark.parametrize(
    "job",
    [
        datasets.index_image_dataset,
        datasets.epoch_batches,
        datasets.split_overlap_by_content,
    ],
)
def test_dataset_jobs_handle_skewed_class_and_image_content(spark, hot, job):
    file_path = expr(
        "concat_ws('/', 'd', if(id % 2 = 0, 'train', 'val'), key % 100, name)"
    )
    content = floor(col("key") / 3).cast("string").cast("binary")
    data = {
        "image_files": hot.select(
            file_path.alias("file_path"), content.alias("content")
        )
    }
    assert (
        largest_partition_share(
            job(spark, data | {"meta_files": table(spark, "meta_files", [])})
        )
        < 0.1
    )


def test_running_loss_splits_long_epoch_across_partitions(spark, hot):
    key_exprs = [
        "1 AS run_id",
        "1 AS epoch",
        "'val' AS phase",
        "int(id * 40) AS batch_no",
        "id AS sample_id",
    ]
    output_exprs = [
        "array(1F) AS species_logits",
        "0 AS species_label",
        "array(1F) AS genus_logits",
        "0 AS genus_label",
    ]
    logits_df = hot.selectExpr(*key_exprs, *output_exprs)
    assert (
        largest_partition_share(
            logged_outputs.batch_running_loss(spark, {"sample_logits": logits_df})
        )
        < 0.1
    )
