"""Jobs that curate the raw exports into lists of labelled photo URLs and report on data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    inline,
    isnull,
    lit,
    md5,
    min_by,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from sporeprint.functions.missing import all_present, null_if_missing
from sporeprint.operators.curation import (
    CurationRules,
    select_top_species_occurrences,
    species_frequency_order,
    curate,
    join_species,
    top_species,
    deduplicate_media_by_url,
    filter_valid_media,
    filter_valid_occurrences,
    with_photo_counts,
)
from sporeprint.operators.joins import adaptive_skew_join
from sporeprint.operators.ranking import with_row_numbers
from sporeprint.sources.catalog import Inputs, read_table
from sporeprint.sources.locations import PathLike
from sporeprint.sources.schemas import (
    CORE_COLUMNS,
    LIST_COLUMNS,
    MEDIA_COLUMNS,
    TAXON_RANKS,
)
from sporeprint.sources.tables import Table
from sporeprint.sources.tsv import read_tsv, write_tsv
from sporeprint.workspace import materialize, resolve_output_dir, run_concurrently

__all__ = [
    "curate_dataset",
    "curation_funnel",
    "dedup_media_urls",
    "missing_value_profile",
    "phylum_class_shares",
    "species_coverage",
    "taxon_frequencies",
    "urls_across_splits",
]


def build_curated_list(
    spark: SparkSession, data: Inputs, rules: CurationRules
) -> DataFrame:
    """Build the curated list from the two exports as a lazy DataFrame for use by downstream jobs."""
    return curate(
        read_table(spark, data, "occurrences"),
        read_table(spark, data, "multimedia"),
        rules,
    )


def curate_dataset(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Build train and test lists of labelled photo URLs from the occurrence and multimedia exports.

    Writes the ``curated`` table and the ``train`` and ``test`` TSV lists, overwriting any previous output.
    """
    output_path = resolve_output_dir(spark, output_dir, "curate_dataset")
    curated = Table(spark, output_path / "curated").replace(
        build_curated_list(spark, data, rules)
    )
    train, test = (
        curated.filter(col("split") == split).select(*LIST_COLUMNS)
        for split in ("train", "test")
    )
    run_concurrently(
        spark,
        lambda: write_tsv(train, output_path / "train"),
        lambda: write_tsv(test, output_path / "test"),
    )
    return curated


def curation_funnel(
    spark: SparkSession, data: Inputs, *, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Count the rows and distinct occurrences that remain after each curation step.

    Both exports are aggregated to counts per occurrence. An occurrence's curated row count is its retained row
    count multiplied by its deduplicated URL count, which avoids joining the exports.
    """
    occurrences = read_table(spark, data, "occurrences")
    multimedia = read_table(spark, data, "multimedia")
    selected_species = top_species(
        filter_valid_occurrences(occurrences, rules), rules
    ).select("species", lit(True).alias("chosen"))
    is_complete = rules.in_phyla() & all_present(
        occurrences, CORE_COLUMNS, rules.missing_markers
    )
    occurrence_flags = join_species(
        occurrences.withColumn("complete", is_complete), selected_species, rules, "left"
    ).select(
        "gbif_id",
        lit(True).alias("occurrences"),
        rules.in_phyla().alias("in_phyla"),
        "complete",
        (col("complete") & col("chosen")).alias("top_species"),
        (col("complete") & col("chosen") & (rules.split() == "test")).alias("top_test"),
    )
    media_flags = multimedia.select(
        "gbif_id",
        lit(True).alias("media"),
        all_present(multimedia, MEDIA_COLUMNS, rules.missing_markers).alias(
            "media_complete"
        ),
    )
    distinct_media_flags = deduplicate_media_by_url(multimedia, rules).select(
        "gbif_id", lit(True).alias("media_distinct")
    )
    flags = occurrence_flags.unionByName(media_flags, True).unionByName(
        distinct_media_flags, True
    )
    flag_counts = flags.groupBy("gbif_id").agg(
        *(count_if(name).alias(name) for name in flags.columns[1:])
    )

    count_columns = (
        "occurrences",
        "in_phyla",
        "complete",
        "top_species",
        "media",
        "media_complete",
        "media_distinct",
    )
    steps = {name: col(name) for name in count_columns} | {
        "curated_train": (col("top_species") - col("top_test")) * col("media_distinct"),
        "curated_test": col("top_test") * col("media_distinct"),
    }
    totals = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step"),
            coalesce(F.sum(n_rows), lit(0)).alias("n_rows"),
            count(when(n_rows > 0, col("gbif_id"))).alias("n_sightings"),
        )
        for step_no, (step, n_rows) in enumerate(steps.items(), 1)
    ]
    return flag_counts.agg(array(*totals).alias("steps")).select(inline("steps"))


def missing_value_profile(
    spark: SparkSession, data: Inputs, *, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Count, per core column, the rows that curation drops because of nulls or missing-value markers.

    ``n_sole_cause`` counts the rows in which this is the only missing core column.
    """
    occurrences = read_table(spark, data, "occurrences").filter(rules.in_phyla())
    missing_flags = occurrences.select(
        array(*(isnull(name) for name in CORE_COLUMNS)).alias("is_null"),
        array(
            *(
                ~all_present(occurrences, [name], rules.missing_markers)
                for name in CORE_COLUMNS
            )
        ).alias("missing"),
    )
    # There are few distinct missing-value patterns, so aggregate by pattern before computing per-column counts.
    pattern_counts = missing_flags.groupBy("is_null", "missing").agg(
        count("*").alias("n_rows")
    )
    per_column = pattern_counts.select(
        posexplode("missing").alias("position", "is_missing"),
        "is_null",
        (size(array_remove("missing", False)) == 1).alias("alone"),
        "n_rows",
    ).filter("is_missing")
    all_positions = spark.range(len(CORE_COLUMNS), numPartitions=1).select(
        col("id").cast("int").alias("position")
    )
    is_null = get("is_null", "position")
    conditions = {"n_null": is_null, "n_marker": ~is_null, "n_sole_cause": col("alone")}
    return (
        per_column.unionByName(all_positions, allowMissingColumns=True)
        .groupBy(get(lit(list(CORE_COLUMNS)), "position").alias("column_name"))
        .agg(
            *(
                F.sum(when(condition, col("n_rows")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def taxon_frequencies(
    spark: SparkSession, data: Inputs, *, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Rank taxa by descending raw row count at each taxonomic rank, grouping missing values as one taxon."""
    taxa = read_table(spark, data, "occurrences").select(
        "line_no",
        *(
            null_if_missing(rank, rules.missing_markers).alias(rank)
            for rank in TAXON_RANKS
        ),
    )
    lineages = taxa.groupBy(*TAXON_RANKS).agg(
        count("*").alias("n_rows"), F.min("line_no").alias("first_seen")
    )
    counts = (
        lineages.unpivot(
            ["n_rows", "first_seen"], list(TAXON_RANKS), "taxon_rank", "taxon"
        )
        .groupBy("taxon_rank", "taxon")
        .agg(F.sum("n_rows").alias("n_rows"), F.min("first_seen").alias("first_seen"))
    )
    ranked = _with_rank_and_percent(counts, "taxon_rank", "first_seen")
    return ranked.select("taxon_rank", "place", "taxon", "n_rows", "percent")


def phylum_class_shares(
    spark: SparkSession,
    data: Inputs,
    *,
    phylum: str = "Ascomycota",
    list_file: PathLike | None = None,
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Compute the distribution of a phylum's train photos by taxonomic class, from ``list_file`` or the exports."""
    if list_file is None:
        occurrences = select_top_species_occurrences(
            read_table(spark, data, "occurrences"), rules
        )
        train_occurrences = occurrences.filter(
            (col("split") == "train") & (col("phylum") == phylum)
        )
        photos = with_photo_counts(
            train_occurrences, read_table(spark, data, "multimedia"), rules
        )
    else:
        photo_list = read_tsv(
            spark,
            list_file,
            ["phylum", "taxon_class"],
            missing_markers=rules.missing_markers,
        )
        photos = photo_list.filter(col("phylum") == phylum).withColumn(
            "n_photos", lit(1)
        )
    counts = photos.groupBy("phylum", "taxon_class").agg(
        F.sum("n_photos").alias("n_rows")
    )
    return _with_rank_and_percent(counts, "phylum", "taxon_class").select(
        "taxon_class", "n_rows", "percent", "place"
    )


def dedup_media_urls(
    spark: SparkSession, data: Inputs, *, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Deduplicate photo URLs, keeping the first in export order, and count the rows and occurrences sharing each."""
    return (
        _group_by_url_and_occurrence(read_table(spark, data, "multimedia"), rules)
        .groupBy("identifier")
        .agg(
            F.min("first_line_no").alias("line_no"),
            min_by("gbif_id", "first_line_no").alias("gbif_id"),
            md5("identifier").alias("unique_id"),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_sightings"),
        )
    )


def urls_across_splits(
    spark: SparkSession, data: Inputs, *, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Find photo URLs shared by train and test occurrences, which would leak across splits without deduplication.

    If ``owner_split`` is 'both', the occurrence that keeps the URL has rows in both splits, so the photo still leaks.
    """
    occurrences = filter_valid_occurrences(
        read_table(spark, data, "occurrences"), rules
    )
    split_flags = occurrences.groupBy("gbif_id").agg(
        bool_or(col("split") == "train").alias("in_train"),
        bool_or(col("split") == "test").alias("in_test"),
    )
    url_splits = adaptive_skew_join(
        _group_by_url_and_occurrence(read_table(spark, data, "multimedia"), rules),
        split_flags,
        ["gbif_id"],
        "left",
    )
    owner_in_train, owner_in_test = (
        min_by(flag, "first_line_no") for flag in ("in_train", "in_test")
    )
    owner_split = (
        when(owner_in_train & owner_in_test, "both")
        .when(owner_in_train, "train")
        .when(owner_in_test, "test")
        .otherwise("none")
    )
    return (
        url_splits.groupBy("identifier")
        .agg(
            count_if("in_train").alias("train_sightings"),
            count_if("in_test").alias("test_sightings"),
            min_by("gbif_id", "first_line_no").alias("owner_gbif_id"),
            owner_split.alias("owner_split"),
        )
        .filter((col("train_sightings") > 0) & (col("test_sightings") > 0))
    )


def species_coverage(
    spark: SparkSession,
    data: Inputs,
    *,
    cap: int = 200,
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """List the selected species with their photo counts and their train photo shortfall relative to ``cap``.

    A species without test photos will have no entry in the species metadata file.
    """
    occurrences = filter_valid_occurrences(
        read_table(spark, data, "occurrences"), rules
    )
    # The unpartitioned window is safe because it only runs over the top `n_species` rows.
    species_rank = row_number().over(Window.orderBy(*species_frequency_order()))
    selected_species = materialize(
        top_species(occurrences, rules).withColumn("place", species_rank)
    )
    selected_occurrences = (
        join_species(occurrences, selected_species, rules, "left_semi")
        .select("gbif_id", "species", "split")
        .distinct()
    )
    photo_counts = (
        with_photo_counts(
            selected_occurrences, read_table(spark, data, "multimedia"), rules
        )
        .groupBy("species")
        .pivot("split", ["train", "test"])
        .sum("n_photos")
        .toDF("species", "train_photos", "test_photos")
    )
    return (
        selected_species.join(photo_counts, "species", "left")
        .fillna(0, ["train_photos", "test_photos"])
        .select(
            "species", "place", "train_rows", "test_rows", "train_photos", "test_photos"
        )
        .withColumn("shortfall", greatest(cap - col("train_photos"), lit(0)))
    )


def _group_by_url_and_occurrence(
    multimedia: DataFrame, rules: CurationRules
) -> DataFrame:
    """Return one row per URL and occurrence. Pre-aggregating on both keys reduces skew from widely shared URLs."""
    return (
        filter_valid_media(multimedia, rules)
        .groupBy("identifier", "gbif_id")
        .agg(F.min("media_line_no").alias("first_line_no"), count("*").alias("n_rows"))
    )


def _with_rank_and_percent(
    counts: DataFrame, group_col: str, tiebreak_col: str
) -> DataFrame:
    """Add ``place`` (rank within the group by descending ``n_rows``) and ``percent`` (share of the group's rows)."""
    order_by = [desc("n_rows"), tiebreak_col]
    ranked = with_row_numbers(
        counts,
        [group_col],
        order_by,
        "place",
        start=1,
        totals={"all_rows": col("n_rows")},
    )
    return ranked.withColumns(
        {
            "place": col("place").cast("int"),
            "percent": 100.0 * col("n_rows") / col("all_rows"),
        }
    )
