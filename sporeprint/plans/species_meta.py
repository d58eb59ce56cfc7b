"""Jobs that build, enrich and flatten species metadata files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, lit

from sporeprint.operators.curation import (
    CurationRules,
    select_top_species_occurrences,
    with_photo_counts,
)
from sporeprint.operators.species_meta import (
    enrich_species_records,
    fetch_pages,
    fetch_summaries,
    parse_file_entries,
    to_meta_struct,
    deduplicate_meta_entries,
    explode_meta_entries,
    extract_page_names,
    build_species_records,
)
from sporeprint.plans.names import MAIN_DATASET
from sporeprint.sources.catalog import Inputs, read_meta_files, read_table
from sporeprint.sources.documents import write_json_arrays, write_json_objects
from sporeprint.sources.fetchers import Fetcher
from sporeprint.sources.locations import Location, PathLike, resolve_location
from sporeprint.sources.schemas import CORE_COLUMNS, META_FIELDS
from sporeprint.sources.tables import Table, new_version
from sporeprint.sources.tsv import read_tsv
from sporeprint.workspace import materialize, resolve_output_dir, report

__all__ = [
    "build_species_meta",
    "enrich_species_meta",
    "flatten_species_meta",
    "page_common_names",
]

PAGE_PREFIX = "https://atlas.example/taxa/"


def build_species_meta(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    dataset: str = MAIN_DATASET,
    lists: PathLike | None = None,
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Build the species metadata file, taking each species' ids and taxonomy from its first curated test row.

    Writes ``meta_files/<dataset>.json``, keyed by species. A class without test rows gets no entry, so the report
    includes both the entry count and the train class count. If ``lists`` points to the output directory of an
    earlier curation job, its ``train`` and ``test`` lists are read instead of the raw exports.
    """
    job_dir = resolve_output_dir(spark, output_dir, "build_species_meta")
    if lists is None:
        occurrences = select_top_species_occurrences(
            read_table(spark, data, "occurrences"), rules
        )
        curated = with_photo_counts(
            occurrences, read_table(spark, data, "multimedia"), rules
        )
    else:
        read_split = partial(
            read_tsv,
            spark,
            columns=["line_no", *CORE_COLUMNS],
            missing_markers=rules.missing_markers,
        )
        train, test = (
            read_split(resolve_location(spark, lists) / split).withColumn(
                "split", lit(split)
            )
            for split in ("train", "test")
        )
        curated = train.union(test).withColumn(
            "gbif_id", col("gbif_id").try_cast("bigint")
        )
    records_by_split = materialize(build_species_records(curated))
    records = records_by_split.filter(col("split") == "test").drop("split")
    _write_meta(records, _meta_file_path(job_dir, dataset), "species")
    counts = records_by_split.agg(
        count_if(col("split") == "test").alias("species_written"),
        count_if(col("split") == "train").alias("train_classes"),
    )
    report(job_dir, **counts.first().asDict())
    return records


def enrich_species_meta(
    spark: SparkSession,
    data: Inputs,
    output_dir: PathLike | None = None,
    *,
    dataset: str = MAIN_DATASET,
    meta_file: PathLike | None = None,
    page_prefix: str = PAGE_PREFIX,
    summary_prefix: str | None = None,
    fetcher: Fetcher | None = None,
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Enrich a species metadata file with common names from taxon pages and with encyclopedia summaries.

    ``meta_file`` is overwritten in place, keyed by species and with unknown fields dropped. If it is omitted, the
    file is first built in the output directory. A species' page URL is ``page_prefix`` followed by its taxon id.
    Pages and summaries are read from their tables by default. With a ``fetcher``, pages are fetched instead, as
    are summaries if ``summary_prefix`` is also set.
    """
    job_dir = resolve_output_dir(spark, output_dir, "enrich_species_meta")
    if meta_file is None:
        build_species_meta(spark, data, job_dir, dataset=dataset, rules=rules)
    meta_path = resolve_location(spark, meta_file or _meta_file_path(job_dir, dataset))
    raw_meta = read_meta_files(spark, meta_path)
    records = deduplicate_meta_entries(explode_meta_entries(raw_meta)).drop("dataset")
    pages = (
        fetch_pages(records, fetcher, page_prefix)
        if fetcher
        else read_table(spark, data, "taxon_pages")
    )
    if fetcher and summary_prefix:
        summaries = fetch_summaries(records, fetcher, summary_prefix)
    else:
        summaries = read_table(spark, data, "species_summaries")
    enriched = materialize(
        enrich_species_records(records, pages, summaries, page_prefix)
    )
    n_species, n_not_found = enriched.agg(
        count("*"), count_if(~col("description_found"))
    ).first()
    if (
        n_species == 0
        and raw_meta.filter(parse_file_entries(col("content")).isNotNull()).isEmpty()
    ):
        raise ValueError(f"{meta_path.uri} is not a complete JSON object or array")
    _write_meta(enriched, meta_path, "entry_no")
    report(job_dir, species_written=n_species, descriptions_not_found=n_not_found)
    return enriched.drop("entry_no")


def flatten_species_meta(
    spark: SparkSession, data: Inputs, output_dir: PathLike | None = None
) -> DataFrame:
    """Convert species metadata files to JSON arrays of flat records and return one row per entry.

    Writes ``meta_files/<dataset>.json`` for each parseable file and lists the others in the ``unreadable`` table.
    """
    job_dir = resolve_output_dir(spark, output_dir, "flatten_species_meta")
    meta_files = read_table(spark, data, "meta_files")
    entries = explode_meta_entries(meta_files)
    is_parseable = parse_file_entries(col("content")).isNotNull()
    with new_version(job_dir / "meta_files") as version:
        version.make_folder()
        write_json_arrays(
            entries,
            version,
            name=concat("dataset", lit(".json")),
            order=["entry_no"],
            record=to_meta_struct(["species", *META_FIELDS]),
            expected=meta_files.filter(is_parseable),
        )
    unreadable = Table(spark, job_dir / "unreadable").replace(
        meta_files.filter(~is_parseable).select("dataset")
    )
    report(job_dir, unreadable_files=unreadable.count())
    return entries


def page_common_names(spark: SparkSession, data: Inputs) -> DataFrame:
    """Extract the title and the common name from every stored taxon page."""
    return extract_page_names(read_table(spark, data, "taxon_pages"))


def _meta_file_path(job_dir: Location, dataset: str) -> Location:
    return job_dir / "meta_files" / f"{dataset}.json"


def _write_meta(records: DataFrame, meta_path: Location, order: str) -> None:
    write_json_objects(
        records,
        meta_path.parent,
        name=lit(meta_path.name),
        order=[order],
        key="species",
        value=to_meta_struct([name for name in META_FIELDS if name in records.columns]),
        expected=records.sparkSession.range(1, numPartitions=1),
    )
