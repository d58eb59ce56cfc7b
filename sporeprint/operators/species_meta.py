"""Build and parse species metadata files, which hold each species' IDs, taxonomy, common name and description.

A file is either a JSON object keyed by species or an array of records with a ``species`` field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    get_json_object,
    lit,
    make_valid_utf8,
    posexplode,
    replace,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
)

from sporeprint.functions.numbers import parse_unsigned_integer
from sporeprint.functions.strict_json import parse_array_elements, parse_object_members
from sporeprint.functions.web import common_name, extract_page_title
from sporeprint.operators.joins import lookup_join
from sporeprint.operators.ranking import keep_first_per_group
from sporeprint.sources.fetchers import Fetcher
from sporeprint.sources.schemas import META_FIELDS, META_ID_COLUMNS

_TAXONOMY_COLUMNS = ("phylum", "taxon_class", "taxon_order", "family", "genus")


def build_species_records(occurrences: DataFrame) -> DataFrame:
    """Return IDs and taxonomy per split and species, all from the first row to avoid mixing conflicting values."""
    records = occurrences.select(
        "split",
        "species",
        col("gbif_id").alias("gbif_occ_id"),
        parse_unsigned_integer(col("species_key")).alias("gbif_species_id"),
        parse_unsigned_integer(col("taxon_id")).alias("inat_species_id"),
        *_TAXONOMY_COLUMNS,
        "line_no",
    )
    return keep_first_per_group(records, ["split", "species"], "line_no").drop(
        "line_no"
    )


def extract_page_names(pages: DataFrame) -> DataFrame:
    """Extract ``title`` and ``common_name`` for each page ``url``, ignoring the titles of non-200 responses."""
    titles = pages.select(
        "url",
        extract_page_title(when(col("status") == 200, col("html"))).alias("title"),
    )
    return titles.withColumn("common_name", common_name(col("title")))


def build_page_url(prefix: str) -> Column:
    return concat(lit(prefix), "inat_species_id")


def fetch_pages(records: DataFrame, fetcher: Fetcher, prefix: str) -> DataFrame:
    """Fetch the records' taxon pages and return them in the ``taxon_pages`` schema."""
    urls = records.select(build_page_url(prefix).alias("url")).dropna().distinct()
    return fetcher.fetch(urls).select(
        "url", "status", make_valid_utf8(col("body").cast("string")).alias("html")
    )


def fetch_summaries(records: DataFrame, fetcher: Fetcher, prefix: str) -> DataFrame:
    """Fetch ``species_summaries`` rows from ``<prefix><name>``, which must return JSON with an ``extract`` field."""
    url = concat(lit(prefix), replace(url_encode("species"), lit("+"), lit("%20")))
    titles = records.select(col("species").alias("title"), url.alias("url")).distinct()
    summary = when(
        col("status") == 200, get_json_object(col("body").cast("string"), "$.extract")
    )
    return titles.join(fetcher.fetch(titles.select("url")), "url").select(
        "title", summary.alias("summary")
    )


def enrich_species_records(
    records: DataFrame, pages: DataFrame, summaries: DataFrame, page_prefix: str
) -> DataFrame:
    """Set ``common_name`` and ``description`` on each record, defaulting to an empty string if a lookup fails."""
    base = records.drop("common_name", "description")
    # Parsing a page costs far more than looking it up, so filter the potentially large page table first.
    matched_pages = lookup_join(
        pages,
        base.select(build_page_url(page_prefix).alias("url")),
        ["url"],
        "left_semi",
    )
    return (
        base.withColumn("url", build_page_url(page_prefix))
        .join(
            extract_page_names(matched_pages).select("url", "common_name"),
            "url",
            "left",
        )
        .join(
            summaries.select(col("title").alias("species"), "summary"),
            "species",
            "left",
        )
        .select(
            *base.columns,
            coalesce("common_name", lit("")).alias("common_name"),
            coalesce("summary", lit("")).alias("description"),
            col("summary").isNotNull().alias("description_found"),
        )
    )


def to_meta_struct(columns: list[str]) -> Column:
    """Pack the given columns into a struct using the metadata file's field names."""
    return struct(*(col(name).alias(META_FIELDS.get(name, name)) for name in columns))


def parse_file_entries(content: Column) -> Column:
    """Parse a file into entries with a ``key`` (null for arrays) and raw JSON ``value``; null if parsing fails."""
    array_entries = transform(
        parse_array_elements(content),
        lambda record: struct(
            lit(None).cast("string").alias("key"), record.alias("value")
        ),
    )
    return coalesce(parse_object_members(content), array_entries)


def explode_meta_entries(meta_files: DataFrame) -> DataFrame:
    """Return one row per ``dataset`` and file entry, with a zero-based ``entry_no`` in file order."""
    record_schema = ", ".join(
        f"`{field}` string" for field in ("species", *META_FIELDS.values())
    )
    entries = meta_files.select(
        "dataset",
        posexplode(parse_file_entries(col("content"))).alias("entry_no", "entry"),
    )
    return entries.withColumn(
        "record", from_json("entry.value", record_schema)
    ).selectExpr(
        "dataset",
        "entry_no",
        "coalesce(entry.key, record.species) AS species",
        *(
            f"try_cast(record.`{field}` AS {'bigint' if name in META_ID_COLUMNS else 'string'}) AS {name}"
            for name, field in META_FIELDS.items()
        ),
    )


def deduplicate_meta_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by dataset and species, keeping the last one in file order."""
    return keep_first_per_group(
        entries.filter("species IS NOT NULL"), ["dataset", "species"], -col("entry_no")
    )


def get_species_genera(entries: DataFrame) -> DataFrame:
    """Return the ``genus`` for each dataset and species, excluding species with a null genus."""
    return (
        deduplicate_meta_entries(entries)
        .select("dataset", "species", "genus")
        .filter("genus IS NOT NULL")
    )


def get_dataset_genera(meta_files: DataFrame, dataset: str) -> DataFrame:
    """Return the ``species`` to ``genus`` mapping from one dataset's metadata file."""
    return get_species_genera(
        explode_meta_entries(meta_files.filter(col("dataset") == dataset))
    ).drop("dataset")


def index_genus_labels(entries: DataFrame) -> DataFrame:
    """Assign zero-based indices to each dataset's sorted genera. Group size is bounded by a single metadata file."""
    genera = entries.groupBy("dataset").agg(
        sort_array(collect_set("genus")).alias("genera")
    )
    return genera.select("dataset", posexplode("genera").alias("genus_idx", "genus"))
