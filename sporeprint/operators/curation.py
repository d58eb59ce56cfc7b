"""Build a dataset of labelled photo URLs from raw occurrence and media records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count, count_if, desc, md5, when

from sporeprint.functions.missing import MISSING_MARKERS, all_present
from sporeprint.operators.joins import adaptive_skew_join
from sporeprint.operators.ranking import keep_first_per_group
from sporeprint.sources.schemas import CORE_COLUMNS, LIST_COLUMNS, MEDIA_COLUMNS

# Species lists up to this size are broadcast; larger ones use a regular join.
_MAX_BROADCAST_SPECIES = 200_000


@dataclass(frozen=True)
class CurationRules:
    """Criteria for including occurrences in the dataset.

    phyla: only occurrences of these phyla are kept.
    test_year: occurrences whose year exactly matches this string form the test split.
    n_species: how many of the most frequent train species to use as classes.
    missing_markers: strings treated as missing values.
    """

    phyla: tuple[str, ...] = ("Basidiomycota", "Ascomycota")
    test_year: str = "2024"
    n_species: int = 1000
    missing_markers: tuple[str, ...] = MISSING_MARKERS

    def in_phyla(self) -> Column:
        return col("phylum").isin(*self.phyla)

    def split(self) -> Column:
        return when(col("obs_year") == self.test_year, "test").otherwise("train")


def filter_valid_occurrences(occurrences: DataFrame, rules: CurationRules) -> DataFrame:
    """Keep occurrences of the configured phyla that have all core columns present, and add their ``split``."""
    is_complete = all_present(occurrences, CORE_COLUMNS, rules.missing_markers)
    return occurrences.filter(rules.in_phyla() & is_complete).select(
        "line_no", rules.split().alias("split"), *CORE_COLUMNS
    )


def filter_valid_media(multimedia: DataFrame, rules: CurationRules) -> DataFrame:
    """Keep media rows that have both an occurrence id and a URL."""
    is_complete = all_present(multimedia, MEDIA_COLUMNS, rules.missing_markers)
    return multimedia.filter(is_complete).select(
        col("line_no").alias("media_line_no"), *MEDIA_COLUMNS
    )


def deduplicate_media_by_url(multimedia: DataFrame, rules: CurationRules) -> DataFrame:
    """Keep the first valid media row per URL, so a shared photo cannot leak between train and test."""
    return keep_first_per_group(
        filter_valid_media(multimedia, rules), ["identifier"], "media_line_no"
    )


def species_counts(occurrences: DataFrame) -> DataFrame:
    """Return train and test row counts and the first train line number per species. Supports streaming input."""
    is_train = col("split") == "train"
    return occurrences.groupBy("species").agg(
        count_if(is_train).alias("train_rows"),
        count_if(~is_train).alias("test_rows"),
        F.min(when(is_train, col("line_no"))).alias("first_train_line_no"),
    )


def species_frequency_order() -> list[Column]:
    """Return the sort order for selecting classes from :func:`species_counts`; ties go to the species seen first."""
    return [desc("train_rows"), asc("first_train_line_no")]


def top_species(occurrences: DataFrame, rules: CurationRules) -> DataFrame:
    """Return the :func:`species_counts` of the species selected as classes."""
    return (
        species_counts(occurrences)
        .filter(col("train_rows") > 0)
        .orderBy(*species_frequency_order())
        .limit(rules.n_species)
    )


def join_species(
    df: DataFrame, species_df: DataFrame, rules: CurationRules, how: str
) -> DataFrame:
    """Join ``df`` to (a projection of) :func:`top_species`, broadcasting it if ``rules.n_species`` is small enough."""
    return df.join(
        (
            broadcast(species_df)
            if rules.n_species <= _MAX_BROADCAST_SPECIES
            else species_df
        ),
        "species",
        how,
    )


def select_top_species_occurrences(
    occurrences: DataFrame, rules: CurationRules
) -> DataFrame:
    """Return the valid occurrences of the species selected as classes.

    Species are selected from train occurrences before photos are joined, so a class may end up without photos.
    """
    valid_df = filter_valid_occurrences(occurrences, rules)
    return join_species(
        valid_df, top_species(valid_df, rules).select("species"), rules, "left_semi"
    )


def join_photos(
    occurrences: DataFrame, multimedia: DataFrame, rules: CurationRules
) -> DataFrame:
    """Join each occurrence row to its deduplicated photos and add ``unique_id``, the MD5 hash of the photo URL."""
    return occurrences.join(
        deduplicate_media_by_url(multimedia, rules), "gbif_id"
    ).withColumn("unique_id", md5("identifier"))


def with_photo_counts(
    occurrences: DataFrame, multimedia: DataFrame, rules: CurationRules
) -> DataFrame:
    """Keep occurrence rows that have photos and add ``n_photos``. A count-only alternative to :func:`join_photos`."""
    counts_df = (
        deduplicate_media_by_url(multimedia, rules)
        .groupBy("gbif_id")
        .agg(count("*").alias("n_photos"))
    )
    return adaptive_skew_join(occurrences, counts_df, ["gbif_id"])


def curate(
    occurrences: DataFrame, multimedia: DataFrame, rules: CurationRules
) -> DataFrame:
    """Build the curated list, with one row per photo of each selected occurrence row."""
    photos_df = join_photos(
        select_top_species_occurrences(occurrences, rules), multimedia, rules
    )
    return photos_df.select("line_no", "media_line_no", "split", *LIST_COLUMNS)
