import hashlib

import pandas as pd
import pytest

from sporeprint.functions.missing import MISSING_MARKERS
from sporeprint.operators.curation import CurationRules
from sporeprint.plans import curation, curation_sql
from sporeprint.sources.schemas import (
    CORE_COLUMNS,
    EXPORT_HEADERS,
    LIST_COLUMNS,
    MissingColumnsError,
)
from tests.builders import published, save_tables, make_tables
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows


def make_single_photo_tables(spark, occurrence_overrides):
    occurrences = [{"gbif_id": i} | row for i, row in enumerate(occurrence_overrides)]
    media = [
        {"gbif_id": i, "identifier": f"u{i}"} for i in range(len(occurrence_overrides))
    ]
    return make_tables(spark, occurrences=occurrences, multimedia=media)


def read_curated_output(spark, output_dir):
    parts = [
        pd.read_csv(part, sep="\t", dtype=str)
        for part in published(spark, output_dir).glob("part-*")
    ]
    return pd.concat(parts)


def test_drops_only_nulls_and_exact_missing_markers(spark):
    codes = [*MISSING_MARKERS, None, "Nan", " NA", "none"]
    data = make_single_photo_tables(spark, [{"country_code": code} for code in codes])
    curated_rows = curation.build_curated_list(spark, data, CurationRules()).collect()
    assert {row.country_code for row in curated_rows} == set(codes[-3:])
    rules_allowing_na = CurationRules(
        missing_markers=tuple(marker for marker in MISSING_MARKERS if marker != "NA")
    )
    assert "NA" in {
        row.country_code
        for row in curation.build_curated_list(spark, data, rules_allowing_na).collect()
    }


def test_assigns_test_split_only_on_exact_year_match(spark):
    data = make_single_photo_tables(
        spark, [{"obs_year": year} for year in ("2024", "2024.0", " 2024", "2025")]
    )
    rows = curation.build_curated_list(spark, data, CurationRules()).collect()
    assert [row.obs_year for row in rows if row.split == "test"] == ["2024"]
    assert len(rows) == 4


def test_ranks_species_on_train_rows_and_breaks_ties_by_input_order(spark):
    occurrences = [{"species": "Only test", "obs_year": "2024"}] * 5 + [
        {"species": name} for name in "ZYAAZYBBB"
    ]
    coverage_df = curation.species_coverage(
        spark,
        make_single_photo_tables(spark, occurrences),
        rules=CurationRules(n_species=2),
    )
    assert [
        (row.species, row.place, row.shortfall)
        for row in coverage_df.sort("place").collect()
    ] == [
        ("B", 1, 197),
        ("Z", 2, 198),
    ]


def test_url_deduplication_keeps_first_row_even_without_matching_occurrence(spark):
    media = [
        (None, "a"),
        (1, "a"),
        (2, "a"),
        (99, "b"),
        (1, "b"),
        (1, "A"),
        (1, "null"),
    ]
    data = make_tables(
        spark,
        occurrences=[{"gbif_id": 1}, {"gbif_id": 2}, {"gbif_id": 1}],
        multimedia=[{"gbif_id": gbif_id, "identifier": url} for gbif_id, url in media],
    )
    rows = curation.build_curated_list(spark, data, CurationRules()).collect()
    assert sorted((row.line_no, row.identifier) for row in rows) == [
        (1, "A"),
        (1, "a"),
        (3, "A"),
        (3, "a"),
    ]
    assert all(
        row.unique_id == hashlib.md5(row.identifier.encode()).hexdigest()
        for row in rows
    )


def test_writes_splits_and_overwrites_on_rerun(spark, tmp_path):
    special_chars = 'a\t"b"\n\\c '
    curation.curate_dataset(
        spark, make_single_photo_tables(spark, [{}, {}, {"obs_year": "2024"}]), tmp_path
    )
    assert (
        len(read_curated_output(spark, tmp_path / "train")),
        len(read_curated_output(spark, tmp_path / "test")),
    ) == (2, 1)
    curation.curate_dataset(
        spark,
        make_single_photo_tables(spark, [{"state_province": special_chars}]),
        tmp_path,
    )
    train_pdf = read_curated_output(spark, tmp_path / "train")
    test_pdf = read_curated_output(spark, tmp_path / "test")
    assert tuple(train_pdf.columns) == tuple(test_pdf.columns) == LIST_COLUMNS
    assert (train_pdf.state_province.tolist(), len(test_pdf)) == ([special_chars], 0)


def test_tsv_exports_produce_same_output_as_parquet_tables(spark, tiny, tmp_path):
    for name in ("occurrences", "multimedia"):
        pdf = pd.read_parquet(
            f"{tiny}/{name}.parquet", dtype_backend="pyarrow"
        ).sort_values("line_no")
        pdf = pdf.drop(columns="line_no").rename(columns=EXPORT_HEADERS)
        pdf[sorted(pdf.columns)].to_csv(tmp_path / f"{name}.tsv", sep="\t", index=False)
    curated_df = curation.curate_dataset(spark, tmp_path, tmp_path / "out")
    expected = [row[2:] for row in fetch_sql_rows(tiny, curation_sql.CURATE_DATASET)]
    assert_same_rows(curated_df.drop("line_no", "media_line_no").collect(), expected)


def test_missing_column_error_includes_column_name(spark):
    data = make_single_photo_tables(spark, [{}])
    with pytest.raises(
        MissingColumnsError, match="occurrences lacks the column.s. genus"
    ):
        curation.curate_dataset(
            spark, data | {"occurrences": data["occurrences"].drop("genus")}
        )


def test_fixed_size_reports_return_zero_counts_for_empty_input(spark):
    data = make_single_photo_tables(spark, [])
    assert [
        tuple(row)[2:] for row in curation.curation_funnel(spark, data).collect()
    ] == [(0, 0)] * 9
    assert sorted(curation.missing_value_profile(spark, data).collect()) == sorted(
        (c, 0, 0, 0) for c in CORE_COLUMNS
    )


@pytest.mark.parametrize("name", curation.__all__)
def test_edge_case_exports_match_sql(spark, tmp_path, name):
    occurrences = [
        {"gbif_id": 1},
        {"gbif_id": 1, "obs_year": "2024"},
        {"gbif_id": 2, "obs_year": "2024", "species": "alpha"},
        {"gbif_id": 3, "taxon_class": "\U0001f344"},
        {"gbif_id": 4, "taxon_class": "\uffff"},
        {"gbif_id": 5, "phylum": None},
        {"gbif_id": 6, "genus": None, "family": "NA"},
        {"gbif_id": 7, "species": ""},
    ]
    media = [
        (1, "both"),
        (9, "none"),
        (2, "none"),
        (3, "none"),
        (2, "test"),
        (3, "test"),
        (3, "x"),
        (4, "y"),
        (None, "z"),
    ]
    data = make_tables(
        spark,
        occurrences=occurrences,
        multimedia=[{"gbif_id": i, "identifier": url} for i, url in media * 2],
    )
    data_dir = save_tables(data, tmp_path)
    assert_matches_sql(
        getattr(curation, name)(spark, data_dir),
        data_dir,
        getattr(curation_sql, name.upper()),
    )
