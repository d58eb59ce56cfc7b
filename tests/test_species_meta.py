import html
import json
import re

import pytest

from sporeprint.plans import species_meta
from sporeprint.plans.species_meta import PAGE_PREFIX
from sporeprint.plans.species_meta_sql import BUILD_SPECIES_META
from tests.builders import published, read_rows, read_output_rows, table, make_tables
from tests.comparison import assert_same_rows, fetch_sql_rows

META_OUTPUT_PATH = "meta_files/photos_main.json"


def reference_titles(data_dir):
    titles = {}
    for page in read_rows(data_dir, "taxon_pages"):
        match = re.search(r"<title[^>]*>(.*?)</title>", page["html"] or "", re.I | re.S)
        titles[page["url"]] = (
            html.unescape(match[1]) if match and page["status"] == 200 else None
        )
    return titles


def test_title_extraction_handles_edge_cases(spark):
    expected = {
        "<TITLE lang='a>b'\n>Cap\n (Alpha)</TiTle ><title>second</title>": (
            "Cap\n (Alpha)",
            "Cap\n",
        ),
        "<title>&amp;amp; &nbsp;(x) &#40;&#x2019;&eacute;</title>": (
            "&amp; \xa0(x) (’é",
            "&amp; \xa0(x)",
        ),
        "<title></title><title>second</title>": ("", ""),
        "<titlebar>no</titlebar><title>> yes</title>": ("> yes", "> yes"),
        "<!-- <title>old</title> --><script>'<title>js</title>'</script><title>real</title>": (
            "real",
            "real",
        ),
        "<title " + "a=b " * 20_000 + ">long</title>": ("long", "long"),
        "<p>none</p>": (None, ""),
    }
    pages = [{"url": text, "html": text} for text in expected] + [{"url": "null"}]
    pages += [
        {"url": str(status), "status": status, "html": "<title>Error</title>"}
        for status in (404, 301, None)
    ]
    rows = species_meta.page_common_names(
        spark, make_tables(spark, taxon_pages=pages)
    ).collect()
    expected |= dict.fromkeys(["null", "404", "301", "None"], (None, ""))
    assert {row.url: tuple(row)[1:] for row in rows} == expected


def test_titles_match_reference_regex(spark, tables):
    expected = [
        (url, title, (title or "").split(" (")[0])
        for url, title in reference_titles(tables).items()
    ]
    assert_same_rows(species_meta.page_common_names(spark, tables).collect(), expected)


def test_species_record_takes_all_fields_from_first_test_split_row(spark, tmp_path):
    occurrences = [
        {"gbif_id": 1, "genus": "Train"},
        {
            "gbif_id": 9,
            "obs_year": "2024",
            "genus": "Z",
            "family": "A",
            "taxon_id": "12.0",
        },
        {"gbif_id": 3, "obs_year": "2024", "genus": "A", "family": "Z"},
        {"gbif_id": 4, "species": "Train only"},
    ]
    media = [
        {"gbif_id": row["gbif_id"], "identifier": f"u{i}"}
        for i, row in enumerate(occurrences)
    ]
    species_meta.build_species_meta(
        spark, make_tables(spark, occurrences=occurrences, multimedia=media), tmp_path
    )
    record = {
        "gbifOccID": 9,
        "gbifSpeciesID": 7,
        "inatSpeciesID": None,
        "phylum": "Ascomycota",
    }
    record |= {"class": "7", "order": "7", "family": "A", "genus": "Z"}
    assert json.loads((tmp_path / META_OUTPUT_PATH).read_text()) == {"Alpha": record}
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "species_written": 1,
        "train_classes": 2,
    }


def test_enrichment_matches_reference_lookups_and_is_idempotent(
    spark, tables, tmp_path
):
    titles = reference_titles(tables)
    summaries = {
        row["title"]: row["summary"] for row in read_rows(tables, "species_summaries")
    }
    expected = []
    for row in fetch_sql_rows(tables, BUILD_SPECIES_META):
        title = titles.get(f"{PAGE_PREFIX}{row[3]}") or ""
        summary = summaries.get(row[0])
        expected.append(
            (*row, title.split(" (")[0], summary or "", summary is not None)
        )
    assert_same_rows(
        species_meta.enrich_species_meta(spark, tables, tmp_path).collect(), expected
    )

    first_output = (tmp_path / META_OUTPUT_PATH).read_bytes()
    enriched_fields = {
        name: (record["commonName"], record["desc"])
        for name, record in json.loads(first_output).items()
    }
    assert enriched_fields == {row[0]: row[-3:-1] for row in expected}
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["descriptions_not_found"] == sum(not row[-1] for row in expected)
    species_meta.enrich_species_meta(
        spark, tables, tmp_path, meta_file=tmp_path / META_OUTPUT_PATH
    )
    assert (tmp_path / META_OUTPUT_PATH).read_bytes() == first_output


def test_malformed_meta_file_is_not_overwritten(spark, tmp_path):
    # Synthetic file, intentionally truncated.
    (tmp_path / "meta.json").write_text('{"A": {"genus": "G')
    data = make_tables(spark, taxon_pages=[], species_summaries=[])
    with pytest.raises(ValueError, match="not a complete JSON"):
        species_meta.enrich_species_meta(spark, data, meta_file=tmp_path / "meta.json")
    assert (tmp_path / "meta.json").read_text() == '{"A": {"genus": "G'


def test_flattening_preserves_order_rejects_malformed_files_and_is_idempotent(
    spark, tmp_path
):
    valid_files = {
        "keyed é+ %": ' {"Z\\u00e9": {"genus": "", "desc": "a\\n\\"b\\"", "gbifOccID": 9007199254740993}, "A": null}\n',
        "flat": '[{"species": "A", "genus": "G1"}, {"genus": null}, {"species": "A", "genus": "G2", "extra": [1]}]',
        "empty": "{}",
    }
    # Synthetic files, intentionally malformed.
    malformed = [
        '{"A": {"genus": "G"}',
        '{"A": {}} x',
        '{"A": {}},{"B": {}}',
        '[{"species": "A"}]]',
        "{'A': {}}",
        "7",
        "",
    ]
    contents = valid_files | {f"broken {i}": text for i, text in enumerate(malformed)}
    data = make_tables(
        spark,
        meta_files=[
            {"dataset": name, "content": text} for name, text in contents.items()
        ],
    )
    entries_df = species_meta.flatten_species_meta(spark, data, tmp_path / "once")
    assert sorted(
        entries_df.select(
            "dataset", "entry_no", "species", "genus", "description", "gbif_occ_id"
        ).collect()
    ) == [
        ("flat", 0, "A", "G1", None, None),
        ("flat", 1, None, None, None, None),
        ("flat", 2, "A", "G2", None, None),
        ("keyed é+ %", 0, "Zé", "", 'a\n"b"', 9007199254740993),
        ("keyed é+ %", 1, "A", None, None, None),
    ]
    assert {
        row.dataset for row in read_output_rows(spark, tmp_path / "once/unreadable")
    } == contents.keys() - valid_files.keys()

    rerun_df = species_meta.flatten_species_meta(
        spark, tmp_path / "once", tmp_path / "twice"
    )
    assert_same_rows(rerun_df.collect(), entries_df.collect())
    first_output, second_output = (
        {
            f.stem: f.read_text()
            for f in published(spark, tmp_path / d / "meta_files").iterdir()
        }
        for d in ("once", "twice")
    )
    assert first_output == second_output
    assert {name: len(json.loads(text)) for name, text in first_output.items()} == {
        "keyed é+ %": 2,
        "flat": 3,
        "empty": 0,
    }
