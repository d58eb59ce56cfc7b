from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from sporeprint.llm.mixing import plan_mix
from sporeprint.llm.queries import source_weights
from sporeprint.workspace import create_local_df, materialize
from tests.llm.corpora import (
    make_edge_case_docs,
    documents,
    generate_text,
    sha256,
    read_parquet_rows,
    table,
    with_colliding_columns,
    split_words,
)


def run_stages(spark, input_dir, output_dir):
    corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    return [spark.read.parquet(str(path)) for path in sorted(output_dir.iterdir())]


def test_each_stage_transforms_previous_stage_output(spark, small, tmp_path):
    results = run_stages(spark, small, tmp_path)
    docs = {doc["doc_id"]: doc for doc in read_parquet_rows(small)}
    assert all(result.columns == list(docs[0]) for result in results[:-1])
    filtered, deduplicated, redacted, mixed, encoded = (
        result.drop("token_ids").collect() for result in results
    )

    filtered_ids = {row.doc_id for row in filtered}
    assert (
        sum(
            (label["doc_id"] in filtered_ids) != label["quality"]
            for label in read_parquet_rows(small, "labels")
        )
        <= 4
    )
    assert (
        0.8 * len(filtered)
        < len({row.text for row in deduplicated})
        == len(deduplicated)
        < len({row.text for row in filtered})
    )
    assert (
        {row.doc_id for row in redacted}
        == {row.doc_id for row in deduplicated}
        <= filtered_ids
    )
    changed_ids = {
        row.doc_id for row in redacted if row.text != docs[row.doc_id]["text"]
    }
    assert changed_ids and changed_ids == {
        row.doc_id for row in deduplicated if 'token = "' in row.text
    }
    assert all(
        "token =" not in row.text and row.n_chars == len(row.text) for row in redacted
    )
    redacted_by_id = {row.doc_id: row for row in redacted}
    truncated = set(mixed) - set(redacted)
    assert (
        set(mixed) - truncated < set(redacted)
        and max(Counter(row.doc_id for row in mixed).values()) == 3
    )
    assert all(
        redacted_by_id[row.doc_id].text.startswith(row.text)
        and row.n_chars == len(row.text)
        for row in truncated
    )
    assert len({row.source for row in truncated}) == len(truncated)
    words_by_source = Counter(
        row.source for row in mixed for _ in split_words(row.text)
    )
    assert words_by_source == pytest.approx(
        plan_mix(results[2], source_weights).targets, rel=0.0105
    )
    decoded_hashes = Counter((row.doc_id, row.decoded_sha256) for row in encoded)
    assert decoded_hashes == Counter((row.doc_id, sha256(row.text)) for row in mixed)


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, is_empty):
    docs = documents(spark, []) if is_empty else make_edge_case_docs(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_local_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    *intermediate_results, encoded = run_stages(spark, tmp_path, tmp_path / "stages")
    assert all(result.columns == docs.columns for result in intermediate_results)
    assert [result.count() for result in intermediate_results[:3]] == (
        [0, 0, 0] if is_empty else [12, 11, 11]
    )
    assert encoded.count() == intermediate_results[-1].count()


def test_each_stage_produces_expected_output_for_edge_case_rows(spark, tiny):
    high_quality_ids = {
        label["doc_id"]
        for label in read_parquet_rows(tiny, "labels")
        if label["quality"] == 1
    }
    a, b, c = sorted(
        (
            doc["text"]
            for doc in read_parquet_rows(tiny)
            if doc["doc_id"] in high_quality_ids
        ),
        key=len,
    )[20:23]
    # The spam text and the password are synthetic test data.
    spam_text = "BUY $$$ NOW !!! " * 40
    secret_text = f'{c} password = "made!up pass"'
    rows = [
        (None, a, None, None),
        (None, b, "en", "web"),
        (3, secret_text, "en", "web"),
        (3, secret_text, "en", "web"),
    ]
    docs = with_colliding_columns(table(spark, [*rows, (4, spam_text, "en", "web")]))
    classify, deduplicate, redact, mix, encode = (
        stage for _, stage in corpus_pipeline.STAGES
    )

    def apply_stage(stage, docs):
        result = materialize(stage(spark, docs, tiny))
        assert result.columns == docs.columns
        return result, Counter(row.text for row in result.collect())

    docs, text_counts = apply_stage(classify, docs)
    assert text_counts == {a: 1, b: 1, secret_text: 2}
    docs, text_counts = apply_stage(
        deduplicate,
        docs.union(with_colliding_columns(table(spark, [(5, None, None, None)] * 2))),
    )
    assert text_counts == {a: 1, b: 1, secret_text: 1, None: 2}
    docs, text_counts = apply_stage(redact, docs)
    assert text_counts == {a: 1, b: 1, f'{c} [REDACTED]"': 1, None: 2}
    mixed = apply_stage(mix, docs)[0]
    words_by_source = Counter()
    total_words = sum(len(split_words(text)) for text in text_counts)
    for row in mixed.collect():
        words_by_source[row.source] += len(split_words(row.text))
        assert row.n_chars == len(row.text or "")
    assert words_by_source == pytest.approx(
        {"web": total_words * 5 / 7, None: total_words * 2 / 7}, rel=0.02
    )
    decoded_hashes = Counter(
        row.decoded_sha256 for row in encode(spark, mixed, tiny).collect()
    )
    assert decoded_hashes == Counter(sha256(row.text or "") for row in mixed.collect())


def test_rerun_skips_completed_stages_unless_inputs_changed(
    spark, tmp_path, monkeypatch
):
    calls = []

    def flaky_stage(spark, docs, input_dir):
        calls.append(docs.first().lang)
        suffix_or_error = (
            raise_error("crash made up for the test") if len(calls) == 2 else lit("+")
        )
        return docs.withColumn("lang", concat("lang", suffix_or_error))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, flaky_stage) for name in "abc"]
    )
    documents(spark, [generate_text(9, 1)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_df(spark, [(0, 1)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    run = partial(corpus_pipeline.run, spark, str(tmp_path), str(tmp_path / "stages"))
    with pytest.raises(Exception, match="crash made up"):
        run()
    assert run().collect() == run().collect() and calls == ["en", "en+", "en+", "en++"]
    documents(spark, [generate_text(9, 2)]).write.mode("append").parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run().count() == 2 and calls[4:] == ["en", "en+", "en++"]
