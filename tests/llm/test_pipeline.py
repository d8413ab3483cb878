from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from filmsieve.llm import queries
from filmsieve.llm.minhash import MinHash
from filmsieve.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    random_text,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = "\n".join(random_text(seed, 8) for seed in (901, 902, 903))
    clean_rows = [
        (n, f"{random_text(n, 60)}\n{footer}", "en", f"src{n % 3}") for n in range(30)
    ]
    dirty_rows = [
        (40, "12345 !!!", "en", "src0"),
        (41, None, None, None),
        (42, clean_rows[5][1], "en", "src0"),
        (43, random_text(7, 60).upper(), None, "src1"),
    ]
    docs = make_documents_df(spark, clean_rows + dirty_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
        stage_outputs.append(docs.collect())
    id_counts = [Counter(row.doc_id for row in rows) for rows in stage_outputs]

    assert [set(counts) - set(range(30)) for counts in id_counts[:3]] == [
        {42, 43},
        {43},
        set(),
    ]
    assert set(id_counts[2]) == set(range(30))
    assert [row.doc_id for row in stage_outputs[1] if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1])
    assert Counter(row.source for row in stage_outputs[3]) == pytest.approx(
        {"src0": 18.75, "src1": 7.5, "src2": 3.75}, abs=1
    )
    assert id_counts[4] == id_counts[3] and all(
        row.round_trip and row.n_tokens for row in stage_outputs[4]
    )


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Return documents with edge-case and long texts, duplicate rows and ids, nulls and clashing columns."""
    multiline_text = "\n".join(random_text(seed, 9) for seed in range(4))
    rows = [(n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, random_text(20, 200_000), "en", "long"),
        (21, random_text(21, 80), "en", None),
    ]
    rows += [(22, multiline_text, "en", "verse")] * 2 + [
        (23, multiline_text, "en", "verse")
    ]
    rows += [(24, random_text(seed, 80), "en", "ties") for seed in (24, 25)]
    rows += [(None, random_text(26, 80), None, None), (None, None, None, None)]
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    output_columns = (
        "lang_pred",
        "score",
        "n_removed",
        "fingerprint",
        "size",
        "copies",
        "token_ids",
    )
    return materialize(
        with_clashing_columns(
            docs.withColumns(dict.fromkeys(output_columns, F.lit("own")))
        ),
        "odd",
    )


@pytest.fixture(params=["small plans", "large plans"])
def after_stage(request, spark, odd_documents, tmp_path):
    """Return a function that runs a named stage on the edge-case documents and collects its output."""
    if request.param == "large plans":
        request.getfixturevalue("as_if_large")
    stages = dict(corpus_pipeline.STAGES)
    return lambda name: stages[name](spark, odd_documents, str(tmp_path)).collect()


def get_removed_ids(input_rows, output_rows):
    """Count removed rows by doc_id, asserting that no row was added or modified."""
    assert not Counter(output_rows) - Counter(input_rows)
    return Counter(
        row.doc_id for row in (Counter(input_rows) - Counter(output_rows)).elements()
    )


def test_language_stage_drops_rows_without_letters(odd_documents, after_stage):
    removed_ids = get_removed_ids(odd_documents.collect(), after_stage("language_id"))
    assert removed_ids >= Counter([0, 1, 2, 7, None])
    assert removed_ids[None] == 1 and not removed_ids.keys() & range(20, 25)


def test_line_dedup_stage_treats_duplicate_rows_as_one_document(
    odd_documents, after_stage
):
    assert get_removed_ids(
        odd_documents.collect(), after_stage("line_dedup")
    ) == Counter([23])


def test_near_dedup_stage_keeps_one_row_per_component(odd_documents, after_stage):
    removed_ids = get_removed_ids(
        odd_documents.collect(), after_stage("simhash_near_dedup")
    )
    assert removed_ids == Counter([1, 2, None, 22, 23])


def test_mixing_stage_upsamples_rows_without_modifying_them(odd_documents, after_stage):
    input_counts = Counter(odd_documents.collect())
    mixed_rows = after_stage("source_mixing")
    assert_clashing_columns_preserved(mixed_rows)
    # Relative to the long document, every other source is small enough to hit the three-epoch cap.
    assert Counter(mixed_rows) == {
        row: n if row.doc_id == 20 else 3 * n for row, n in input_counts.items()
    }


def test_encoding_stage_round_trips_edge_case_texts(odd_documents, after_stage):
    encoded_rows = after_stage("sentencepiece_encoding")
    assert all(row.round_trip for row in encoded_rows)
    actual = Counter(
        (row.doc_id, row.token_ids is None, row.n_tokens > 0) for row in encoded_rows
    )
    input_rows = odd_documents.collect()
    assert actual == Counter(
        (row.doc_id, row.text is None, bool(row.text)) for row in input_rows
    )


def test_empty_corpus_writes_empty_output(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "ids")])
    assert spark.read.parquet(str(tmp_path / "ids")).select("token_ids").collect() == []


def test_native_operators_use_no_python_udfs_or_rdds(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir)
    fingerprints_df = docs.select(MinHash().fingerprint("text"))
    query_dfs = (
        query(spark, sample_dir)
        for query in (queries.source_mix, queries.line_removals)
    )
    for df in (fingerprints_df, *query_dfs):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            keyword in plan for keyword in ("Python", "Pandas", "Arrow", "RDD")
        )
