"""Tests for line-level and substring deduplication."""

import random

import duckdb
import numpy as np
import pytest

from filmsieve.llm import queries, statements, substrings
from filmsieve.llm.lines import drop_repeated_lines, remove_repeated_lines
from filmsieve.llm.substrings import remove_repeated_substrings
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_words,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.line_removals, statements.LINE_REMOVALS_SQL, id="lines"),
        pytest.param(
            queries.substring_removals,
            statements.SUBSTRING_REMOVALS_SQL,
            id="substrings",
        ),
    ],
)
def test_sample_results_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).fetchall()
    assert any(0 < removed < total for _, total, removed, _ in expected)
    assert_rows(query(spark, sample_dir), expected)


# Each case is (doc_id, input text, expected text, removed spans); | stands for a newline.
LINE_CASES = [
    (1, "a|b|c|d", "a|b|c|d", []),
    (1, "a|b|c|d", "a|b|c|d", []),
    (2, "x|a|b|c|d|y|b|c|d", "x|y", [(1, 5), (6, 9)]),
    (3, "a|b|c|b|c|d", "", [(0, 6)]),
    (4, "a|b", "a|b", []),
    (5, "p|q|r|s|p|q|r", "p|q|r|s", [(4, 7)]),
    (6, "a|b|c ", "a|b|c ", []),
    (7, "|| ||| |", "|| ||| |", []),
    (8, "", "", []),
    (9, None, None, []),
    (10, "m|m|m|m|m", "m", [(1, 5)]),
    (None, "a|b|c|z", "z", [(0, 3)]),
    *[(20 + copy, f"{copy}|b|c|d", str(copy), [(1, 4)]) for copy in range(20)],
]


def pipes_to_newlines(text):
    return text and text.replace("|", "\n")


def make_line_documents_df(spark):
    rows = [(doc_id, pipes_to_newlines(text)) for doc_id, text, *_ in LINE_CASES]
    return corpus.with_clashing_columns(make_documents_df(spark, rows))


def test_line_dedup_returns_expected_text_and_spans(spark, as_if_large):
    rows = remove_repeated_lines(make_line_documents_df(spark)).collect()
    corpus.assert_clashing_columns_preserved(rows)
    actual = [
        (r.doc_id, r.text, list(map(tuple, r.removed_spans)), r.n_removed) for r in rows
    ]
    expected = [
        (
            doc_id,
            pipes_to_newlines(expected_text),
            spans,
            sum(end - start for start, end in spans),
        )
        for doc_id, _, expected_text, spans in LINE_CASES
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_only_emptied_documents_are_dropped(spark):
    docs = make_line_documents_df(spark)
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (doc_id, pipes_to_newlines(text))
        for doc_id, _, text, _ in LINE_CASES
        if doc_id != 3
    ]
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_line_dedup_handles_long_documents(spark):
    lines = [f"line {n}" for n in range(40_000)]
    edited_lines = [line if n % 5 else f"new {n}" for n, line in enumerate(lines)]
    docs = make_documents_df(
        spark, [(1, "\n".join(lines)), (2, "\n".join(edited_lines))]
    )
    deduped_df = remove_repeated_lines(docs)
    expected = [(1, "\n".join(lines)), (2, "\n".join(edited_lines[::5]))]
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def reference_substring_removal(rows, length):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        ngrams = get_ngrams(text) if doc_id is not None else []
        duplicate_starts = [
            pos for pos, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(length)
        }
        kept_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        span_count = sum(pos - 1 not in removed_positions for pos in removed_positions)
        yield doc_id, " ".join(kept_words), len(split_words(text)), len(
            removed_positions
        ), span_count


def assert_substrings_match(spark, rows, length, **options):
    deduped_df = remove_repeated_substrings(
        corpus.with_clashing_columns(make_documents_df(spark, rows)), length, **options
    )
    result_df = deduped_df.selectExpr(
        "doc_id", "kept_text", "n_words", "n_removed", "size(removed_spans)"
    )
    assert_rows(result_df, reference_substring_removal(rows, length))
    return deduped_df


@pytest.mark.parametrize(("length", "fan_out"), [(1, 100), (6, 100), (5, 2)])
def test_substring_dedup_handles_edge_cases_and_small_vocabulary(
    spark, as_if_large, monkeypatch, length, fan_out
):
    monkeypatch.setattr(substrings, "_SLICE_BYTES", 300)
    monkeypatch.setattr(substrings, "_WINDOWS_PER_MERGE", 10)
    monkeypatch.setattr(substrings, "_MAX_FAN_OUT", fan_out)
    rng = random.Random(length)
    ids = [None, -(2**62), 2**62, *range(40)]
    texts = [
        " ".join(rng.choices(["a", "A", "b\n"], k=rng.randrange(40))) for _ in range(70)
    ]
    rows = [
        (rng.choice(ids), text)
        for text in [*texts, *EDGE_CASE_TEXTS, "z " * 30, "y " + "z " * 30]
    ]
    deduped_df = assert_substrings_match(
        spark, [*rows, *rows[:5]], length, bucket_bytes=500
    )
    corpus.assert_clashing_columns_preserved(deduped_df.take(3))


def test_removes_only_duplicate_passages_of_at_least_fifty_words(spark):
    shared_words = random_text(0, 60).split()
    rows = [
        (
            n,
            " ".join(
                [random_text(n, 30), *shared_words[: 61 - n], random_text(n + 99, 5)]
            ),
        )
        for n in range(1, 15)
    ]
    long_text = random_text(50, 120_000)
    assert_substrings_match(
        spark, [*rows, (20, long_text), (21, f"new {long_text} end")], 50
    )


def test_rolling_hash_depends_only_on_window_tokens():
    tokens = np.array([5, 2**63, 7, 5, 2**63, 7], np.uint64)
    expected = [
        (a * 9 + b * 3 + c) % 2**64 for a, b, c in [(5, 2**63, 7), (2**63, 7, 5)]
    ]
    hashes = substrings._rolling_hashes(tokens, 3, 3).tolist()
    assert hashes[:2] == expected and hashes[3] == hashes[0]


@pytest.mark.parametrize(
    "operator", [remove_repeated_lines, remove_repeated_substrings]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
