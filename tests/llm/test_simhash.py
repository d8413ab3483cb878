import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from filmsieve.llm import queries, simhash
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_words,
)


def signed(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[pos : pos + 3]).encode(), 42)
        for pos in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(fingerprints):
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def test_sample_components_match_brute_force(spark, sample_dir, sample_documents):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text) for row in sample_documents
    }
    labels = reference_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", labels[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(queries.simhash_components(spark, sample_dir), expected)


def test_near_duplicates_are_grouped_transitively(spark):
    words, texts = random_text(0, 3000).split(), {}
    for step in range(60):
        words[step * 50] = "changed"
        texts[step * 7 % 60] = " ".join(words)
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    labels = reference_components(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[label]).bit_count() > 2
        for doc_id, label in labels.items()
    )
    components_df = simhash.near_duplicate_components(
        make_documents_df(spark, list(texts.items()))
    )
    assert_rows(components_df.drop("fingerprint"), labels.items())


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", random_text(1, 70_000)]
    fingerprints_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", simhash.simhash("text")
    )
    assert_rows(
        fingerprints_df,
        enumerate(signed(reference_fingerprint(text)) for text in texts),
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(1, 2), (2, 2), (2, 4), (3, 8), (4, 16)]
)
def test_grid_join_finds_all_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng, fingerprints = random.Random(distance), set()
    for value in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]:
        for _ in range(40):
            fingerprints.add(value)
            value ^= 1 << rng.choice([0, 1, 2, 3, 17, 40, 61, 62, 63])
    expected = [
        sorted(map(signed, pair))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    fingerprints_df = make_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    assert_rows(
        simhash.find_close_fingerprints(
            fingerprints_df, distance, segment_bits
        ).distinct(),
        expected,
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "  "),
    (4, random_text(1, 40)),
    (4, random_text(1, 40)),
    (None, random_text(1, 40).upper()),
    (4, random_text(2, 40)),
    (None, random_text(3, 40)),
    (None, random_text(3, 40)),
    *[(10 + copy, random_text(4, 40)) for copy in range(30)],
]


def test_components_handle_null_ids_duplicates_and_skew(spark, as_if_large):
    components_df = simhash.near_duplicate_components(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        *[(4, 4)] * 3,
        (None, 4),
        (None, None),
        (None, None),
    ]
    assert_rows(
        components_df.drop("fingerprint"),
        [*expected, *[(10 + n, 10) for n in range(30)]],
    )


def test_dedup_keeps_one_row_per_component(spark):
    docs = corpus.with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduped_df = simhash.drop_near_duplicates(docs)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in rows) == {1: 1, 4: 2, None: 1, 10: 1}
    corpus.assert_clashing_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.near_duplicate_components(make_documents_df(spark, [])).collect() == []
    )
