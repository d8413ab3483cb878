import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from filmsieve.llm import minhash
from filmsieve.llm.minhash import MinHash, as_hex, compare_revisions
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_clashing_columns,
    split_words,
)

REVISION_SCHEMA = "doc_id long, text string, edited_text string, next_id long"


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def chained_hash(*values):
    """Reproduce Spark's multi-column ``xxhash64``, where each hash seeds the next."""
    seed = 42
    for value in values:
        seed = xxh64_intdigest(value, seed)
    return seed


def plain_fingerprint(text):
    bin_mins = {}
    for value in sorted(
        chained_hash(*map(str.encode, shingle)) for shingle in shingles(text)
    ):
        bin_mins.setdefault((value >> 57) ^ 64, value)

    def densify(bin_index):
        source_bin = next(
            probe for probe in minhash._probe_order(bin_index, 128) if probe in bin_mins
        )
        return chained_hash(
            bin_mins[source_bin].to_bytes(8, "little"), bin_index.to_bytes(4, "little")
        )

    return bytes(
        (bin_mins[n] if n in bin_mins else densify(n)) % 256 for n in range(128)
    ).hex()


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 6),
        random_text(2, 100),
        random_text(3, 60_000),
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    result_df = docs.select("doc_id", as_hex(MinHash().fingerprint("text")))
    assert_rows(result_df, enumerate(map(plain_fingerprint, texts)))


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(bins=256, bits=1), MinHash(bits=2)], ids=str
)
@pytest.mark.parametrize("length", [16, 600])
def test_similarity_estimates_jaccard_without_bias(spark, scheme, length):
    pairs = [
        (
            random_text(seed, length),
            f"{random_text(seed, length * 3 // 4)} {random_text(seed + 999, length // 4)}",
        )
        for seed in range(100)
    ]
    exact_jaccard = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    similarity = scheme.similarity(scheme.fingerprint("a"), scheme.fingerprint("b"))
    estimates = make_df(spark, pairs, "a string, b string").select(similarity).collect()
    errors = np.ravel(estimates) - exact_jaccard
    assert abs(errors.mean()) < 0.025 and errors.std() < 0.08


def test_compare_revisions_handles_nulls_and_duplicates(spark):
    text = random_text(1, 300)
    rows = [
        (1, text, text.replace(" ", "\n"), 2),
        (2, text, random_text(2, 300), 9),
        (None, None, "", 3),
    ]
    rows += [(3, "", None, None)] * 2
    result_df = compare_revisions(
        with_clashing_columns(make_df(spark, rows, REVISION_SCHEMA))
    )
    rounded_df = result_df.select(
        "doc_id", "n_chars", F.round("near_edited", 1), "near_next"
    )
    expected = [
        (1, len(text), 1.0, 1.0),
        (2, len(text), 0.0, None),
        (None, 0, 1.0, 1.0),
    ]
    assert_rows(rounded_df, expected + [(3, 0, 1.0, None)] * 2)
    assert (
        result_df.filter("doc_id = 3").first().edited_sha256
        == hashlib.sha256().hexdigest()
    )


def test_handles_empty_input_and_rejects_invalid_bin_count(spark):
    assert compare_revisions(make_df(spark, [], REVISION_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        MinHash(bins=100)
