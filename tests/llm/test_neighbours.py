import math

import numpy as np
import pyarrow as pa
import pytest

from filmsieve.llm import neighbours, queries
from tests.compare import assert_rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


def recall(rows, vectors, query_ids, k=20):
    """Return recall@k against exact search, also asserting scores, order and result counts."""
    hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        results = sorted(
            (row.rank, row.vec_id, row.score)
            for row in rows
            if row.query_id == query_id
        )
        ranks, ids, actual_scores = map(list, zip(*results, strict=True))
        assert ranks == list(range(1, k + 1)) and query_id not in ids
        assert (
            actual_scores
            == sorted(actual_scores, reverse=True)
            == pytest.approx(scores[ids], rel=1e-12)
        )
        scores[query_id] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(query_ids))


def test_recall_on_sample_embeddings(spark, sample_dir):
    embedding_rows = (
        queries.read_corpus_table(spark, sample_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in embedding_rows])
    rows = queries.nearest_neighbours(spark, sample_dir).collect()
    assert recall(rows, vectors, range(0, len(vectors), 20)) >= 0.95


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "crowd of near copies"])
def test_recall_on_random_vectors(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8000, 64))
    if shape == "crowd of near copies":
        vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(sigma=0.3, size=(len(vectors), 1))
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(8000), "embedding": list(vectors)})
    )
    result_df = neighbours.search(
        neighbours.build_index(embeddings_df), embeddings_df.filter("vec_id % 80 = 0")
    )
    assert recall(result_df.collect(), vectors, range(0, 8000, 80)) >= 0.93


def test_search_handles_invalid_vectors_ties_and_duplicates(spark, as_if_large):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0]),
        (6, None),
        (7, []),
        (8, [0.0, -0.0]),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
        (11, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    index = neighbours.build_index(embeddings_df, pivots=8, prefix=3, segment_rows=1)
    result_df = neighbours.search(
        index, embeddings_df.filter("vec_id NOT IN (3, 4)"), block_rows=1
    )
    assert result_df.dtypes[1] == ("rank", "int")
    expected = [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)]
    assert_rows(result_df, [*expected, (5, 1, 3, 5.0), (5, 2, 0, 2.0), (5, 3, 4, -2.0)])


def test_query_batching_does_not_change_results(spark):
    vectors = list(np.random.default_rng(3).normal(size=(600, 8)))
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(600), "embedding": vectors})
    )
    index = neighbours.build_index(embeddings_df, pivots=32, prefix=6)
    unbatched_rows = neighbours.search(index, embeddings_df, k=3).collect()
    assert len(unbatched_rows) == 3 * 600
    assert_rows(
        neighbours.search(index, embeddings_df, k=3, block_rows=130, blocks_per_wave=2),
        unbatched_rows,
    )


def test_inverted_index_footrule_distances_match_definition():
    rng = np.random.default_rng(2)
    query, *prefixes = (rng.permutation(12)[:4].tolist() for _ in range(30))

    def get_rank(prefix, pivot):
        return prefix.index(pivot) if pivot in prefix else 4

    postings = [
        np.array([n for n, prefix in enumerate(prefixes) if p in prefix], int)
        for p in range(12)
    ]
    ranks = [
        np.array([get_rank(prefixes[n], p) for n in postings[p]], int)
        for p in range(12)
    ]
    expected = [
        sum(abs(get_rank(query, p) - get_rank(prefix, p)) for p in range(12))
        for prefix in prefixes
    ]
    assert (
        neighbours.footrule_distances(query, postings, ranks, len(prefixes)).tolist()
        == expected
    )


def test_empty_index_returns_no_neighbours(spark):
    index = neighbours.build_index(spark.createDataFrame([], SCHEMA))
    assert (
        neighbours.search(index, spark.createDataFrame([(1, [1.0])], SCHEMA)).collect()
        == []
    )
