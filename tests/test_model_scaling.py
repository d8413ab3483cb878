"""Test that models shuffle few rows per movie and give the same results for any partitioning.

All movies, names and words are synthetic.
"""

import random
from itertools import product

import numpy as np
import pytest

from filmsieve.models.adjusted_scores import director_adjusted_scores
from filmsieve.models.missing_genres import infer_missing_genres
from filmsieve.models.similar import find_similar_films
from filmsieve.operators import skew
from tests import brute_force
from tests.builders import make_cleaned_df, make_record
from tests.compare import assert_rows
from tests.sessions import count_shuffled_and_written_rows

WORDS = ["".join(letters) for letters in product("abcdefgh", repeat=2)]


def make_films_with_summaries(spark, num_movies, words_per_summary):
    rng = random.Random(1)
    records = [
        make_record(
            movie_id,
            genres=f"g{movie_id % 7}",
            summary=" ".join(rng.sample(WORDS, words_per_summary)),
        )
        for movie_id in range(num_movies)
    ]
    return make_cleaned_df(spark, records)


def test_genre_inference_does_not_shuffle_a_row_per_movie_term_pair(
    spark, tmp_path, as_if_large
):
    movies_df = make_films_with_summaries(spark, 600, 40)
    assert (
        600
        < count_shuffled_and_written_rows(
            spark, tmp_path, lambda: infer_missing_genres(movies_df)
        )
        < 600 * 15
    )


def make_films_with_tags(spark, num_movies):
    rng = random.Random(2)
    records = [
        make_record(
            movie_id,
            genres="/".join(rng.sample("abcdefgh", 4)),
            countries=",".join(rng.sample("ABCDE", 2)),
            directors="/".join(rng.sample(WORDS, 2)),
        )
        for movie_id in range(num_movies)
    ]
    return make_cleaned_df(spark, records)


def test_similarity_search_does_not_shuffle_a_row_per_subset_or_candidate(
    spark, tmp_path
):
    movies_df = make_films_with_tags(spark, 300)
    assert (
        300
        < count_shuffled_and_written_rows(
            spark, tmp_path, lambda: find_similar_films(movies_df).collect()
        )
        < 300 * 40
    )


@pytest.mark.parametrize("rare_up_to", [0, 30])
def test_similarity_search_is_independent_of_block_size(spark, monkeypatch, rare_up_to):
    movies_df = make_films_with_tags(spark, 200)
    single_block_rows = find_similar_films(movies_df).collect()
    monkeypatch.setattr("filmsieve.models.similar.SUBSETS_PER_BLOCK", 25_000)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rare_up_to)
    assert len(single_block_rows) == 200 * 5
    assert_rows(find_similar_films(movies_df), single_block_rows)


def test_solver_iterations_do_not_shuffle_a_row_per_director(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    rng = random.Random(3)
    records = [
        make_record(
            movie_id,
            directors=f"d{rng.randrange(1000)}" if movie_id % 10 else "studio",
            genres=rng.choice("abcd"),
            year=rng.randint(2000, 2005),
            rating_score=rng.randint(1, 10),
        )
        for movie_id in range(2000)
    ]
    valid_df = make_cleaned_df(spark, records)
    result_rows = []
    shuffled_and_written_rows = count_shuffled_and_written_rows(
        spark,
        tmp_path,
        lambda: result_rows.extend(director_adjusted_scores(valid_df).collect()),
    )
    scores = {row.director: row.adjusted_score for row in result_rows}
    assert scores == pytest.approx(
        brute_force.adjusted_scores(valid_df.collect()), rel=1e-5
    )
    assert sum(row.movie_count for row in result_rows) == 2000
    assert 2000 < shuffled_and_written_rows < 2000 * 15
