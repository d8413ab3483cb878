"""Test report edge cases and the error bounds of approximate reports."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil

from pyspark.sql import functions as F

from filmsieve.operators.cleaning import filter_valid_movies
from filmsieve.reports import (
    countries,
    directors,
    genres,
    popularity,
    rankings,
    ratings,
    words,
)
from tests.brute_force import names
from tests.builders import make_cleaned_df, make_record
from tests.compare import assert_rows


def test_duplicate_genre_counts_twice_in_stats_and_once_in_pairs(spark):
    movies_df = make_cleaned_df(spark, [make_record(1, genres="a,b,a")])
    assert_rows(
        genres.genre_stats(movies_df),
        [("a", 2, 7.0, 7.0), ("b", 1, 7.0, 7.0)],
        ordered=True,
    )
    assert_rows(genres.genre_pairs(movies_df), [("a + b", 1)])


def test_decade_top_genres_breaks_ties_by_name(spark):
    top_genres_df = genres.decade_top_genres(
        make_cleaned_df(spark, [make_record(1, genres="d/c/b/a")])
    )
    assert_rows(top_genres_df, [(2010, genre, 1) for genre in "abc"], ordered=True)


def test_rankings_merge_padded_names_only_when_trim_keys_is_set(spark):
    movies_df = make_cleaned_df(
        spark,
        [
            make_record(1, directors="A, B", countries="A, B"),
            make_record(2, directors="B", countries="B"),
        ],
    )
    for report in (directors.prolific_directors, countries.top_countries):
        untrimmed_df, trimmed_df = (
            report(movies_df, trim_keys=trim).drop("avg_rating") for trim in (0, 1)
        )
        assert_rows(untrimmed_df, [("B", 1), ("A", 1), ("B", 1)], ordered=True)
        assert_rows(trimmed_df, [("B", 2), ("A", 1)], ordered=True)


def test_unknown_director_is_ranked_but_has_no_profile(spark):
    movies_df = make_cleaned_df(
        spark, [make_record(movie_id, directors=None) for movie_id in range(3)]
    )
    assert_rows(directors.steadiest_directors(movies_df), [("Unknown", 3, 7.0, 0.0)])
    assert_rows(directors.director_profiles(movies_df), [])


def test_top_rated_breakdown_is_limited_to_100_movies(spark):
    movies_df = make_cleaned_df(
        spark, [make_record(movie_id, rating_score=9) for movie_id in range(101)]
    )
    assert_rows(ratings.decade_counts(rankings.top_rated(movies_df)), [(2010, 100)])


def test_movie_with_median_votes_is_neither_overlooked_nor_overhyped(spark):
    report_df = popularity.acclaim_vs_popularity(
        make_cleaned_df(spark, [make_record(1, rating_score=9)])
    )
    labels = (popularity.OVERLOOKED_LABEL, popularity.OVERHYPED_LABEL)
    assert_rows(report_df, [(label, 0, None, None) for label in labels], ordered=True)


def test_yearly_median_is_not_interpolated(spark):
    movies_df = make_cleaned_df(
        spark,
        [make_record(votes, rating_count=votes) for votes in (100, 200, 300, 400)],
    )
    for accuracy in (None, 10_000):
        joined_df = popularity.join_yearly_median(movies_df, accuracy=accuracy)
        assert_rows(joined_df.select("median_rating_count"), [(200,)] * 4)


def test_correlation_is_null_for_constant_and_stable_for_near_constant_input(spark):
    movies = [(1995, 7.1, 100), (1996, 7.1, 200), (1997, 7.1, 300)]
    movies += [(2005, 6, 2_000_000_001), (2006, 7, 2_000_000_000)]
    records = [
        make_record(year, year=year, rating_score=score, rating_count=votes)
        for year, score, votes in movies
    ]
    rows = popularity.popularity_score_correlation(
        make_cleaned_df(spark, records)
    ).collect()
    correlations = {row.scope: (row.pearson, row.spearman) for row in rows}
    assert correlations["1990"] == (None, None)
    assert [round(value, 8) for value in correlations["2000"]] == [-1, -1]


def test_vote_quantiles_are_observed_values_within_rank_tolerance(sample_movies):
    valid_df = filter_valid_movies(sample_movies)
    votes = defaultdict(list)
    for movie in valid_df.orderBy("rating_count").collect():
        for genre in set(movie.genres_array):
            votes[genre].append(movie.rating_count)
    rows = genres.vote_quantiles(valid_df).collect()
    assert len(rows) == 5 * len(votes)
    for genre, pct, count, value in rows:
        min_rank = bisect_left(votes[genre], value) + 1
        max_rank = bisect_right(votes[genre], value)
        tolerance = 1 + count / 100
        assert count == len(votes[genre]) and min_rank <= max_rank
        assert min_rank - tolerance <= ceil(count * pct / 100) <= max_rank + tolerance


def test_director_counts_are_within_tolerance_and_movie_counts_are_exact(
    sample_movies, awkward_movies
):
    movies_df = sample_movies.union(awkward_movies)
    movie_counts = Counter()
    distinct_directors = defaultdict(set)
    for movie in movies_df.collect():
        for country in names(movie.countries, ","):
            for scope in (str(movie.decade), "all"):
                movie_counts[country, scope] += 1
                distinct_directors[country, scope] |= names(movie.directors)
    rows = countries.directors_per_country(movies_df).collect()
    assert {row[:2]: row.movie_count for row in rows} == movie_counts
    for row in rows:
        exact_count = len(distinct_directors[row[:2]])
        assert abs(row.director_count - exact_count) <= 0.03 * exact_count


def test_frequent_words_meet_error_bounds_when_vocabulary_exceeds_sketch_capacity(
    spark,
):
    skewed_word = F.concat(F.lit("w"), F.floor(1 / (F.rand(1) + 1e-4)))
    unique_word = F.concat(F.lit("u"), "id")
    lines_df = spark.range(150_000, numPartitions=3).select(
        F.concat_ws(" ", skewed_word, unique_word).alias("line_text")
    )
    exact_counts = dict(words.word_counts(lines_df).filter("word_count > 1").collect())
    rows = words.frequent_words(lines_df).collect()
    assert {row.word for row in rows} >= {
        word for word, count in exact_counts.items() if count >= 300
    }
    for word, estimate, total in rows:
        assert (
            total == 300_000
            and exact_counts[word] >= 150
            and abs(estimate - exact_counts[word]) <= 150
        )
