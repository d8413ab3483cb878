"""Test models against held-out data and, where available, exact solutions."""

import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmsieve.models import (
    adjusted_scores,
    missing_genres,
    missing_years,
    scores,
    segments,
)
from filmsieve.models.similar import find_similar_films
from filmsieve.operators.cleaning import filter_valid_movies
from filmsieve.plans.inputs import load_raw_records
from tests import brute_force
from tests.builders import make_cleaned_df, make_raw_df, make_record
from tests.compare import assert_rows
from tests.sessions import run_concurrently


def test_score_prediction_beats_mean_baseline_without_label_leakage(sample_movies):
    predictions_df, (metrics,) = scores.predict_score(sample_movies)
    rows = predictions_df.collect()
    errors = [
        row.predicted_score - row.rating_score for row in rows if row.subset == "test"
    ]
    assert len(rows) == sample_movies.count()
    assert metrics.rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))
    assert metrics.test_films >= 500 and metrics.rmse < 0.8 * metrics.baseline_rmse

    is_held_out = F.col("movie_id").rlike("[05]$") & (F.col("rating_score") > 0)
    perturbed_score = F.when(is_held_out, 1.0).otherwise(F.col("rating_score"))
    rerun_df = scores.predict_score(
        sample_movies.withColumn("rating_score", perturbed_score)
    ).predictions
    assert_rows(
        rerun_df.drop("rating_score"), predictions_df.drop("rating_score").collect()
    )


def test_rating_level_classifier_meets_macro_recall_threshold(sample_movies):
    predictions_df, confusion_matrix = scores.classify_rating_level(sample_movies)
    test_rows = predictions_df.filter("subset = 'test'").collect()
    pair_counts = Counter((row.rating_level, row.predicted_level) for row in test_rows)
    level_counts = Counter(row.rating_level for row in test_rows)
    assert {row[:2]: row.test_films for row in confusion_matrix} == pair_counts
    assert (
        np.mean(
            [pair_counts[level, level] / count for level, count in level_counts.items()]
        )
        > 0.55
    )
    assert all(1 / 3 <= row.confidence <= 1 for row in test_rows)


def test_genre_inference_beats_most_common_genre_baseline(sample_movies):
    predictions_df, (metrics,) = missing_genres.infer_missing_genres(sample_movies)
    test_rows = (
        predictions_df.filter("subset = 'test'")
        .join(sample_movies, "movie_id")
        .collect()
    )
    hits = [row.predicted_genre in row.genres_array for row in test_rows]
    assert predictions_df.count() == sample_movies.filter("summary != ''").count()
    assert metrics.hit_rate == pytest.approx(np.mean(hits))
    assert metrics.hit_rate > metrics.baseline_hit_rate + 0.2


def test_year_inference_beats_median_baseline(spark, sample_dir, sample_movies):
    predictions_df, (metrics,) = missing_years.infer_missing_years(
        load_raw_records(spark, sample_dir)
    )
    in_range_df = predictions_df.filter("predicted_year BETWEEN 1900 AND 2026")
    assert in_range_df.count() == sample_movies.count()
    assert metrics.mean_error < 0.6 * metrics.baseline_mean_error


def test_year_label_considers_all_duplicate_records(spark):
    records = [
        make_record(10, year=2001),
        make_record(10, year=1999, rating_score=None, rating_count=None),
        make_record(10, year=1888),
        make_record(11, year=None),
    ]
    predictions_df, _ = missing_years.infer_missing_years(make_raw_df(spark, records))
    expected = [("10", "test", 1999), ("11", "unlabelled", None)]
    assert_rows(predictions_df.drop("predicted_year"), expected)


@pytest.mark.parametrize(
    "ids", [[10, 15], [1, 10], range(40)], ids=["none", "one", "all alike"]
)
def test_models_handle_degenerate_training_sets(spark, ids):
    movies_df = make_cleaned_df(spark, [make_record(movie_id) for movie_id in ids])
    scores_df = scores.predict_score(movies_df).predictions.select("predicted_score")
    assert_rows(scores_df, [(7.0,)] * len(ids))
    levels_df = scores.classify_rating_level(movies_df).predictions.select(
        "predicted_level"
    )
    assert_rows(levels_df, [("medium",)] * len(ids))
    genres_df = missing_genres.infer_missing_genres(movies_df).predictions.select(
        "predicted_genre"
    )
    assert_rows(genres_df, [("drama" if 1 in ids else None,)] * len(ids))


def test_models_return_valid_predictions_for_edge_cases(awkward_movies, as_if_large):
    movie_count = awkward_movies.count()
    scores_df = scores.predict_score(awkward_movies).predictions
    assert scores_df.filter("predicted_score BETWEEN 0 AND 10").count() == movie_count
    genres_df = missing_genres.infer_missing_genres(awkward_movies).predictions
    assert genres_df.filter("predicted_genre IS NULL").isEmpty()


def test_adjusted_scores_match_exact_ridge_solution(sample_movies, awkward_movies):
    valid_df = filter_valid_movies(
        sample_movies.union(awkward_movies.withColumn("year", F.lit(None)))
    )
    actual = (
        adjusted_scores.director_adjusted_scores(valid_df).drop("movie_count").collect()
    )
    assert dict(actual) == pytest.approx(
        brute_force.adjusted_scores(valid_df.collect()), rel=1e-5
    )


def test_adjusted_scores_with_five_hundred_genres(spark):
    rng = random.Random(2)
    records = [
        make_record(
            movie_id,
            genres=f"g{movie_id % 500}",
            directors=f"d{rng.randrange(80)}",
            year=rng.randint(1990, 2020),
            rating_score=rng.randint(1, 10),
        )
        for movie_id in range(2000)
    ]
    valid_df = make_cleaned_df(spark, records)
    actual_df = adjusted_scores.director_adjusted_scores(valid_df, max_error=1e-9).drop(
        "movie_count"
    )
    expected = brute_force.adjusted_scores(valid_df.collect())
    assert dict(actual_df.collect()) == pytest.approx(expected, rel=1e-9)


def digits_to_letters(number):
    return "".join("abcdefghij"[int(digit)] for digit in str(number))


def test_genre_inference_predicts_all_eighty_classes(spark):
    records = [
        make_record(
            movie_id,
            genres=f"g{movie_id // 10}",
            summary=f"the {digits_to_letters(movie_id // 10)}",
        )
        for movie_id in range(800)
    ]
    predictions_df, (metrics,) = missing_genres.infer_missing_genres(
        make_cleaned_df(spark, records)
    )
    assert (
        metrics.hit_rate == 1
        and predictions_df.select("predicted_genre").distinct().count() == 80
    )


def test_score_model_learns_rarest_of_three_hundred_tags(spark):
    records = [
        make_record(
            f"{tag}-{n}",
            genres=f"g{tag}",
            rating_score=4 + 4 * (tag % 2),
            directors=None,
        )
        for tag in range(300)
        for n in range(7 if tag >= 298 else 30)
    ]
    predictions_df = scores.predict_score(make_cleaned_df(spark, records)).predictions
    score_by_id = dict(predictions_df.select("movie_id", "predicted_score").collect())
    assert score_by_id["298-0"] < 5.2 and score_by_id["299-0"] > 6.8


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, sample_movies):
    def assert_no_leakage(predict, input_df, label_col, replacement, prediction_col):
        is_held_out = F.col("movie_id").rlike("[05]$")
        perturbed_df = input_df.withColumn(
            label_col, F.when(is_held_out, replacement).otherwise(F.col(label_col))
        )
        before_df, after_df = (
            predict(df).predictions for df in (input_df, perturbed_df)
        )
        assert_rows(
            after_df.select("movie_id", prediction_col),
            before_df.select("movie_id", prediction_col).collect(),
        )

    predict_level = scores.classify_rating_level
    predict_genre = missing_genres.infer_missing_genres
    predict_year = missing_years.infer_missing_years
    raw_df = load_raw_records(spark, sample_dir)
    cases = {
        "predicted_level": (
            predict_level,
            sample_movies,
            "rating_score",
            F.col("rating_score") / 10,
        ),
        "predicted_genre": (predict_genre, sample_movies, "genres_array", F.lit(["x"])),
        "predicted_year": (
            predict_year,
            raw_df,
            "year",
            F.regexp_replace("year", r"^20[01]\d$", "2019"),
        ),
    }
    checks = {
        column: partial(assert_no_leakage, *args, column)
        for column, args in cases.items()
    }
    for future in run_concurrently(checks).values():
        future.result()


def test_clusters_are_compact_and_converged(sample_movies):
    movies_pdf = segments.cluster_films(filter_valid_movies(sample_movies)).toPandas()
    points = np.c_[
        movies_pdf.year, movies_pdf.rating_score, np.log(movies_pdf.rating_count)
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    assert sorted(set(movies_pdf.segment)) == list(range(8))
    centroids = np.array(
        [points[movies_pdf.segment == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == movies_pdf.segment) > 0.98
    assert (
        np.square(points - centroids[movies_pdf.segment]).sum()
        < 0.36 * np.square(points).sum()
    )


@pytest.mark.parametrize(
    ("votes", "used"),
    [([500], 1), ([100, 100, 200, 300], 3), ([*range(1000, 1010), 2_000_000_000], 8)],
    ids=["one film", "few points", "close points and an outlier"],
)
def test_clustering_uses_as_many_segments_as_possible(spark, votes, used):
    movies_df = make_cleaned_df(
        spark, [make_record(n, rating_count=count) for n, count in enumerate(votes)]
    )
    assert {row.segment for row in segments.cluster_films(movies_df).collect()} == set(
        range(used)
    )


def neighbour_quality(valid_df, **options):
    """Validate the neighbours and return their total similarity as a fraction of the exact top-5 total."""
    movies = valid_df.collect()
    index_by_id = {movie.movie_id: i for i, movie in enumerate(movies)}
    similarity_matrix = brute_force.jaccard_similarities(movies)
    neighbours_by_id = defaultdict(list)
    for row in sorted(find_similar_films(valid_df, **options).collect()):
        assert (
            0
            < row.similarity
            == similarity_matrix[
                index_by_id[row.movie_id], index_by_id[row.similar_movie_id]
            ]
        )
        neighbours_by_id[row.movie_id].append(row)
    for rows in neighbours_by_id.values():
        assert [row.place for row in rows] == [1, 2, 3, 4, 5][
            : len({row[2] for row in rows})
        ]
        assert rows == sorted(rows, key=lambda row: -row.similarity)
    total_similarity = sum(
        row.similarity for rows in neighbours_by_id.values() for row in rows
    )
    return total_similarity / np.sort(similarity_matrix)[:, -5:].sum()


def test_similarity_search_returns_exact_nearest_neighbours(
    awkward_movies, as_if_large
):
    assert neighbour_quality(filter_valid_movies(awkward_movies)) == pytest.approx(1)


def test_similarity_search_is_near_optimal_on_sample_data(sample_movies):
    assert neighbour_quality(filter_valid_movies(sample_movies)) > 0.999


def test_similarity_search_matches_movies_with_many_directors(spark):
    crews = [range(40), range(10, 50), range(39, 40), range(100, 140)]
    records = [
        make_record(f"wide {n}", directors="/".join(map(str, crew)))
        for n, crew in enumerate(crews)
    ]
    records += [
        make_record(movie_id, directors=f"d{movie_id}") for movie_id in range(10)
    ]
    records.append(
        make_record("apart", year=1950, genres=None, countries=None, directors=None)
    )
    assert neighbour_quality(make_cleaned_df(spark, records)) == pytest.approx(1)


def test_similarity_search_uses_all_tags_of_heavily_tagged_movies(spark):
    rng = random.Random(4)
    crews = ["/".join(map(str, rng.sample(range(20), 6))) for _ in range(400)]
    records = [
        make_record(movie_id, genres="a/b/c/d/e", countries="A,B,C,D", directors=crew)
        for movie_id, crew in enumerate(crews)
    ]
    assert neighbour_quality(make_cleaned_df(spark, records)) > 0.97
