"""Tests for the cleaning rules, each using a minimal set of records."""

import pytest
from pyspark.sql import functions as F

from filmsieve.operators import audits, cleaning, profiling
from filmsieve.schema import CORRUPT_RECORD, RAW_COLUMNS
from tests.awkward import generate_raw_records
from tests.builders import make_cleaned_df, make_raw_df, make_record
from tests.compare import assert_rows


def make_records_with_years(*years):
    return [make_record(movie_id, year=year) for movie_id, year in enumerate(years)]


def test_imputes_missing_year_with_lower_median(spark):
    movies_df = make_cleaned_df(
        spark, make_records_with_years(1990, 2000, 2010, 2020, None)
    )
    assert_rows(
        movies_df.filter("movie_id = '4'").select("year", "decade"), [(2000, 2000)]
    )


def test_drops_records_imputed_with_out_of_range_median(spark):
    raw_df = make_raw_df(spark, make_records_with_years(1990, 3000, 3000, None))
    assert cleaning.median_year(cleaning.parse_movies(raw_df)) == 3000
    assert_rows(cleaning.clean_movies(raw_df, ["year"]), [(1990,)])
    assert_rows(
        audits.find_rejected_rows(raw_df).select("year", "reason"),
        [(3000, "year_range")] * 3,
    )


def test_missing_year_argument_overrides_median(spark):
    movies_df = cleaning.clean_movies(
        make_raw_df(spark, make_records_with_years(1990, None)),
        ["year"],
        missing_year=1950,
    )
    assert_rows(movies_df, [(1990,), (1950,)])


def test_approximate_median_is_an_observed_value(spark):
    parsed_df = cleaning.parse_movies(
        make_raw_df(spark, make_records_with_years(1, 2, 3, 4, None))
    )
    imputed_df = cleaning.impute_median(parsed_df, accuracy=100)
    assert_rows(imputed_df.select("year"), [(1,), (2,), (2,), (3,), (4,)])


def test_dedup_keeps_in_range_record_with_most_votes(spark):
    records = [
        make_record(1, rating_count=None, title="no votes"),
        make_record(1, rating_count=200, title=None),
        make_record(1, rating_count=200, title="winner"),
        make_record(1, rating_count=100, title="fewer"),
        make_record(1, rating_count=900, title="outlier", rating_score=11),
    ]
    assert_rows(make_cleaned_df(spark, records).select("title"), [("winner",)])


def test_validity_filter_runs_after_deduplication(spark):
    records = [
        make_record(1, rating_count=900, rating_score=0),
        make_record(1, rating_count=200),
        make_record(2, rating_count=100, rating_score=0.1),
        make_record(3, rating_count=99),
    ]
    assert_rows(
        cleaning.clean_valid_movies(make_raw_df(spark, records), ["movie_id"]), [("2",)]
    )


@pytest.mark.parametrize(
    "columns", [["rating_count"], ["decade", "movie_id"], ["countries_count"]]
)
def test_column_projection_matches_select_on_full_result(
    spark, awkward_movies, columns
):
    projected_df = cleaning.clean_movies(
        make_raw_df(spark, generate_raw_records()), columns
    )
    assert_rows(projected_df, awkward_movies.select(*columns).collect())


def test_result_is_independent_of_row_order_and_partitioning(spark, awkward_movies):
    shuffled_df = make_raw_df(spark, reversed(generate_raw_records())).repartition(7)
    assert_rows(cleaning.clean_movies(shuffled_df), awkward_movies.collect())


def test_summary_is_optional_and_extra_columns_pass_through(spark):
    raw_df = (
        make_raw_df(spark, [make_record(1)] * 2)
        .drop("summary")
        .withColumn("run.time", F.lit("90"))
    )
    movies_df = cleaning.clean_movies(raw_df)
    assert "summary" not in movies_df.columns
    assert_rows(movies_df.select("`run.time`"), [("90",)])
    assert_rows(audits.find_rejected_rows(raw_df).select("reason"), [("duplicate",)])
    assert_rows(profiling.null_profile(raw_df), [])


def test_missing_columns_fail_fast_with_column_names(spark):
    with pytest.raises(ValueError, match="year, genres"):
        cleaning.clean_movies(make_raw_df(spark, []).drop("year", "genres"))


def test_corrupt_records_are_dropped_and_counted(spark):
    corrupt_record_col = F.when(F.col("movie_id") == "2", "2,too short")
    raw_df = make_raw_df(spark, [make_record(1), make_record(2)]).withColumn(
        CORRUPT_RECORD, corrupt_record_col
    )
    assert_rows(cleaning.clean_movies(raw_df, ["movie_id"]), [("1",)])
    assert_rows(profiling.cleaning_funnel(raw_df), [(2, 1, 1, 1, 1, 0, 0, 0)])


def test_dedup_without_ordering_keeps_one_row_per_key(spark):
    raw_df = make_raw_df(
        spark, [make_record(1, title="a"), make_record(1, title="b"), make_record(2)]
    )
    assert_rows(
        cleaning.dedup_by_key(raw_df, ["movie_id"]).select("movie_id"), [("1",), ("2",)]
    )


def test_raw_filter_keeps_duplicates_and_outliers_but_drops_malformed_rows(spark):
    records = [make_record(1, year=2031)] * 2 + [
        make_record(2, year="1994年"),
        make_record(3, year="1994.0"),
    ]
    valid_df = cleaning.filter_valid_raw_records(make_raw_df(spark, records))
    assert_rows(valid_df.select("year"), [(2031,), (2031,), (1994,)])


def test_rejected_rows_keep_their_raw_values(spark):
    duplicate_record = make_record(1, rating_count="1,2", genres=None)
    rejected_df = audits.find_rejected_rows(
        make_raw_df(spark, [make_record(1), duplicate_record])
    )
    assert_rows(
        rejected_df.select("raw.*"), [[duplicate_record[name] for name in RAW_COLUMNS]]
    )
