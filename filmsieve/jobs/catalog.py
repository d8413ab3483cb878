"""The two main jobs: clean a directory of catalogue CSV files, or clean and analyse it.

Both parse and clean the records once. They write the movies to ``<output>/movies`` and each report
under ``<output>/reports``. All analysis reports read from that single stored table.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmsieve.jobs.delivery import ReportPublisher, restore_row_order
from filmsieve.jobs.publish import MOVIES
from filmsieve.jobs.views import (
    ALL_FILMS,
    BEST_FILMS,
    VALID_FILMS,
    build_views,
    register_views,
)
from filmsieve.operators import cleaning, profiling
from filmsieve.reports import (
    countries,
    directors,
    genres,
    popularity,
    rankings,
    ratings,
)
from filmsieve.sources.csv_files import read_csv
from filmsieve.sources.stored import VersionedTableStore
from filmsieve.workspace import scratch_scope

logger = logging.getLogger(__name__)

_CREDITS = "credit_figures"


@dataclass(frozen=True)
class Report:
    """A report definition: its input view, builder function and control total columns."""

    relation: str
    build: Callable[[DataFrame], DataFrame]
    rating_column: str | None = None
    count_column: str | None = "movie_count"


ANALYSIS_REPORTS = {
    "decade_avg_rating": Report(
        ALL_FILMS, ratings.decade_avg_rating, "mean_score", None
    ),
    "rating_level_counts": Report(ALL_FILMS, ratings.rating_level_counts),
    "valid_coverage": Report(ALL_FILMS, profiling.valid_coverage, None, "valid_count"),
    "rating_level_share": Report(VALID_FILMS, ratings.rating_level_share),
    "most_rated": Report(
        VALID_FILMS, rankings.most_rated, "rating_score", "rating_count"
    ),
    "yearly_trend": Report(
        VALID_FILMS, ratings.yearly_trend, "avg_rating", "total_movies"
    ),
    "acclaim_vs_popularity": Report(
        VALID_FILMS, popularity.acclaim_vs_popularity, "avg_rating"
    ),
    "top_genres": Report(ALL_FILMS, genres.top_genres),
    "genre_stats": Report(VALID_FILMS, genres.genre_stats, "avg_rating"),
    "decade_top_genres": Report(VALID_FILMS, genres.decade_top_genres),
    "genre_pairs": Report(VALID_FILMS, genres.genre_pairs, None, "pair_count"),
    "country_stats": Report(VALID_FILMS, countries.country_stats, "avg_rating"),
    "coproduction_stats": Report(
        VALID_FILMS, countries.coproduction_stats, "avg_rating"
    ),
    "prolific_directors": Report(_CREDITS, directors.most_prolific, "avg_rating"),
    "best_directors": Report(_CREDITS, directors.best_rated, "avg_rating"),
    "steadiest_directors": Report(_CREDITS, directors.steadiest, "avg_rating"),
    "top_rated_genres": Report(BEST_FILMS, genres.top_genres),
    "top_rated_countries": Report(BEST_FILMS, countries.top_countries),
    "top_rated_decades": Report(BEST_FILMS, ratings.decade_counts),
}


@dataclass(frozen=True)
class CleaningResult:
    """The stored movies table and its data profiling reports."""

    movies: DataFrame
    profile: dict[str, DataFrame]


@dataclass(frozen=True)
class AnalysisResult(CleaningResult):
    """A cleaning result plus the stored analysis reports and their control totals."""

    reports: dict[str, DataFrame]
    totals: DataFrame


def clean_catalog(
    spark: SparkSession, source: str, output: str, columns: Sequence[str] | None = None
) -> CleaningResult:
    """Clean the CSV files at ``source``, publish profiling reports and register the SQL views."""
    with scratch_scope(), ReportPublisher(get_report_store(spark, output)) as publisher:
        movies = _clean_and_write_films(
            read_csv(spark, source, columns), output, publisher
        )
        return CleaningResult(movies, _sort_reports(publisher.finish()))


def analyze_catalog(
    spark: SparkSession, source: str, output: str, columns: Sequence[str] | None = None
) -> AnalysisResult:
    """Run the same steps as ``clean_catalog`` and also publish all ``ANALYSIS_REPORTS``."""
    with scratch_scope(), ExitStack() as cache_stack, ReportPublisher(
        get_report_store(spark, output)
    ) as publisher:
        movies = _clean_and_write_films(
            read_csv(spark, source, columns), output, publisher
        )
        views = build_views(movies)
        views[_CREDITS] = directors.aggregate_credit_stats(views[VALID_FILMS])
        # Cache these views because each is reused by three reports.
        for view_name in (BEST_FILMS, _CREDITS):
            cache_stack.callback(views[view_name].cache().unpersist)
        for name, report in ANALYSIS_REPORTS.items():
            publisher.start(name, report.build, views[report.relation])
        profile = publisher.finish()
    reports = {name: profile.pop(name) for name in ANALYSIS_REPORTS}
    return AnalysisResult(
        movies,
        _sort_reports(profile),
        _sort_reports(reports),
        compute_control_totals(reports),
    )


def _clean_and_write_films(
    records: DataFrame, output: str, publisher: ReportPublisher
) -> DataFrame:
    """Clean and write the movies while the profiling reports run in the background."""
    spark = records.sparkSession
    raw = records.drop("file_name")
    parsed = cleaning.parse_movies(raw)
    publisher.start("parsed_schema", profiling.describe_schema, parsed)
    publisher.start("preview", profiling.preview, parsed)
    publisher.start("null_profile", profiling.null_profile, parsed)
    median_year = cleaning.median_year(parsed)
    logger.info(
        "parsed as %s; missing years take %s", parsed.schema.simpleString(), median_year
    )
    publisher.start(
        "median_year", spark.sql, "SELECT int(?) AS median_year", [median_year]
    )
    publisher.start("cleaning_funnel", profiling.cleaning_funnel, raw, median_year)
    cleaned = cleaning.clean_movies(raw, missing_year=median_year)
    movies = VersionedTableStore(spark, output).publish(MOVIES, cleaned)
    publisher.start("describe_numeric", profiling.describe_numeric, movies)
    register_views(movies)
    return movies


def get_report_store(spark: SparkSession, output: str) -> VersionedTableStore:
    """Return the table store for the reports under ``output``."""
    return VersionedTableStore(spark, f"{output}/reports")


def compute_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per report with its row count and the sums of its count and rating columns.

    Compare these totals between two runs to see which reports have changed.
    """
    metric_dfs, seed_rows = [], []
    for name, report_df in reports.items():
        report = ANALYSIS_REPORTS[name]
        count, rating = (
            column or "NULL" for column in (report.count_column, report.rating_column)
        )
        metric_dfs.append(
            report_df.selectExpr(
                f"'{name}'", "1", f"bigint({count})", f"double({rating})"
            )
        )
        # Add a seed row so that empty reports still appear in the result.
        seed_rows.append(f"('{name}', 0, {0 if report.count_column else 'NULL'}, NULL)")
    seed_df = metric_dfs[0].sparkSession.sql(f"VALUES {', '.join(seed_rows)}")
    metric_columns = ("row_count", "count_total", "rating_total")
    combined = reduce(DataFrame.union, metric_dfs, seed_df).toDF(
        "report", *metric_columns
    )
    return combined.groupBy("report").agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )


def _sort_reports(reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: restore_row_order(report) for name, report in reports.items()}
