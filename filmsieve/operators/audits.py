"""Data quality audits of what cleaning drops, changes or misses, for the crawler's maintainers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions import as_column
from filmsieve.functions.lists import distinct_directors
from filmsieve.functions.numbers import PLAIN_PARSERS, STRIPPING_PARSERS
from filmsieve.functions.text import match_title
from filmsieve.operators import cleaning
from filmsieve.operators.barriers import with_computed
from filmsieve.operators.ordered import drop_first_per_group
from filmsieve.operators.skew import hot_keys, size_aware_join
from filmsieve.workspace import materialize


def find_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the records that ``clean_movies`` rejects, with the first ``reason`` that applies.

    The reasons are ``empty``, ``no_id``, ``no_rating``, ``year_range``, ``score_range`` and
    ``duplicate``. Numeric columns hold the parsed and imputed values used for validation; the
    ``raw`` struct holds the original record.
    """
    raw_df = cleaning.drop_corrupt_records(raw_df)
    median_year = cleaning.median_year(cleaning.parse_movies(raw_df))
    is_empty = F.coalesce(
        *[F.col("raw")[name].cast("string") for name in raw_df.columns]
    ).isNull()
    reason = (
        F.when(is_empty, "empty")
        .when(F.isnull("movie_id"), "no_id")
        .otherwise(cleaning.value_fault())
    )
    parsed_df = cleaning.parse_numbers(raw_df.withColumn("raw", F.struct("*")))
    flagged_df = with_computed(
        cleaning.fill_missing(parsed_df, median_year), "reason", reason
    )
    duplicates_df = drop_first_per_group(
        flagged_df.filter(F.isnull("reason")),
        ["movie_id"],
        [*cleaning.dedup_order(raw_df.columns), "raw"],
        hot_keys(raw_df, ["movie_id"]),
    )
    return (
        flagged_df.filter(F.isnotnull("reason"))
        .unionByName(duplicates_df.withColumn("reason", F.lit("duplicate")))
        .select(
            "movie_id", "title", "year", "rating_score", "rating_count", "reason", "raw"
        )
    )


def number_parse_audit(raw_df: DataFrame) -> DataFrame:
    """Compare stripping and plain parsers, with a row count and example per column and outcome.

    Identical strings are aggregated first so that each is parsed only once.
    """
    value_counts_df = (
        cleaning.require_key(raw_df)
        .unpivot([], list(STRIPPING_PARSERS), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    parsed_cols = {
        mode: F.coalesce(
            *[
                F.when(F.col("column_name") == name, parse("text"))
                for name, parse in parsers.items()
            ]
        )
        for mode, parsers in (("stripped", STRIPPING_PARSERS), ("plain", PLAIN_PARSERS))
    }
    outcome = (
        F.when(F.isnull("text"), "missing")
        .when(F.isnull("stripped") & F.isnull("plain"), "unreadable")
        .when(F.isnull("plain"), "stripped_only")
        .when(F.isnull("stripped"), "plain_only")
        .when(F.col("stripped") == F.col("plain"), "same")
        .otherwise("different")
    )
    return (
        value_counts_df.withColumns(parsed_cols)
        .groupBy("column_name", outcome.alias("outcome"))
        .agg(F.sum("count").alias("row_count"), F.min("text").alias("example"))
    )


def _fingerprint(name: str) -> Column:
    return F.xxhash64(as_column(name).isNull(), as_column(name))


def duplicate_conflicts(parsed_df: DataFrame) -> DataFrame:
    """Return the duplicate ids and the columns in which their records conflict.

    Most ids are unique, so duplicates are identified first, using only the id column. Their values
    are compared by 64-bit fingerprints, which keeps long text out of the shuffle.
    """
    counts_df = parsed_df.groupBy("movie_id").agg(F.count("*").alias("row_count"))
    duplicate_ids_df = materialize(
        counts_df.filter(F.col("row_count") > 1), "repeated-ids"
    )
    value_cols = [name for name in parsed_df.columns if name != "movie_id"]
    aliases = {f"_print_{position}": name for position, name in enumerate(value_cols)}
    fingerprints = [_fingerprint(name).alias(alias) for alias, name in aliases.items()]
    hashed_df = parsed_df.select("movie_id", "rating_count", *fingerprints)
    # Salt by partition id, since exact duplicates differ only in their source partition.
    versions_df = size_aware_join(
        hashed_df, duplicate_ids_df, ["movie_id"], F.spark_partition_id()
    ).distinct()
    conflicts = [
        F.when(F.min(alias) < F.max(alias), name) for alias, name in aliases.items()
    ]
    return versions_df.groupBy("movie_id", "row_count").agg(
        F.count("*").alias("version_count"),
        F.array_compact(F.array(*conflicts)).alias("differing_columns"),
        F.min("rating_count").alias("min_votes"),
        F.max("rating_count").alias("max_votes"),
    )


def relisted_films(movies_df: DataFrame) -> DataFrame:
    """Find films listed under multiple ids, matching on year, director set and normalised title.

    Each listing is mapped to the canonical one, which has the most votes and then the smallest id.
    """
    match_keys = ["match_title", "year", "crew"]
    normalised_df = movies_df.select(
        "movie_id",
        "rating_count",
        "year",
        match_title("title").alias("match_title"),
        F.array_join(F.sort_array(distinct_directors()), "/").alias("crew"),
    )
    listings_df = materialize(normalised_df, "listings").filter(
        (F.col("match_title") != "") & F.isnotnull("year") & (F.col("crew") != "")
    )
    sort_key = F.struct(F.isnull("rating_count"), -F.col("rating_count"), "movie_id")
    groups_df = listings_df.groupBy(*match_keys).agg(
        F.min(sort_key)["movie_id"].alias("main_movie_id"),
        F.count("*").alias("listing_count"),
    )
    duplicates_df = materialize(
        groups_df.filter(F.col("listing_count") > 1), "repeated-listings"
    )
    relisted_df = size_aware_join(
        listings_df, duplicates_df, match_keys, spread_by="movie_id"
    )
    return relisted_df.select("movie_id", "main_movie_id", "listing_count")
