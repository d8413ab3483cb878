"""Country and region reports: film counts, scores and co-productions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmsieve.functions.exact import count_and_rating, exact_sum, rounded_ratio
from filmsieve.functions.labels import HOME_COUNTRY, OTHER_PRODUCTION, production_class
from filmsieve.functions.lists import (
    COUNTRY_DELIMITERS,
    distinct_countries,
    distinct_directors,
    split_countries,
)
from filmsieve.operators.entries import explode_non_null, explode_pairs
from filmsieve.schema import UNKNOWN
from filmsieve.workspace import materialize

# 2^14 registers per HyperLogLog sketch give a standard error below 1%.
_SKETCH_BITS = 14


def top_countries(movies: DataFrame, k: int = 10, trim_keys: bool = False) -> DataFrame:
    """Return the ``k`` most frequently listed countries.

    Names are grouped by raw value and trimmed only for display, so a name that also occurs with a
    leading space produces two rows. Set ``trim_keys`` to trim before grouping.
    """
    exploded = explode_non_null(movies, split_countries("countries"), "entry")
    return (
        exploded.groupBy(
            (F.trim("entry") if trim_keys else F.col("entry")).alias("entry")
        )
        .agg(F.count("*").alias("movie_count"))
        .orderBy(F.desc("movie_count"), "entry")
        .limit(k)
        .select(F.trim("entry").alias("country"), "movie_count")
    )


def country_stats(
    valid: DataFrame, min_films: int = 10, delimiters: str = COUNTRY_DELIMITERS
) -> DataFrame:
    """Return count and mean score per country with at least ``min_films``, highest count first."""
    return (
        explode_non_null(valid, split_countries("countries", delimiters), "entry")
        .groupBy(F.trim("entry").alias("country"))
        .agg(*count_and_rating())
        .filter(F.col("movie_count") >= min_films)
        .orderBy(F.desc("movie_count"), "country")
    )


def coproduction_stats(valid: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Return count and mean score for co-productions with ``home``, domestic and imported films."""
    return (
        valid.filter(F.col("countries") != UNKNOWN)
        .groupBy(production_class("countries", home).alias("film_type"))
        .agg(*count_and_rating())
        .filter(F.col("film_type") != OTHER_PRODUCTION)
    )


def country_partners(valid: DataFrame) -> DataFrame:
    """Return the film count and mean score for each pair of co-producing countries.

    ``lift`` is the ratio of the observed count to the count expected under independence. Pairs are
    generated once per distinct combination of countries, not once per film.
    """
    combinations = materialize(
        valid.groupBy(F.sort_array(distinct_countries()).alias("partners")).agg(
            F.count("*").alias("films"), exact_sum().alias("scores")
        ),
        "combinations",
    ).filter(F.size("partners") > 0)
    film_count = F.sum("films").cast("double")
    country_counts = (
        explode_non_null(combinations, "partners", "country")
        .groupBy("country")
        .agg(film_count)
    )
    pairs = (
        explode_pairs(combinations, "partners", "country_a", "country_b")
        .groupBy("country_a", "country_b")
        .agg(
            F.sum("films").alias("pair_count"),
            rounded_ratio(F.sum("scores"), F.sum("films"), 2).alias("avg_rating"),
        )
    )
    expected_count = (
        F.col("films_a") * F.col("films_b") / combinations.agg(film_count).scalar()
    )
    return (
        pairs.join(country_counts.toDF("country_a", "films_a"), "country_a")
        .join(country_counts.toDF("country_b", "films_b"), "country_b")
        .select(*pairs.columns, (F.col("pair_count") / expected_count).alias("lift"))
    )


def directors_per_country(movies: DataFrame) -> DataFrame:
    """Count films and estimate distinct directors for each country, per decade and overall.

    Builds one fixed-size HyperLogLog sketch per country and decade. Rows with the scope ``all``
    merge those sketches instead of rescanning the films.
    """
    credits = explode_non_null(movies, distinct_countries(), "country").select(
        "country",
        "decade",
        F.posexplode_outer(distinct_directors()).alias("position", "director"),
    )
    per_decade = credits.groupBy("country", "decade").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("films"),
        F.hll_sketch_agg("director", _SKETCH_BITS).alias("sketch"),
    )
    scopes = F.array(F.col("decade").cast("string"), F.lit("all"))
    return (
        per_decade.withColumn("scope", F.explode(scopes))
        .groupBy("country", "scope")
        .agg(
            F.sum("films").alias("movie_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("director_count"),
        )
    )
