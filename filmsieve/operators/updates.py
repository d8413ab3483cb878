"""Validation of the crawl update feed, and the per-film history derived from it."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmsieve.functions.exact import content_checksum
from filmsieve.functions.periods import week_start
from filmsieve.operators.barriers import with_computed
from filmsieve.operators.cleaning import parse_numbers, value_fault
from filmsieve.operators.distributions import value_distribution
from filmsieve.operators.entries import explode_non_null
from filmsieve.operators.ordered import first_per_group, apply_partitioned_window
from filmsieve.operators.skew import size_aware_join
from filmsieve.workspace import materialize


def validate_updates(deliveries: DataFrame) -> DataFrame:
    """Parse the numeric columns and add a rejection ``reason``, null for accepted deliveries.

    A delisting needs only an id and a crawl time. Other updates must also pass the value checks
    used to clean the catalogue.
    """
    reason = (
        F.when(F.isnull("movie_id"), "no_id")
        .when(F.isnull("crawled_at"), "no_crawl_time")
        .when(~F.col("delisted"), value_fault())
    )
    return with_computed(parse_numbers(deliveries), "reason", reason)


def filter_accepted_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the parsed deliveries that pass validation, without deduplicating them."""
    return validate_updates(deliveries).filter(F.isnull("reason")).drop("reason")


def newest_first() -> list[Column]:
    """Return the sort order that puts the latest update first and non-update rows last."""
    return [F.desc_nulls_last("crawled_at"), F.desc_nulls_last("update_id")]


def latest_per_film(updates: DataFrame, *within: str) -> DataFrame:
    """Return the latest update per film, optionally also grouping by the ``within`` columns."""
    return first_per_group(updates, ["movie_id", *within], newest_first())


def weekly_checksums(deliveries: DataFrame) -> dict[date, int]:
    """Return a checksum of the deliveries received each week, keyed and sorted by its Monday."""
    checksums = deliveries.groupBy(week_start("received_at")).agg(content_checksum())
    return {monday: int(checksum) for monday, checksum in sorted(checksums.collect())}


def received_in_week(monday: date) -> Column:
    """Match deliveries received in the given UTC week, using a range to allow Parquet pushdown."""
    start = datetime.combine(monday, time(), UTC)
    return (F.col("received_at") >= start) & (
        F.col("received_at") < start + timedelta(weeks=1)
    )


def rating_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per film and period listed with the same score.

    ``valid_to`` is the time of the crawl that found a different score or a delisting. It is null
    for the current period.
    """
    intervals = apply_partitioned_window(
        _state_changes(deliveries),
        ["movie_id"],
        ["position"],
        previous={"opened": F.struct("position", "crawled_at", "state")},
    )
    return intervals.filter(~F.col("opened.state.delisted")).select(
        "movie_id",
        F.col("opened.crawled_at").alias("valid_from"),
        F.col("crawled_at").alias("valid_to"),
        "opened.state.rating_score",
        (F.col("position") - F.col("opened.position")).alias("crawl_count"),
        F.col("votes_before").alias("last_votes"),
    )


def _state_changes(deliveries: DataFrame) -> DataFrame:
    """Return the crawls where a film's state changes, plus a sentinel row after its last crawl."""
    score = F.when(~F.col("delisted"), F.col("rating_score")).alias("rating_score")
    crawls = filter_accepted_deliveries(deliveries).select(
        "movie_id",
        "crawled_at",
        "update_id",
        "rating_count",
        F.struct("delisted", score).alias("state"),
    )
    ordered = apply_partitioned_window(
        latest_per_film(crawls, "crawled_at").drop("update_id"),
        ["movie_id"],
        ["crawled_at"],
        running={"position": F.lit(1)},
        overall={"crawls": F.lit(1)},
        previous={"state_before": "state", "votes_before": "rating_count"},
    )
    change = F.struct("position", "crawled_at", "state", "votes_before")
    sentinel = F.struct(
        (F.col("position") + 1).alias("position"),
        F.lit(None).alias("crawled_at"),
        "state",
        F.col("rating_count").alias("votes_before"),
    )
    boundaries = F.array(
        F.when(~F.col("state").eqNullSafe(F.col("state_before")), change),
        F.when(F.col("position") == F.col("crawls"), sentinel),
    )
    return explode_non_null(ordered, boundaries, "mark").select("movie_id", "mark.*")


def weekly_vote_gains(movies: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each crawled film's closing vote count, vote gain and gain rank per week.

    The baseline for a film's first week is its vote count in ``movies``, if present.
    """
    vote_updates = filter_accepted_deliveries(deliveries).filter(
        ~F.col("delisted") & F.isnotnull("rating_count")
    )
    crawls = vote_updates.select(
        "movie_id",
        week_start("crawled_at").alias("week_start"),
        "crawled_at",
        "update_id",
        F.col("rating_count").alias("closing_votes"),
    )
    # This window sees one row per film and week, regardless of crawl frequency.
    film_window = Window.partitionBy("movie_id").orderBy("week_start")
    previous_votes = F.coalesce(
        F.lag("closing_votes").over(film_window), "rating_count"
    )
    gains = materialize(
        latest_per_film(crawls, "week_start")
        .join(movies.select("movie_id", "rating_count"), "movie_id", "left")
        .select(
            "movie_id",
            "week_start",
            "closing_votes",
            previous_votes.alias("previous_votes"),
        )
        .withColumn(
            "vote_gain", F.col("closing_votes").cast("long") - F.col("previous_votes")
        ),
        "gains",
    )
    join_keys = ["week_start", "vote_gain"]
    ranks = value_distribution(gains, "vote_gain", ["week_start"]).select(
        *join_keys, (F.col("group_size") - F.col("at_most") + 1).alias("gain_rank")
    )
    ranked = size_aware_join(
        gains, materialize(ranks, "ranks"), join_keys, "movie_id", how="left"
    )
    return ranked.select(*gains.columns, "gain_rank")
