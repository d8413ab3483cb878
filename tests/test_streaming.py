"""Test streaming tables against a Python reference over the full feed, including crash recovery."""

import os
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import fmean
from types import SimpleNamespace

import pytest

from filmsieve.operators.cleaning import parse_movies
from filmsieve.plans.statements import statement
from filmsieve.schema import RAW_COLUMNS, UPDATE_SCHEMA
from filmsieve.sources.csv_files import read_csv, stream_csv
from filmsieve.sources.stored import MergeOnReadTable
from filmsieve.sources.tables import stream_table
from filmsieve.sources.text_files import stream_lines
from filmsieve.streaming.aggregates import HourlyQuality, LatestFilms, WordCounts
from filmsieve.streaming.genre_activity import GenreActivity
from filmsieve.streaming.intake import CleanUpdates, IngestedRecords
from filmsieve.streaming.level_changes import LevelChanges
from filmsieve.streaming.year_average import YearAverage
from tests import awkward, brute_force
from tests.builders import add_parquet_file, feed_time, update, write_files
from tests.compare import assert_rows, connect

FEED = awkward.generate_deliveries()


@pytest.fixture(autouse=True)
def few_state_partitions_in_an_odd_time_zone(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )


@pytest.fixture(scope="module")
def accepted(awkward_dir):
    """Return the feed updates accepted by the reference SQL, oldest first."""
    with connect(awkward_dir) as connection:
        result = connection.sql(statement("accepted_updates")).order(
            "crawled_at, update_id"
        )
        rows = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    return [SimpleNamespace(**row) for row in rows]


def delete_last_commit(output):
    """Delete the last checkpoint commit to simulate a crash after a batch's output is written."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes one file per batch and runs a new streaming table instance."""

    def run(table_cls, batches, *inputs):
        for batch in batches:
            add_parquet_file(tmp_path / "feed", batch, UPDATE_SCHEMA)
        table = table_cls(spark, str(tmp_path / "out"), *inputs)
        table.catch_up(stream_table(spark, str(tmp_path / "feed"), "movie_updates", 1))
        return table

    return run


@pytest.fixture
def follow(deliver, tmp_path, monkeypatch):
    """Return a function that runs the feed in three batches, crashing and compacting after two."""
    monkeypatch.setattr(MergeOnReadTable, "compact_after", 1)

    def run(table_cls, *inputs):
        deliver(table_cls, [FEED[0::3], FEED[1::3]], *inputs)
        delete_last_commit(tmp_path / "out")
        return deliver(table_cls, [FEED[2::3]], *inputs)

    return run


def is_valid(crawl):
    return (
        not crawl.delisted
        and (crawl.rating_score or 0) > 0
        and (crawl.rating_count or 0) >= 100
    )


def test_each_update_is_accepted_or_quarantined_exactly_once(follow, accepted):
    table = follow(CleanUpdates)
    assert_rows(table.read(), [vars(crawl).values() for crawl in accepted])
    accepted_ids = {crawl.update_id for crawl in accepted}
    rejected = {
        (row["update_id"], row["year"])
        for row in FEED
        if row["update_id"] not in accepted_ids
    }
    assert_rows(table.quarantined().select("update_id", "raw.year"), rejected)
    reasons = {row.reason for row in table.quarantined().collect()}
    assert reasons == {
        "no_id",
        "no_crawl_time",
        "no_rating",
        "year_range",
        "score_range",
    }


def test_latest_films(follow, accepted):
    update_counts = Counter(crawl.movie_id for crawl in accepted)
    columns = (
        "update_id",
        "crawled_at",
        "title",
        "year",
        "rating_score",
        "rating_count",
    )
    expected = [
        (
            latest.movie_id,
            *[getattr(latest, name) for name in columns],
            update_counts[latest.movie_id],
        )
        for latest in {crawl.movie_id: crawl for crawl in accepted}.values()
        if not latest.delisted
    ]
    assert_rows(follow(LatestFilms).read(), expected)


def test_year_average(follow, accepted):
    films_by_year = defaultdict(list)
    for latest in {crawl.movie_id: crawl for crawl in accepted}.values():
        if is_valid(latest) and latest.year:
            films_by_year[latest.year].append(latest)
    expected = [
        (
            year,
            len(films),
            fmean(f.rating_score for f in films),
            sum(f.rating_count for f in films),
        )
        for year, films in films_by_year.items()
    ]
    assert_rows(follow(YearAverage).read(), expected)


def test_year_average_drops_years_with_no_remaining_films(deliver):
    table = deliver(YearAverage, [[update(1, "a", crawled=1, year=2001)]])
    assert_rows(table.read(), [(2001, 1, 7.0, 500)])
    deliver(YearAverage, [[update(2, "a", crawled=3, year=2002)]])
    assert_rows(table.read(), [(2002, 1, 7.0, 500)])
    deliver(
        YearAverage,
        [[update(3, "a", crawled=4, delisted=True)], [update(4, "a", crawled=2)]],
    )
    assert_rows(table.read(), [])


def test_hourly_quality(follow, accepted):
    accepted_ids = {crawl.update_id for crawl in accepted}
    seen_ids = set()
    counts_by_hour = defaultdict(list)
    for row in FEED:
        is_first_delivery, is_accepted = (
            row["update_id"] not in seen_ids,
            row["update_id"] in accepted_ids,
        )
        seen_ids.add(row["update_id"])
        delay = row["received_at"] - (row["crawled_at"] or row["received_at"])
        flags = [
            True,
            not is_accepted,
            is_accepted and row["delisted"],
            delay > timedelta(hours=1),
        ]
        hour = row["received_at"].replace(
            minute=0, second=0, microsecond=0, tzinfo=None
        )
        counts_by_hour[hour].append(
            [1, *[is_first_delivery and flag for flag in flags]]
        )
    expected = [
        (hour, *map(sum, zip(*rows, strict=True)))
        for hour, rows in counts_by_hour.items()
    ]
    assert_rows(follow(HourlyQuality).read(), expected)


def test_genre_activity(follow, accepted, awkward_movies):
    genres_by_movie = dict(awkward_movies.select("movie_id", "genres_array").collect())
    window_scores, late_ids = defaultdict(list), []
    for crawl in (crawl for crawl in accepted if not crawl.delisted):
        if crawl.received_at - crawl.crawled_at > timedelta(hours=24):
            late_ids.append((crawl.update_id,))
            continue
        slide_index = (crawl.crawled_at - feed_time(0)) // timedelta(hours=6)
        for genre in set(genres_by_movie.get(crawl.movie_id) or ["Unknown"]):
            for start_index in range(slide_index - 3, slide_index + 1):
                window_scores[feed_time(6 * start_index), genre].append(
                    crawl.rating_score
                )
    expected = [
        (*key, len(scores), fmean(filter(None, scores)) if any(scores) else None)
        for key, scores in window_scores.items()
    ]
    table = follow(GenreActivity, awkward_movies)
    assert_rows(table.read(), expected)
    assert_rows(table.set_aside().select("update_id"), late_ids)


def test_level_changes(follow, accepted):
    def get_level(crawl):
        return ["low", "medium", "high"][
            (crawl.rating_score >= 6) + (crawl.rating_score >= 8)
        ]

    sorted_crawls = sorted(filter(is_valid, accepted), key=lambda crawl: crawl.movie_id)
    expected = [
        (
            new.update_id,
            new.movie_id,
            new.crawled_at,
            get_level(old),
            get_level(new),
            new.rating_score,
        )
        for old, new in pairwise(sorted_crawls)
        if old.movie_id == new.movie_id and get_level(old) != get_level(new)
    ]
    assert_rows(follow(LevelChanges).read(), expected)


def test_late_updates_correct_then_retract_a_level_change(deliver):
    def apply_updates(*crawls):
        batch = [
            update(hour, "a", crawled=hour, rating_score=score)
            for hour, score in crawls
        ]
        return (
            deliver(LevelChanges, [batch])
            .read()
            .select("update_id", "old_level", "new_level")
        )

    assert_rows(apply_updates((1, 5), (9, 9)), [(9, "low", "high")])
    assert_rows(apply_updates((2, 7)), [(2, "low", "medium"), (9, "medium", "high")])
    assert_rows(apply_updates((3, 8)), [(2, "low", "medium"), (3, "medium", "high")])


@pytest.mark.parametrize("kind", [CleanUpdates, HourlyQuality, LatestFilms])
def test_watermarked_input_is_rejected_to_prevent_data_loss(spark, tmp_path, kind):
    updates_df = stream_table(spark, str(tmp_path), "movie_updates")
    watermarked_df = updates_df.withWatermark("received_at", "2 days")
    with pytest.raises(ValueError, match="watermark"):
        kind(spark, str(tmp_path / "out")).start(watermarked_df)


def test_deduplication_keeps_late_arriving_new_updates(deliver):
    batches = [[update(day, "a", crawled=24 * day)] for day in (0, 5, 10, 1, 0)]
    assert_rows(
        deliver(CleanUpdates, batches).read().select("update_id"),
        [(0,), (1,), (5,), (10,)],
    )


def test_word_counts(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.txt": "a b a\n\n", "b.txt": "a b a\nA"})
    table = WordCounts(spark, str(tmp_path / "out"))
    assert_rows(
        table.catch_up(stream_lines(spark, folder, 1)), [("a", 4), ("b", 2), ("A", 1)]
    )
    delete_last_commit(tmp_path / "out")
    write_files(tmp_path / "in", {"c.txt": "b\N{NO-BREAK SPACE}c"})
    query = table.start(stream_lines(spark, folder), interval="1 second")
    query.processAllAvailable()
    assert_rows(table.read(), [("a", 4), ("b", 3), ("A", 1), ("c", 1)])
    query.stop()


def test_csv_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    table = IngestedRecords(spark, str(tmp_path / "out"))
    folder = write_files(tmp_path / "in", {"nothing.csv": ""})
    assert_rows(table.catch_up(stream_csv(spark, folder)), [])
    write_files(tmp_path / "in", awkward.CSV_FILES)
    table.catch_up(stream_csv(spark, folder, files_per_batch=2))
    delete_last_commit(tmp_path / "out")
    copies = {f"copy of {name}": text for name, text in awkward.CSV_FILES.items()}
    write_files(tmp_path / "in", copies)
    for name in copies:
        os.utime(tmp_path / "in" / name, (1e9, 1e9))
    expected = parse_movies(read_csv(spark, folder, RAW_COLUMNS)).collect()
    assert_rows(table.catch_up(stream_csv(spark, folder)), expected)


def test_streamed_file_is_parsed_correctly_when_split_across_tasks(
    spark, tmp_path, configure
):
    files = {
        **awkward.PARSER_STRESS_FILES,
        "long.csv": "header\n" + '6,"two\r\n""lines"""\r\n' * 2000,
    }
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    stream_df = stream_csv(spark, write_files(tmp_path / "in", files))
    ingested_df = IngestedRecords(spark, str(tmp_path / "out")).catch_up(stream_df)
    expected = [(*row[:3], row[-1]) for row in brute_force.expected_scan_rows(files)]
    assert_rows(
        ingested_df.select("file_name", "movie_id", "title", "summary"), expected
    )
