"""End-to-end tests for the batch jobs, including reruns and restarts."""

import csv
from datetime import date

import pytest
from pyspark.sql import functions as F

from filmsieve.jobs import (
    catalog,
    history,
    ingest,
    publish,
    views,
    word_count,
    year_average,
)
from filmsieve.jobs.upsert import FilmTable
from filmsieve.plans.statements import statement
from filmsieve.schema import RAW_COLUMNS
from filmsieve.sources.stored import VersionedTableStore, MergeOnReadTable
from tests import awkward, brute_force
from tests.builders import (
    make_cleaned_df,
    make_feed_df,
    make_raw_df,
    make_record,
    update,
    write_files,
)
from tests.compare import assert_matches_sql, assert_rows, connect

HOURS_PER_WEEK = 7 * 24


@pytest.fixture(scope="module")
def analysis(spark, tmp_path_factory):
    """Analyze a CSV catalog; return the run, its output directory and the input as Parquet tables."""
    records = [
        {name: row[name] or None for name in RAW_COLUMNS}
        for row in awkward.generate_raw_records()
    ]
    input_dir = tmp_path_factory.mktemp("csv")
    output_dir = str(tmp_path_factory.mktemp("out"))
    for part in range(3):
        with open(input_dir / f"{part}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, RAW_COLUMNS)
            writer.writeheader()
            writer.writerows(records[part::3])
    tables = awkward.write_tables(tmp_path_factory.mktemp("tables"), raw_movies=records)
    return (
        catalog.analyze_catalog(spark, str(input_dir), output_dir),
        output_dir,
        tables,
    )


def test_control_totals_include_empty_reports(analysis):
    run, _, _ = analysis
    empty_reports = {
        name: run.reports[name].limit(0)
        for name in ("decade_avg_rating", "genre_stats")
    }
    expected = [("decade_avg_rating", 0, None, None), ("genre_stats", 0, 0, None)]
    assert_rows(catalog.compute_control_totals(empty_reports), expected)


def test_clean_catalog_maps_columns_by_header_and_registers_movies_view(
    spark, tmp_path
):
    header = ",".join(["runtime", *reversed(RAW_COLUMNS[:-1])])
    input_dir = write_files(
        tmp_path / "in", {"a.csv": f"{header}\n90,d,c,g,1,200,8.7分,1994,t,7\n"}
    )
    run = catalog.clean_catalog(spark, input_dir, str(tmp_path / "out"))
    assert_rows(run.profile["median_year"], [(1994,)])
    movies_df = spark.sql("SELECT movie_id, runtime, rating_score, decade FROM movies")
    assert_rows(movies_df, [("7", "90", 8.7, 1990)])


def test_run_sql_exposes_director_view(spark):
    movies_df = make_cleaned_df(
        spark, [make_record(1, directors="A, B/C"), make_record(2, rating_count=5)]
    )
    result_df = views.run_sql(
        movies_df, "SELECT directors_array FROM valid_movies_with_dir"
    )
    assert_rows(result_df, [(["A", " B", "C"],)])


def test_average_by_year_uses_uncleaned_records(spark, tmp_path):
    run = year_average.average_by_year(spark, write_files(tmp_path, awkward.CSV_FILES))
    assert_rows(
        run.averages, [(1994, 1, 8.5), (2001, 4, 7.5), (2031, 1, 11.5)], ordered=True
    )
    assert run.valid_count == 6 and run.load_seconds > 0 and run.query_seconds > 0


def test_cached_ratings_unpersists_on_exit(spark):
    with year_average.cached_ratings(
        make_raw_df(spark, [make_record(1)])
    ) as ratings_df:
        assert ratings_df.storageLevel.useMemory
    assert not ratings_df.storageLevel.useMemory


def test_word_count_ranks_words_across_files(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.txt": "b a\n\nA c", "b.txt": " b\tc b"})
    ranked_df = word_count.most_frequent_words(spark, input_dir, k=3)
    assert_rows(ranked_df, [("b", 3), ("c", 2), ("A", 1)], ordered=True)


def test_strict_load_quarantines_full_text_of_corrupt_records(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", awkward.CSV_FILES)
    valid_df, corrupt_df = ingest.load_strictly(spark, input_dir, str(tmp_path / "out"))
    assert_rows(
        valid_df, brute_force.expected_scan_rows(awkward.CSV_FILES, sound_only=True)
    )
    quarantined = [
        (name, *brute_force.parse_csv_records(text))
        for name, text in corrupt_df.collect()
    ]
    assert sorted(quarantined) == sorted(
        (name, fields)
        for name, content in awkward.CSV_FILES.items()
        for fields in brute_force.parse_csv_records(content)
        if len(fields) != 10
    )


def test_republish_leaves_no_stale_decade_partitions(spark, awkward_movies, tmp_path):
    assert_rows(
        publish.publish_movies(awkward_movies, str(tmp_path)), awkward_movies.collect()
    )
    recent_df = awkward_movies.filter("decade >= 2010")
    publish.publish_movies(recent_df, str(tmp_path))
    published_df = publish.read_movies(spark, str(tmp_path))
    assert published_df.dtypes == recent_df.dtypes and list(
        tmp_path.glob("movies/*/decade=2010")
    )
    assert_rows(published_df, recent_df.collect())


@pytest.mark.parametrize(
    ("column", "value", "fault"),
    [
        ("movie_id", "string(null)", "missing id"),
        ("movie_id", "'same'", "repeated id"),
        ("rating_score", "10.5D", "rating_score out of range"),
    ],
)
def test_publish_rejects_invalid_movies(
    spark, awkward_movies, tmp_path, column, value, fault
):
    with pytest.raises(publish.InvalidCatalogError, match=fault):
        publish.publish_movies(
            awkward_movies.withColumn(column, F.expr(value)), str(tmp_path)
        )
    with pytest.raises(FileNotFoundError):
        publish.read_movies(spark, str(tmp_path))


def test_merge_is_independent_of_batching_replays_and_restarts(
    spark, awkward_dir, tmp_path
):
    raw_df = make_raw_df(spark, awkward.generate_raw_records())
    feed = awkward.generate_deliveries()
    for batch_index in (2, 0, 2, 1, 0):
        table = FilmTable(spark, str(tmp_path))
        table.start_from(raw_df)
        table.merge(make_feed_df(spark, feed[batch_index::3]))
    assert_matches_sql(table.read(), statement("catalog_upsert"), awkward_dir)


def test_late_update_does_not_restore_delisted_movie(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(MergeOnReadTable, "compact_after", 1)
    table = FilmTable(spark, str(tmp_path))
    table.start_from(make_raw_df(spark, [make_record(1), make_record(2)]))
    table.merge(make_feed_df(spark, [update(7, 1, crawled=5, delisted=True)]))
    table.merge(make_feed_df(spark, [update(8, 1, crawled=4, received=99)]))
    assert_rows(table.read().select("movie_id", "last_update_id"), [("2", None)])


def test_merge_by_week_applies_same_size_batches_in_one_week_and_skips_replays(
    spark, tmp_path
):
    table = FilmTable(spark, str(tmp_path))
    table.start_from(make_raw_df(spark, [make_record(1)]))
    for update_id, movie_id in [(1, "a"), (2, "b"), (2, "b")]:
        table.merge_by_week(
            make_feed_df(spark, [update(update_id, movie_id, crawled=5)])
        )
    assert_rows(table.read().select("movie_id"), [("1",), ("a",), ("b",)])
    assert len(list(tmp_path.iterdir())) == 3


def test_merge_preserves_extra_catalog_columns(spark, tmp_path):
    table = FilmTable(spark, str(tmp_path))
    table.start_from(
        make_raw_df(spark, [make_record(1), make_record(2)]).withColumn(
            "runtime", F.lit("90")
        )
    )
    table.merge(make_feed_df(spark, [update(7, 1, crawled=5)]))
    assert_rows(table.read().select("movie_id", "runtime"), [("1", None), ("2", "90")])


def test_refresh_recomputes_only_incomplete_changed_or_backfilled_weeks(
    spark, tmp_path
):
    movies_df = make_cleaned_df(spark, [make_record(1, year=2001)])
    store = VersionedTableStore(spark, str(tmp_path))
    feed = [
        update(1, 1, crawled=1, year=2002),
        update(2, 2, crawled=HOURS_PER_WEEK, year=None),
        update(3, 1, crawled=2, received=HOURS_PER_WEEK + 5, delisted=True),
    ]

    def refresh(updates, backfill_weeks=()):
        previous_paths = {name: store.folder(name) for name in store.names()}
        history.refresh_yearly_trend(
            movies_df, make_feed_df(spark, updates), 2010, store.root, backfill_weeks
        )
        return [
            name
            for name in store.names()
            if store.folder(name) != previous_paths.get(name)
        ]

    assert refresh(feed[:1]) == ["2026-03-02"]
    assert refresh(feed[:2]) == ["2026-03-09"]
    assert refresh([*feed[:2], update(4, 3, crawled=HOURS_PER_WEEK)]) == ["2026-03-09"]
    assert refresh(feed) == ["2026-03-09"]
    assert refresh(feed) == []
    assert refresh(feed, backfill_weeks=[date(2026, 3, 2)]) == ["2026-03-02"]
    expected = [
        (date(2026, 3, 2), 2002, 1, 7.0, 500),
        (date(2026, 3, 9), 2010, 1, 7.0, 500),
    ]
    assert_rows(store.read(*store.names()), expected)
