"""Test reports on small inputs against hand-computed results: ties, nulls and boundary values."""

from datetime import date

import pytest

from filmsieve.plans.registry import QUERIES
from tests.awkward import write_tables
from tests.builders import feed_time, make_record, update
from tests.compare import assert_rows

HOURS_PER_WEEK = 7 * 24


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, records=(), feed=()):
        tables = write_tables(
            tmp_path, raw_movies=list(records), movie_updates=list(feed)
        )
        return QUERIES[name](spark, tables)

    return run_query


def test_rating_history(run):
    feed = [
        update(1, "a", 1, rating_score=7, rating_count=10),
        update(2, "a", 2, received=99, rating_score="7.0", rating_count=None),
        # When crawl timestamps tie, the record with the higher update_id is kept.
        update(3, "a", 3, rating_score=7),
        update(4, "a", 3, rating_score=8, rating_count=30),
        update(4, "a", 3, rating_score=8, rating_count=30),
        update(5, "a", 4, delisted=True),
        update(6, "a", 5, delisted=True, rating_score=1),
        update(7, "a", 6, rating_score=8, rating_count=40),
        update(8, "a", 7, rating_score=11),
        update(9, "b", 1, rating_score=None, rating_count=1),
        update(10, "b", 2, rating_score=None, rating_count=2),
    ]
    expected = [
        ("a", feed_time(1), feed_time(3), 7.0, 2, None),
        ("a", feed_time(3), feed_time(4), 8.0, 1, 30),
        ("a", feed_time(6), None, 8.0, 1, 40),
        ("b", feed_time(1), None, None, 2, 2),
    ]
    assert_rows(run("rating_history", feed=feed), expected)


def test_weekly_vote_gains(run):
    records = [make_record(movie_id, rating_count=100) for movie_id in "abc"]
    feed = [
        update(1, "a", HOURS_PER_WEEK - 0.01, rating_count=999),
        update(
            2, "a", HOURS_PER_WEEK - 0.01, received=HOURS_PER_WEEK + 1, rating_count=150
        ),
        update(3, "b", 0, rating_count=150),
        update(4, "c", 5, rating_count=90),
        update(5, "c", 6, rating_count=None),
        update(6, "new", 5, rating_count=7),
        update(7, "a", HOURS_PER_WEEK, delisted=True),
        update(8, "a", 2 * HOURS_PER_WEEK, rating_count=151),
    ]
    first_week = date(2026, 3, 2)
    third_week = date(2026, 3, 16)
    expected = [
        ("a", first_week, 150, 100, 50, 1),
        ("b", first_week, 150, 100, 50, 1),
        ("c", first_week, 90, 100, -10, 3),
        ("new", first_week, 7, None, None, None),
        ("a", third_week, 151, 150, 1, 1),
    ]
    assert_rows(run("weekly_vote_gains", records, feed), expected)


def test_find_relisted_films(run):
    records = [
        make_record(9, title="The End!", directors="A/B"),
        make_record(10, title="the\u3000end", directors="B, A,Unknown", year=None),
        make_record(1, title="THE-END", directors="A/B", rating_count=None),
        make_record(2, title="The End", directors="A"),
        make_record(3, title="The End", directors="A/B", year=2016),
        make_record(4, title="École"),
        make_record(5, title="école"),
        *[make_record(f"blank {n}", title="?!") for n in range(2)],
        *[make_record(f"nobody {n}", directors=None) for n in range(2)],
    ]
    assert_rows(
        run("relisted_films", records),
        [(movie_id, "10", 3) for movie_id in ("9", "10", "1")],
    )


def test_find_duplicate_conflicts(run):
    records = [
        make_record(1, year="1994年", rating_count=None),
        make_record(1, year=1994, rating_count="many"),
        make_record(" 1"),
        make_record(2, summary=None, rating_count=9),
        make_record(2, summary=None, rating_count=9),
        make_record(2, summary="", rating_count=None, title="title"),
        make_record(2, summary=None, rating_count=10, year=1888),
        make_record(None),
        make_record(None),
    ]
    conflicting_columns = ["title", "year", "rating_count", "summary"]
    expected = [("1", 2, 1, [], None, None), ("2", 4, 3, conflicting_columns, 9, 10)]
    assert_rows(run("duplicate_conflicts", records), expected)


def test_audit_number_parsing(run):
    years = [None, "N/A", "", "1994年", "1994", " 1994", "1994.0", "-5", "7.0000000000"]
    records = [
        *(make_record(1, year=year, rating_score="1e1") for year in years),
        make_record(None),
    ]
    audit_df = run("number_parse_audit", records).filter(
        "column_name IN ('year', 'rating_score')"
    )
    expected = [
        ("year", "missing", 1, None),
        ("year", "unreadable", 2, ""),
        ("year", "stripped_only", 1, "1994年"),
        ("year", "same", 2, " 1994"),
        ("year", "different", 2, "-5"),
        ("year", "plain_only", 1, "7.0000000000"),
        ("rating_score", "different", 9, "1e1"),
    ]
    assert_rows(audit_df, expected)


def test_weighted_film_ranking(run):
    films = [
        (9, 9, 100),
        (10, 9, 100),
        ("z", 8, 300),
        ("low", 2, 100),
        ("lower", 2, 200),
    ]
    films += [("few", 10, 99), ("unrated", 0, 500)]
    records = [
        make_record(movie_id, rating_score=score, rating_count=votes)
        for movie_id, score, votes in films
    ]
    ranked_df = run("weighted_film_ranking", records).select(
        "movie_id", "weighted_score", "film_rank"
    )
    tied_rows = [("z", 7.5, 1), ("10", 7.5, 2), ("9", 7.5, 3)]
    expected = [*tied_rows, ("low", 4.0, 4), ("lower", 3.333333, 5)]
    assert_rows(ranked_df, expected)


def test_film_year_standing(run):
    films = [("a", 8.5, 100), ("b", 8.5, 200), ("c", 6, 300), ("d", 5.9, 300)]
    records = [
        make_record(movie_id, rating_score=score, rating_count=votes)
        for movie_id, score, votes in films
    ]
    expected = [
        ("a", 2015, 1.0, 0.25, "overlooked"),
        ("b", 2015, 1.0, 0.5, "ordinary"),
        ("c", 2015, 0.5, 1.0, "ordinary"),
        ("d", 2015, 0.25, 1.0, "overhyped"),
        ("alone", 2016, 1.0, 1.0, "ordinary"),
    ]
    assert_rows(
        run("film_year_standing", [*records, make_record("alone", year=2016)]), expected
    )


def test_genre_share_trend(run):
    films = [(2000, "x/x", 2), (2000, "x", 4), (2000, None, 9), (2000, None, 9)]
    films += [(2001, "y", 5), (2004, "x", 9), (2005, "x,y", 7)]
    records = [
        make_record(movie_id, year=year, genres=genres, rating_score=score)
        for movie_id, (year, genres, score) in enumerate(films)
    ]
    expected = [
        ("x", 2000, 2, 0.5, None, 3.0),
        ("y", 2001, 1, 1.0, 0.0, 5.0),
        ("x", 2004, 1, 1.0, None, 5.0),
        ("x", 2005, 1, 1.0, 1.0, 8.0),
        ("y", 2005, 1, 1.0, 0.0, 6.0),
    ]
    assert_rows(run("genre_share_trend", records), expected)


def test_genre_country_decade_totals(run):
    records = [
        make_record(
            1, genres="x/y/x", countries="Unknown,", rating_score=6, rating_count=100
        ),
        make_record(
            2,
            genres=None,
            countries="A/B, A/B",
            rating_score=9,
            rating_count=200,
            year=2009,
        ),
    ]
    expected = [
        (None, None, None, 2, 7.5, 300),
        (None, None, 2010, 1, 6.0, 100),
        *[
            (genre, None, decade, 1, 6.0, 100)
            for genre in "xy"
            for decade in (None, 2010)
        ],
        (None, None, 2000, 1, 9.0, 200),
        *[(None, "A/B", decade, 1, 9.0, 200) for decade in (None, 2000)],
    ]
    assert_rows(run("genre_country_decade_totals", records), expected)


def test_genre_summary_words(run):
    records = [
        make_record(1, genres="x", summary="war war the War"),
        make_record(2, genres="y/y", summary="the\x1fa\u200bb"),
        make_record(3, genres=None, summary="war"),
        make_record(4, genres="x", summary=" "),
    ]
    expected = [
        ("x", 1, "War", 1, 1, 0.5),
        ("x", 2, "war", 1, 1, 0.5),
        ("x", 3, "the", 1, 2, 0.0),
        ("y", 1, "a\u200bb", 1, 1, 0.5),
        ("y", 2, "the", 1, 2, 0.0),
    ]
    assert_rows(run("genre_summary_words", records), expected)


def test_country_partners(run):
    films = [
        ("a, B,a", 8.0),
        ("B,a,Unknown", 8.15),
        ("B", 1),
        ("B/a", 1),
        ("Unknown, ", 1),
    ]
    records = [
        make_record(n, countries=film[0], rating_score=film[1])
        for n, film in enumerate(films)
    ]
    assert_rows(
        run("country_partners", records), [("B", "a", 2, 8.08, 2 * 4 / (3 * 2))]
    )


def test_director_profiles(run, as_if_large):
    # These records and their data quality issues are synthetic.
    records = [
        *[
            make_record(
                9, year=2001, rating_score=8, genres="b,c,b", directors="A/A , B"
            )
        ]
        * 2,
        make_record(9, rating_score=10, rating_count=499, directors="A"),
        make_record(
            10, year=2020, rating_score=8, genres="a/c", directors="Unknown, A"
        ),
        make_record(1, year=None, rating_score=6.1, genres=None, directors="A,C"),
        make_record(2, rating_score=8, rating_count=100, genres="", directors="A"),
        make_record(3, directors="a/A\t/A\u00a0/A\u3000"),
        make_record(4, rating_count=99, directors="A"),
        make_record(5, rating_score=None, directors="A"),
        make_record(6, directors=None),
        make_record(7, directors=" ,/"),
        make_record(None, directors="A"),
    ]
    expected = [
        ("A", 4, 2001, 2020, 1600, 7.53, "10", "c"),
        ("B", 1, 2001, 2001, 500, 8.0, "9", "b"),
        ("C", 1, 2015, 2015, 500, 6.1, "1", None),
        *[
            (director, 1, 2015, 2015, 500, 7.0, "3", "drama")
            for director in ("a", "A\t", "A\u00a0", "A\u3000")
        ],
    ]
    assert_rows(run("director_profiles", records), expected)


def test_director_profiles_break_genre_ties_by_code_point(run, as_if_large):
    genres = ["\U0001f600", "\uff5e"] * 6 + ["a"] * 5 + [None] * 7
    records = [
        make_record(movie_id, genres=genre) for movie_id, genre in enumerate(genres)
    ]
    profiles_df = run("director_profiles", records)
    assert_rows(profiles_df.select("movie_count", "main_genre"), [(24, "\uff5e")])


def test_director_profiles_round_half_up_despite_floating_point_error(run):
    scores = ["7.099999999999999", 7, 7, 7]
    records = [
        make_record(movie_id, rating_score=score)
        for movie_id, score in enumerate(scores)
    ]
    assert_rows(run("director_profiles", records).select("avg_rating"), [(7.03,)])


def test_director_career_steps(run):
    records = [
        make_record(9, year=2001, rating_score=6, directors="A/A"),
        make_record(10, year=2001, rating_score=8, directors="Unknown, A"),
        make_record(1, year=2005, rating_score=10, directors="A,a"),
        make_record(2, year=2003, rating_count=99, directors="A"),
    ]
    expected = [
        ("A", "10", 2001, 8.0, 1, None, None, 8.0),
        ("A", "9", 2001, 6.0, 2, 8.0, 0, 7.0),
        ("A", "1", 2005, 10.0, 3, 6.0, 4, 8.0),
        ("a", "1", 2005, 10.0, 1, None, None, 10.0),
    ]
    assert_rows(run("director_career_steps", records), expected)


def test_country_stats(run):
    country_lists = (
        ["b, b,,"] * 5 + ["A/b,Unknown"] * 10 + ["Unknown"] * 12 + ["rare,A/b"] * 9
    )
    records = [
        make_record(movie_id, countries=countries)
        for movie_id, countries in enumerate(country_lists)
    ]
    expected = [("A/b", 19, 7.0), ("", 10, 7.0), ("Unknown", 10, 7.0), ("b", 10, 7.0)]
    assert_rows(run("country_stats", records), expected, ordered=True)


def test_coproduction_stats(run):
    films = [
        ("中国大陆,", 8),
        ("法国,中国香港", 8.15),
        ("中国大陆/美国", 5),
        ("", 3),
        ("法国", 4),
    ]
    films += [("法国,美国", 1), (None, 1)]
    records = [
        make_record(n, countries=film[0], rating_score=film[1])
        for n, film in enumerate(films)
    ]
    expected = [("中外合拍", 2, 8.08), ("纯国产", 1, 5.0), ("纯引进", 2, 3.5)]
    assert_rows(run("coproduction_stats", records), expected)


def test_top_rated_directors(run):
    # Z's unrounded mean is higher than B's, but both round to 8.00.
    films = [("B, B", 8)] * 5 + [("Z", 8)] * 4 + [("Z", 8.02)] + [("four", 10)] * 4
    films += [(None, 8.5)] * 5
    records = [
        make_record(n, directors=film[0], rating_score=film[1])
        for n, film in enumerate(films)
    ]
    expected = [("Unknown", 5, 8.5), ("B", 5, 8.0), ("B", 5, 8.0), ("Z", 5, 8.0)]
    assert_rows(run("best_directors", records), expected, ordered=True)
