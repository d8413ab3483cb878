"""Unit tests for column expressions. All malformed input strings are synthetic."""

import re
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filmsieve.functions import exact, labels, lists, numbers, periods, text
from tests.builders import make_df
from tests.compare import collect_rows

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"

TEXT_CASES = {
    numbers.parse_int_digits: {
        "1994年": 1994,
        "1,234": 1234,
        "-5": 5,
        "1994.0": 19940,
        "000000000000007": 7,
        "2147483647": 2147483647,
        **dict.fromkeys(["2147483648", "N/A", "１９９４", "", None]),
    },
    numbers.parse_decimal_digits: {
        "8.7分": 8.7,
        "-3.5": 3.5,
        "8.5/10": 8.51,
        ".5": 0.5,
        "7.": 7.0,
        **dict.fromkeys(["1.2.3", ".", "none", "", None]),
    },
    numbers.plain_int: {
        "1994.0": 1994,
        "-12.7": -12,
        "\t+7. \n": 7,
        **dict.fromkeys(
            ["1994年", "1,234", "1e3", ".5", "2147483648", f"1{WIDE_SPACE}", "", None]
        ),
    },
    numbers.plain_double: {
        " .5 ": 0.5,
        "7.": 7.0,
        "-1e1": -10.0,
        **dict.fromkeys(
            ["8.7分", "NaN", "Infinity", "1e999", "7d", "0x1p3", "1.2.3", "", None]
        ),
    },
    lists.split_genres: {
        " a / b,,a,": ["a", "b", "a"],
        f"{WIDE_SPACE}film noir\t\x1f": ["film noir"],
        "a/Unknown": ["a", "Unknown"],
        " Unknown": ["Unknown"],
        **{missing_value: [] for missing_value in ("Unknown", "", " ", None)},
    },
    lists.count_countries: {
        "a,b": 2,
        "a/b": 1,
        "a,": 2,
        " ": 1,
        "Unknown": 0,
        "": 0,
        None: 0,
    },
    lists.split_directors: {"A, B/C": ["A", " B", "C"], "": [""], None: [""]},
    lists.distinct_directors: {"A, B/A/ Unknown//\tB": ["A", "B", "\tB"], None: []},
    labels.production_class: {
        "中国大陆,美国": labels.CO_PRODUCTION,
        "中国大陆/美国": labels.DOMESTIC,
        "美国": labels.IMPORTED,
        "": labels.IMPORTED,
        "美国,英国": labels.OTHER_PRODUCTION,
    },
    text.words: {
        f"a\tA{WIDE_SPACE}a a,{ZERO_WIDTH}b": ["a", "A", "a", f"a,{ZERO_WIDTH}b"],
        " ": [],
    },
    text.terms: {"Snow, 雪山下。x2": ["snow", "x", "雪山", "山下"]},
    text.match_title: {
        f" The{WIDE_SPACE}Film: II+$": "thefilmii",
        "É。": "É。",
        None: None,
    },
}


def evaluate(spark, function, values, data_type="string"):
    input_df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in collect_rows(input_df.select(function("value")))]


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases), strict=True)) == cases


def test_rating_level_bounds(spark):
    levels = evaluate(
        spark, labels.rating_level, [8.0, 7.9, 6.0, 5.9, 0.0, None], "double"
    )
    assert levels == ["high", "medium", "medium", "low", "low", "unknown"]


def test_decade(spark):
    assert evaluate(spark, labels.decade, [1999, 2000, None], "int") == [1990, 2000, 0]


def test_word_tokenization_matches_python_split(spark):
    all_characters = "x".join(map(chr, [*range(0xD800), *range(0xE000, 0x10100)]))
    assert evaluate(spark, text.words, [all_characters]) == [all_characters.split()]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789.,-+e 年", max_size=12), min_size=30, max_size=30))
def test_parse_int_digits_extracts_digits_from_arbitrary_text(spark, texts):
    digits = [re.sub("[^0-9]", "", value) for value in texts]
    expected = [
        int(value) if value and int(value) < 2**31 else None for value in digits
    ]
    assert evaluate(spark, numbers.parse_int_digits, texts) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(1, 100), min_size=1, max_size=8), min_size=20, max_size=20
    )
)
def test_rounded_mean_matches_exact_mean_rounded_half_up(spark, groups):
    groups = [[80, 81, 81, 81], *groups]
    rows = [(key, tenths / 10) for key, group in enumerate(groups) for tenths in group]
    scores_df = make_df(spark, rows, "key int, score double")
    means_df = scores_df.groupBy("key").agg(exact.rounded_mean("score"))
    assert dict(means_df.collect()) == {
        key: floor(Fraction(10 * sum(group), len(group)) + Fraction(1, 2)) / 100
        for key, group in enumerate(groups)
    }


def test_rounded_stddev_rounds_half_up(spark):
    scores_df = make_df(spark, [(7.0,), (7.0,), (7.0,), (7.01,)], "score double")
    assert scores_df.agg(exact.rounded_stddev("score")).first()[0] == 0.01


def test_rounded_ratio_is_null_when_dividing_by_zero(spark):
    ratios = evaluate(
        spark, lambda n: exact.rounded_ratio(F.lit(1), n, 2), [8, 0], "int"
    )
    assert ratios == [0.13, None]


def test_week_start_is_monday_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    monday = datetime(2026, 3, 2, tzinfo=UTC)
    timestamps = [
        monday,
        monday - timedelta(microseconds=1),
        datetime(1969, 12, 28, 12, tzinfo=UTC),
    ]
    weeks = evaluate(spark, periods.week_start, timestamps, "timestamp")
    assert weeks == [date(2026, 3, 2), date(2026, 2, 23), date(1969, 12, 22)]
