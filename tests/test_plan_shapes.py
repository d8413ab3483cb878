"""Test physical plan properties that affect performance at scale but do not show in query results."""

import re

import pytest

from filmsieve.plans.registry import QUERIES

SIMPLE_REPORTS = [
    "acclaim_vs_popularity",
    "clean_movies",
    "cleaning_funnel",
    "country_stats",
    "decade_top_genres",
    "director_profiles",
    "genre_country_decade_totals",
    "genre_pairs",
    "steadiest_directors",
    "word_counts",
]


@pytest.fixture
def plan_of(spark, sample_dir, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(name):
        QUERIES[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SIMPLE_REPORTS)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, name):
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name", ["genre_pairs", "director_profiles", "genre_share_trend"]
)
def test_plan_has_no_joins(plan_of, name):
    assert "Join" not in plan_of(name)


def test_cleaning_applies_partial_group_limit_before_single_hash_shuffle(plan_of):
    _, pre_shuffle_plan = plan_of("clean_movies").split("Exchange hashpartitioning")
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_profiles_partially_aggregate_before_single_director_shuffle(plan_of):
    plan = plan_of("director_profiles")
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "director",
        "movie_id",
    ]
    # Expect SortAggregate: ObjectHashAggregate would use more memory here.
    assert re.search(r"hashpartitioning\(director.*\n.*SortAggregate.*partial_", plan)


def test_yearly_trend_prunes_columns_and_pushes_down_filter(plan_of):
    plan = plan_of("yearly_trend")
    scanned_columns = set(re.findall(r"(\w+):string", plan))
    assert scanned_columns == {
        "movie_id",
        "title",
        "year",
        "rating_score",
        "rating_count",
    }
    assert "PushedFilters: [IsNotNull(movie_id)]" in plan


@pytest.mark.parametrize("name", ["clean_movies", "filter_ranges", "yearly_trend"])
def test_filters_do_not_duplicate_parsing_expressions(plan_of, name):
    assert plan_of(name).count("regexp_replace(rating_score") <= 2


@pytest.mark.parametrize("name", ["top_rated", "top_words", "best_directors"])
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
