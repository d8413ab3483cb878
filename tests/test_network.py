"""Test the co-director graph against reference graph traversals and a direct linear solver."""

import random
from contextlib import nullcontext
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from filmsieve.graph import degrees, memberships_of
from filmsieve.reports import network
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_rows
from tests.sessions import large_scale_plans, run_concurrently


@pytest.fixture(scope="module")
def tangle(spark):
    """Build director credits that cover several graph topologies.

    Includes a hub with an attached chain, two large overlapping cliques,
    disconnected components and edge-case credit strings.
    """
    rng = random.Random(5)
    credits = [f"Hub/spoke {n}" for n in range(60)] + ["Hub, spoke 1"] * 30
    credits += ["spoke 0/chain 0", *[f"chain {n}/chain {n + 1}" for n in range(4)]]
    credits += [
        "/".join(f"crew {n}" for n in id_range)
        for id_range in (range(35), range(25, 50))
    ]
    credits += ["/".join(rng.choices("abcdefghijklmnopqrst", k=2)) for _ in range(15)]
    credits += [
        "crew 3, spoke 2,crew 4",
        "alone",
        "alone/alone",
        "Unknown/x",
        "",
        "Unknown",
        "hub",
    ]
    return make_df(spark, [(names,) for names in credits], "directors string")


@pytest.fixture(scope="module", params=["sample_movies", "tangle"])
def analysed(request, spark):
    """Return the reference graph and three report futures, using large-scale plans for `tangle`."""
    movies_df = request.getfixturevalue(request.param)
    reports = {
        "components": lambda: network.director_components(movies_df).collect(),
        "distances": lambda: network.director_distances(movies_df).collect(),
        "influence": lambda: network.director_influence(movies_df).collect(),
    }
    with large_scale_plans(spark) if request.param == "tangle" else nullcontext():
        return brute_force.build_director_graph(movies_df.collect()), run_concurrently(
            reports
        )


def test_components(analysed):
    graph, reports = analysed
    reachable = {
        director: brute_force.shortest_path_lengths(graph, director)
        for director in sorted(graph)
    }
    expected = [
        (director, min(component), len(component))
        for director, component in reachable.items()
    ]
    assert sorted(reports["components"].result()) == expected


def test_distances(analysed):
    graph, reports = analysed
    hub = min(graph, key=lambda director: (-len(graph[director]), director))
    hops = brute_force.shortest_path_lengths(graph, hub)
    expected = [(director, hub, hops.get(director)) for director in sorted(graph)]
    assert sorted(reports["distances"].result()) == expected


def test_influence(analysed):
    graph, reports = analysed
    rows = reports["influence"].result()
    assert all(row.partner_count == len(graph[row.director]) for row in rows)
    actual = {row.director: row.influence for row in rows}
    assert actual == pytest.approx(brute_force.influence(graph), rel=5e-4)


def test_long_chain_converges_to_single_component(spark):
    chain_df = make_df(
        spark, [(f"d{n:03}/d{n + 1:03}",) for n in range(300)], "directors string"
    )
    components_df = network.director_components(chain_df).select(
        "network", "network_size"
    )
    assert_rows(components_df, [("d000", 301)] * 301)


def test_randomly_ordered_chain_forms_single_component(spark):
    names = [f"d{n:04}" for n in random.Random(1).sample(range(2000), 2000)]
    chain_df = make_df(
        spark, [("/".join(pair),) for pair in pairwise(names)], "directors string"
    )
    assert_rows(
        network.director_components(chain_df), [(name, "d0000", 2000) for name in names]
    )


def test_degrees_avoid_pairwise_expansion_of_overlapping_cliques_and_hub(spark):
    id_ranges = [(0, 59_999), (30_000, 89_999)]
    cliques_df = make_df(spark, id_ranges, "first long, last long").select(
        F.sequence("first", "last")
    )
    spokes_df = spark.range(100_000, 150_000).select(F.array(F.lit(0), "id"))
    graph = memberships_of(
        cliques_df.union(spokes_df).toDF("members"), F.col("members")
    )
    expected = [(109_999, 1), (59_999, 59_999), (89_999, 30_000), (1, 50_000)]
    assert_rows(degrees(graph).groupBy("degree").count(), expected)


def test_degrees_scale_when_all_members_of_large_cliques_have_other_memberships(spark):
    id_ranges = [(0, 59_999), (30_000, 89_999)]
    cliques_df = make_df(spark, id_ranges, "first long, last long").select(
        F.sequence("first", "last")
    )
    small_clique_exprs = ["array(id)", "array(id, id + 100000)", "array(id, id ^ 1)"]
    for members_expr in small_clique_exprs:
        cliques_df = cliques_df.union(spark.range(90_000).selectExpr(members_expr))
    graph = memberships_of(cliques_df.toDF("members"), F.col("members"))
    expected = [(60_000, 60_000), (90_000, 30_000), (1, 90_000)]
    assert_rows(degrees(graph).groupBy("degree").count(), expected)


@pytest.mark.parametrize("plans", ["small", "large"])
def test_degrees_match_set_unions_for_mixed_clique_sizes(spark, plans):
    rng = random.Random(8)
    sizes = [1] * 30 + [2] * 80 + [3, 5, 9, 16] * 5 + [17, 17, 24, 40, 40, 70]
    cliques = [rng.sample(range(200), size) for size in sizes] + [[500], [501, 502]]
    cliques_df = make_df(
        spark, [(",".join(map(str, clique)),) for clique in cliques], "members string"
    )
    closed_neighbourhoods = {}
    for clique in cliques:
        for node in clique:
            closed_neighbourhoods.setdefault(str(node), set()).update(clique)
    with large_scale_plans(spark) if plans == "large" else nullcontext():
        actual_df = degrees(memberships_of(cliques_df, F.split("members", ",")))
        assert_rows(
            actual_df,
            [
                (node, len(members) - 1)
                for node, members in closed_neighbourhoods.items()
            ],
        )


def test_distances_on_long_cycle(spark):
    length = 41
    credits = [(f"d{n}/d{(n + 1) % length}",) for n in range(length)] + [("far/away",)]
    actual_df = network.director_distances(
        make_df(spark, credits, "directors string")
    ).drop("hub")
    expected = [(f"d{n}", min(n, length - n)) for n in range(length)]
    assert_rows(actual_df, [*expected, ("far", None), ("away", None)])


def test_hub_is_first_director_by_name_when_graph_has_no_edges(spark):
    isolated_df = make_df(spark, [("b",), ("a",)], "directors string")
    assert_rows(
        network.director_distances(isolated_df), [("a", "a", 0), ("b", "a", None)]
    )
    assert_rows(network.director_influence(isolated_df), [])
