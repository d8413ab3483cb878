"""Graphs in which two nodes are adjacent if they share a group, such as the directors of a film.

A graph is stored as *memberships*, one row per group and node, rather than as an edge list: a group
of n nodes takes n rows instead of n squared. Every iteration is checkpointed to shared storage, so
losing an executor recomputes only one step. Joins on nodes are broadcast if the other side's
measured size is small; otherwise hub nodes are salted.
"""

from filmsieve.graph.components import connected_components
from filmsieve.graph.distances import hops_from
from filmsieve.graph.memberships import degrees, linked, memberships_of, nodes
from filmsieve.graph.ranking import page_rank

__all__ = [
    "connected_components",
    "degrees",
    "hops_from",
    "linked",
    "memberships_of",
    "nodes",
    "page_rank",
]
