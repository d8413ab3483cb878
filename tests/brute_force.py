"""Python reference implementations of computations that SQL cannot express, for small inputs."""

import csv
import io
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import permutations

import numpy as np

from filmsieve.schema import REQUIRED_COLUMNS


def parse_csv_records(content: str) -> list[list[str]]:
    """Parse all records of a CSV file, including the header."""
    return [fields for fields in csv.reader(io.StringIO(content, newline="")) if fields]


def normalize_fields(fields: list[str]) -> list[str | None]:
    return [field or None for field in (fields + [""] * 10)[:10]]


def expected_scan_rows(
    files: Mapping[str, str], sound_only: bool = False
) -> list[tuple]:
    return [
        (name, *normalize_fields(fields))
        for name, content in files.items()
        for fields in parse_csv_records(content)[1:]
        if len(fields) == 10 or not sound_only
    ]


def expected_audit_rows(files: Mapping[str, str]) -> list[tuple]:
    rows = []
    for name, content in files.items():
        records = parse_csv_records(content)[1:]
        issue_counts = [
            sum(len(fields) < 10 for fields in records),
            sum(len(fields) > 10 for fields in records),
            sum("\n" in "".join(fields[:10]) for fields in records),
            sum(fields[0] == "" for fields in records),
        ]
        rows.append((name, len(content.encode()), len(records), *issue_counts))
    return rows


def expected_rows_by_header(files: Mapping[str, str]) -> list[tuple]:
    columns = (*REQUIRED_COLUMNS, "summary", "original_title", "runtime")
    rows = []
    for name, content in files.items():
        without_bom = content.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        header, *records = parse_csv_records(without_bom) or [[]]
        if set(REQUIRED_COLUMNS) <= set(header):
            for fields in records:
                values = dict(reversed(list(zip(header, fields, strict=False))))
                rows.append((name, *[values.get(column) or None for column in columns]))
    return rows


def names(text: str, delimiters: str = ",/") -> set[str]:
    return {part.strip(" ") for part in re.split(f"[{delimiters}]", text)} - {
        "",
        "Unknown",
    }


def build_director_graph(movies: Iterable) -> dict[str, Counter]:
    """Build an adjacency map of co-directors, weighted by the number of shared films."""
    graph = {}
    for film in movies:
        directors = names(film.directors)
        for director in directors:
            graph.setdefault(director, Counter())
        for src, dst in permutations(directors, 2):
            graph[src][dst] += 1
    return graph


def shortest_path_lengths(graph: Mapping[str, Counter], source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in graph[node].keys() - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def influence(graph: Mapping[str, Counter]) -> dict[str, float]:
    nodes = [node for node, neighbors in graph.items() if neighbors]
    weights = np.array([[graph[a][b] for b in nodes] for a in nodes], float)
    system = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15)), strict=True)
    )


def adjusted_scores(valid_films: Iterable) -> dict[str, float]:
    """Compute adjusted director scores by solving the ridge regression as one dense system."""
    feature_index = defaultdict(lambda: len(feature_index))
    observations, scores = [], []
    for film in valid_films:
        covariates = [("year", film.year), ("genre", *film.genres_array[:1])]
        for director in names(film.directors):
            effects = [("director", director), *covariates]
            observations.append([feature_index[effect] for effect in effects])
            scores.append(film.rating_score)
    design = np.zeros((len(scores), len(feature_index)))
    np.put_along_axis(design, np.array(observations), 1, axis=1)
    mean = np.mean(scores)
    system = design.T @ design + 5 * np.eye(len(feature_index))
    coefs = np.linalg.solve(system, design.T @ (scores - mean))
    return {
        key[1]: mean + coefs[i]
        for key, i in feature_index.items()
        if key[0] == "director"
    }


def tags(film) -> set:
    return {
        film.decade,
        *[("genre", genre) for genre in film.genres_array if genre != "Unknown"],
        *[("country", country) for country in names(film.countries, ",")],
        *[("director", director) for director in names(film.directors)],
    }


def jaccard_similarities(valid_films: list) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix of the films, with a zero diagonal."""
    tag_sets = [tags(film) for film in valid_films]
    all_tags = list(set().union(*tag_sets))
    multi_hot = np.array(
        [[tag in tag_set for tag in all_tags] for tag_set in tag_sets], float
    )
    intersections = multi_hot @ multi_hot.T
    sizes = multi_hot.sum(axis=1)
    similarity = intersections / (sizes[:, None] + sizes - intersections)
    np.fill_diagonal(similarity, 0)
    return similarity
