"""Registry of the predefined queries by name, used by the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from filmsieve.plans import (
    cleaning,
    countries,
    directors,
    features,
    genres,
    light,
    quality,
    ratings,
    tables,
    text,
)

_QUERY_MODULES = (
    cleaning,
    features,
    quality,
    ratings,
    light,
    genres,
    countries,
    directors,
    text,
    tables,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__
}
