"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from contextlib import ExitStack

import pytest

from filmsieve.plans.inputs import films
from filmsieve.session import build_session
from filmsieve.workspace import materialize
from tests.awkward import write_tables
from tests.sessions import changed_settings, large_scale_plans


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Generated classes are too short-lived in tests to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("filmsieve-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the folder of the sf0.01 sample tables (a few thousand films)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables of mostly nulls, malformed values, ties and duplicates."""
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample_movies(spark, sample_dir):
    return materialize(films(spark, sample_dir), "sample")


@pytest.fixture(scope="session")
def awkward_movies(spark, awkward_dir):
    return materialize(films(spark, awkward_dir), "awkward")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def as_if_large(spark):
    with large_scale_plans(spark):
        yield
