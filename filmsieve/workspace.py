"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from filmsieve.filesystem import resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new, uniquely named folder under ``spark.checkpoint.dir`` and return its URI.

    That folder, and nothing else, is removed when the application or a ``scratch_scope`` ends.
    """
    name = f"filmsieve-{label}-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, f"{_shared_root(spark)}/{name}")
    file_system.mkdirs(path)
    qualified_path = file_system.makeQualified(path)
    file_system.deleteOnExit(qualified_path)
    folder = qualified_path.toString()
    if scope := _scope.get():
        scope.callback(_remove_scratch, spark, folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def _store(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a scratch Parquet table and return a scan of that table.

    This truncates the lineage, freezes non-deterministic results, and gives downstream steps column
    pruning and accurate size statistics for join planning.
    """
    return _store(df, create_scratch_folder(df.sparkSession, label))


class IterationCheckpoint:
    """Materializes the state of an iterative algorithm, keeping only the latest checkpoint."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._folder: str | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint ``state`` and return a scan of it. Earlier scans can no longer be read."""
        return self.advance_by(state.sparkSession, lambda: state)

    def advance_by(
        self, spark: SparkSession, step: Callable[[], DataFrame]
    ) -> DataFrame:
        """``advance`` to the result of ``step``, and delete the scratch tables that it created."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            spark, self._label
        )
        with scratch_scope():
            checkpoint_df = _store(step(), self._folder)
        if previous_folder:
            _remove_scratch(spark, previous_folder)
        return checkpoint_df


class AppendOnlyScratchTable:
    """A scratch table that accumulates rows from any number of iterations, read as one scan."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = create_scratch_folder(spark, label)

    def add(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return a scan of all rows written so far."""
        return _store(df, self._folder)
