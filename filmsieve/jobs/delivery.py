"""Publish reports so that each can be read back in full and in its original row order."""

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmsieve.sources.stored import VersionedTableStore

logger = logging.getLogger(__name__)

ROW_ORDER = "row_order"

# A report's final stages have only one or two tasks, so run several to keep the cluster busy.
_MAX_CONCURRENT_REPORTS = 10


class ReportPublisher(AbstractContextManager):
    """Context manager that builds and publishes reports in background threads."""

    def __init__(self, store: VersionedTableStore) -> None:
        self._shelf = store
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_REPORTS)
        self._pending: dict[str, Future] = {}

    def __exit__(self, *_: object) -> None:
        self._pool.shutdown(cancel_futures=True)

    def start(
        self, name: str, build: Callable[..., DataFrame], *inputs: object
    ) -> None:
        """Queue ``build(*inputs)`` to be published under ``name``."""
        # Wrap once per report so that each thread has its own copy of Spark's local properties.
        target = inheritable_thread_target(self._shelf.spark)(self._deliver)
        self._pending[name] = self._pool.submit(target, name, partial(build, *inputs))

    def finish(self) -> dict[str, DataFrame]:
        """Wait for all reports and return the stored tables, including the ``ROW_ORDER`` column."""
        return {name: future.result() for name, future in self._pending.items()}

    def _deliver(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        numbered = build().withColumn(ROW_ORDER, F.monotonically_increasing_id())
        stored = self._shelf.publish(name, numbered)
        logger.info("delivered %s to %s", name, self._shelf.root)
        return stored


def read_report(store: VersionedTableStore, name: str) -> DataFrame:
    """Read a published report in its original row order."""
    return restore_row_order(store.read(name))


def restore_row_order(report: DataFrame) -> DataFrame:
    """Sort a stored report by ``ROW_ORDER`` and drop that column."""
    return report.orderBy(ROW_ORDER).drop(ROW_ORDER)
