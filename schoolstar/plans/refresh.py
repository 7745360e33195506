"""Load a warehouse again and again without filling its storage.

A loader replaces all tables together and afterwards deletes the loads it has
replaced, once nobody reads them. It only ever deletes what it wrote itself:
loads of other processes stay and are listed by ``replaced_runs``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from schoolstar.plans import warehouse as W
from schoolstar.plans.star import Star
from schoolstar.sources.folders import create_file, exists, names_in, remove_own
from schoolstar.sources.raw import RawSources

READERS = "readers"


def _manifest(warehouse: str, run: str) -> str:
    return f"{warehouse.rstrip('/')}/{W.RUNS}/{run}"


@contextmanager
def reading(spark: SparkSession, warehouse: str) -> Iterator[Star]:
    """The star of the newest load, whose files no loader deletes before the end of the ``with`` block."""
    while True:
        run = W.current_run(spark, warehouse)
        mark = f"{warehouse.rstrip('/')}/{READERS}/{run}/{uuid.uuid4().hex}"
        create_file(spark, mark)
        try:
            # A loader withdraws the manifest before it looks for readers.
            if exists(spark, _manifest(warehouse, run)):
                yield W.read_star(spark, warehouse, run)
                return
        finally:
            remove_own(spark, mark)


def replaced_runs(spark: SparkSession, warehouse: str) -> list[str]:
    """Complete loads that a newer one has replaced and whose files are still there."""
    current = W.current_run(spark, warehouse)
    return [run for run in names_in(spark, f"{warehouse.rstrip('/')}/{W.RUNS}") if run < current]


class WarehouseLoader:
    """Loads one warehouse and frees the storage of its own replaced loads.

    ``keep_seconds`` is how long a replaced load stays at least: a query over a
    published view, which doesn't announce itself, must end within that time.
    """

    def __init__(self, spark: SparkSession, warehouse: str, keep_seconds: float = 3600):
        self.spark, self.warehouse, self.keep_seconds = spark, warehouse.rstrip("/"), keep_seconds
        self.loads: list[str] = []
        self.replaced: dict[str, float] = {}

    def load(self, raw: RawSources) -> DataFrame:
        """Replace all tables by those of ``raw``; returns rows written per table. A load that fails leaves nothing behind."""
        run = W.new_run(self.spark, self.warehouse)
        try:
            written = W.warehouse_rebuild(self.spark, raw, self.warehouse, run)
        except BaseException:
            self._remove(run[1])
            raise
        for earlier in self.loads:
            self.replaced.setdefault(earlier, time.monotonic())
        self.loads.append(run[1])
        self.free_replaced()
        return written

    def free_replaced(self) -> list[str]:
        """Delete own loads that were replaced long enough ago and have no reader; returns their names."""
        freed = []
        for run, since in list(self.replaced.items()):
            if time.monotonic() - since < self.keep_seconds:
                continue
            if exists(self.spark, _manifest(self.warehouse, run)):
                remove_own(self.spark, _manifest(self.warehouse, run))
            if not names_in(self.spark, f"{self.warehouse}/{READERS}/{run}"):
                self._remove(run)
                del self.replaced[run]
                self.loads.remove(run)
                freed.append(run)
        return freed

    def _remove(self, run: str) -> None:
        for table in W.WAREHOUSE_TABLES:
            remove_own(self.spark, W.table_folder(self.warehouse, run, table))
        remove_own(self.spark, _manifest(self.warehouse, run))
