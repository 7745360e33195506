"""Dense surrogate keys 1..N in a total order.

The table is range-partitioned on the full sort order plus a per-row tag (so
even a key, or a group of identical rows, holding a third of all rows is
spread over many partitions) and sorted within partitions. Each row's key is
then the number of rows in earlier partitions plus its position in its own
partition. The number of partitions follows the size of the table: a table of
one partition needs no earlier counts, a larger one is checkpointed first,
which fixes where its rows lie.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstar.session import checkpoint_root

# Rows that a task sorts and numbers.
ROWS_PER_PARTITION = 4_000_000


@dataclass(frozen=True)
class Keyed:
    """A table with a dense key column, and its row count."""

    df: DataFrame
    rows: int


def _order(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def with_dense_key(
    df: DataFrame,
    key: str,
    order_by: list[str],
    rows: int | None = None,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> Keyed:
    """Prepend ``key`` (INT, 1..N, no gaps) in ascending ``order_by`` order,
    NULLs first. Rows equal in every ``order_by`` column get consecutive keys
    in an unspecified order.

    ``rows`` is the table's row count when the caller knows a bound for it;
    otherwise it is counted.
    """
    n = df.count() if rows is None else rows
    parts = max(1, math.ceil(n / rows_per_partition))
    tag = "__row_tag"
    order = _order(order_by) + [F.col(tag).asc()]
    laid_out = df.withColumn(tag, F.monotonically_increasing_id()).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    earlier = [0]
    if parts > 1:
        checkpoint_root(df.sparkSession)
        laid_out = laid_out.checkpoint(eager=True)
        # Rows per partition: at most one small row per partition reaches the driver.
        counts = dict(laid_out.groupBy(F.spark_partition_id().alias("p")).count().collect())
        earlier = [0, *accumulate(counts.get(p, 0) for p in range(laid_out.rdd.getNumPartitions()))]
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    numbered = F.get(F.lit(earlier).cast("array<long>"), part) + position + 1
    return Keyed(laid_out.select(numbered.cast("int").alias(key), *df.columns), n)


def count_rows(*frames: DataFrame) -> list[int]:
    """Row counts of several tables in one Spark job (one small row per table reaches the driver)."""
    tagged = None
    for i, df in enumerate(frames):
        part = df.select(F.lit(i).alias("__table"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = dict(tagged.groupBy("__table").count().collect())
    return [counts.get(i, 0) for i in range(len(frames))]
