"""Bounded-memory summaries: frequent items by Misra-Gries.

Each partition keeps at most ``k`` counters while it streams its Arrow
batches (a counter table that outgrows ``k`` is cut back by subtracting its
(k+1)-th largest count from all counters). A summary never over-counts and
under-counts any item by at most n_p / (k + 1) for a partition of n_p rows;
adding the partition summaries therefore under-counts by at most
N / (k + 1) overall (mergeable summaries, Agarwal et al., PODS 2012). The
merge is an ordinary aggregation over at most ``partitions * k`` rows, so no
task ever holds more than one partition's counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "item string, item_is_null boolean, counter long, partition_rows long"


def _partition_summary(k: int):
    """The per-partition summariser; self-contained, so it ships to Python workers by value."""

    def summarise(batches):
        import pandas as pd

        def cut_back(counts):
            # Keep at most k counters: subtract the (k+1)-th largest count from all.
            if len(counts) <= k:
                return counts
            cut = counts.nlargest(k + 1).iloc[-1]
            reduced = counts - cut
            return reduced[reduced > 0]

        counters = pd.Series(dtype="int64")
        null_count = 0
        rows = 0
        for batch in batches:
            rows += len(batch)
            items = batch["item"]
            null_count += int(items.isna().sum())
            batch_counts = items.dropna().value_counts()
            counters = cut_back(counters.add(batch_counts, fill_value=0).astype("int64"))
        out = pd.DataFrame({
            "item": counters.index.astype(str),
            "item_is_null": False,
            "counter": counters.values.astype("int64"),
            "partition_rows": 0,
        })
        extra = pd.DataFrame({
            "item": [None], "item_is_null": [True], "counter": [null_count], "partition_rows": [rows],
        })
        yield pd.concat([out, extra], ignore_index=True)

    return summarise


def frequent_items(df: DataFrame, item: str, k: int = 2000) -> DataFrame:
    """Misra-Gries estimates of ``item`` frequencies with at most ``k`` counters per partition.

    Returns (item, approx_count, total_rows): every item with an estimate
    above zero, NULL counted exactly as its own item, and the exact number of
    input rows. Estimates are at most N/(k+1) below the true count.
    """
    summaries = df.select(F.col(item).cast("string").alias("item")).mapInPandas(
        _partition_summary(k), _SUMMARY_SCHEMA
    )
    merged = summaries.groupBy("item", "item_is_null").agg(
        F.sum("counter").alias("approx_count"), F.sum("partition_rows").alias("rows")
    )
    # The merged summary holds at most partitions * k rows: a bounded window.
    total = F.sum("rows").over(Window.partitionBy())
    return merged.select(
        F.when(~F.col("item_is_null"), F.col("item")).alias("item"),
        "approx_count",
        total.alias("total_rows"),
    ).where(F.col("approx_count") > 0)
