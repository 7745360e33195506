"""Helpers the training-data operators share: stored steps, skew-proof
lookups and block-wise comparison of the rows that share a key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstar.operators.components import connected_components
from schoolstar.session import scratch_folder

# A key with more than one in HOT_SHARE of all rows is hot, so fewer than
# HOT_SHARE keys can be: their lookup rows always fit a broadcast.
HOT_SHARE = 1000


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back, so that later
    steps neither repeat its work nor depend on the executor that did it."""
    path = scratch_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def lookup(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, one row per non-NULL ``key``.

    ``table[count]`` says how many rows carry the key. Hot keys are broadcast
    and never shuffled; the others meet in an ordinary join.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    hot = table.where(F.col(count) * HOT_SHARE > total)
    cold = table.where(F.col(count) * HOT_SHARE <= total)
    few = F.broadcast(hot.drop(count))
    return rows.join(few, key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold.drop(count), key)
    )


def slices(batch: pa.RecordBatch, chars: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose texts hold ``chars`` bytes at most, or one text."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
    start, size = 0, 0
    for row, own in enumerate(sizes):
        if size and size + own > chars:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += own
    if start < batch.num_rows:
        yield batch.slice(start)


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut sorted batches so that no group of equal ``keys`` is split."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = (batch[keys] != batch[keys].iloc[-1]).any(axis=1).to_numpy().nonzero()[0]
        cut = int(last[-1]) + 1 if len(last) else 0
        if waiting and (cut or (waiting[-1][keys].iloc[-1] != batch[keys].iloc[-1]).any()):
            yield pd.concat([*waiting, batch.iloc[:cut]], ignore_index=True)
            waiting = []
        elif cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        waiting.append(batch.iloc[cut:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def compare_blocks(
    rows: DataFrame,
    keys: list[str],
    spread: str,
    compare: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    block_rows: int = 1024,
) -> DataFrame:
    """Hand all rows that share ``keys`` to ``compare``, at most about two blocks at a time.

    A key with many rows is cut into blocks by the hash of column ``spread``,
    and every pair of blocks becomes a tile of its own, so no task holds a
    whole hot key. ``compare`` gets one tile with columns ``block_a``,
    ``block_b`` and ``block`` (that of the row): rows of equal blocks need a
    comparison only in the tile where ``block_a = block_b``.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(f"n > {block_rows}")
    sizes = sizes.select(*keys, F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))
    dealt = rows.join(sizes, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(spread, F.lit(7)), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"block_a": F.least("block", "other"), "block_b": F.greatest("block", "other")})
    tile = [*keys, "block_a", "block_b"]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in whole_groups(batches, tile):
            new = (groups[tile] != groups[tile].shift()).any(axis=1).to_numpy()
            starts = np.append(np.flatnonzero(new), len(groups))
            found = [
                compare(groups.iloc[a:b])
                for a, b in zip(starts[:-1], starts[1:], strict=True)
                if b - a > 1
            ]
            if found:
                yield pd.concat(found, ignore_index=True)

    return (
        dealt.drop("blocks", "other").repartition(*tile).sortWithinPartitions(*tile).mapInPandas(run, schema)
    )


def smallest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id it reaches."""
    label = ids.copy()
    highest = np.iinfo(ids.dtype).max
    linked = linked | np.eye(len(ids), dtype=bool)
    while True:
        lower = np.where(linked, label[None, :], highest).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def linked_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id of ``links`` (id, root), where each id is
    linked with its root; component_id is the smallest id that links reach."""
    return connected_components(links, "id", "root").select("id", "component_id")
