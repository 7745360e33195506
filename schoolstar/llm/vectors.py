"""Near-duplicate vectors within a label, by int8 products with exact error bounds.

Vectors are compared tile by tile. A tile first multiplies vectors rounded to
8 bits; how far rounding can move each product is known exactly, so only
pairs that may reach the threshold are computed again in double precision.
Tiles report link counts and who belongs together, never pairs. Equal vectors
are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstar.llm.tables import compare_blocks, linked_components, smallest_linked


def close_pairs(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Symmetric matrix of which rows have a cosine of ``threshold`` or more; the diagonal is unset."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    rounded = np.rint(unit / scale).astype(np.int8)
    error = np.linalg.norm(unit - rounded * scale, axis=1)
    # Sums of products of 8-bit numbers are exact in single precision up to 1,040 dimensions at a time.
    product = np.zeros((len(unit), len(unit)))
    for start in range(0, unit.shape[1], 1024):
        part = rounded[:, start : start + 1024].astype(np.float32)
        product += part @ part.T
    # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'|, and |u'| <= 1 + |u - u'|.
    slack = error[:, None] + (1 + error[:, None]) * error[None, :] + 1e-9
    maybe = np.triu(product * scale * scale.T >= threshold - slack, 1)
    a, b = np.nonzero(maybe)
    close = np.zeros_like(maybe)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for start in range(0, len(a), 100_000):
        i, j = a[start : start + 100_000], b[start : start + 100_000]
        exact = np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j])
        close[i, j] = exact >= threshold
    return close | close.T


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    Links join vectors of one label whose cosine is ``threshold`` or more.
    Rows with a NULL label, and vectors that are NULL, empty, zero or hold a
    NULL or non-finite number, link with nothing. Vectors of different length
    don't link. component_id is the smallest vec_id that links reach.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", numbers.alias("vector"), F.coalesce(sound & F.col("label").isNotNull(), F.lit(False)).alias("sound"))
    usable = rows.where("sound AND vec_id IS NOT NULL").withColumn("print", F.xxhash64("vector"))
    distinct = usable.groupBy("label", "print", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = distinct.withColumn("width", F.size("vector"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        close = close_pairs(np.stack(tile["vector"].to_numpy()).astype(float), threshold)
        ids, blocks = tile["id"].to_numpy("int64"), tile["block"].to_numpy()
        # Pairs within one block are counted in that block's own tile.
        if tile["block_a"].iloc[0] != tile["block_b"].iloc[0]:
            close &= blocks[:, None] != blocks[None, :]
        linked = close.any(axis=1)
        return pd.DataFrame({"id": ids, "links": close @ tile["copies"].to_numpy("int64"), "root": smallest_linked(close, ids)})[linked]

    found = compare_blocks(distinct, ["label", "width"], "print", compare, "id long, links long, root long", 2048).checkpoint()
    components = linked_components(found.select("id", "root"))
    others = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.select("id", "label", "print", "vector", "copies").join(others, "id", "left").join(components, "id", "left")
    known = known.select(
        "label", "print", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    linked = usable.join(known, ["label", "print", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT sound OR vec_id IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
