"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_narrow_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A small drop stored as one Parquet row group is read by a single task,
    which then does all the typing work alone. Only in that case the rows are
    redistributed over the default parallelism; a large input already has
    more partitions than cores and is left as it is, so this never adds a
    shuffle at scale.

    Rows are hashed on their position in the scan: unique per row, so even
    a value or a group of identical rows holding a third of the input is
    spread evenly, and deterministic, so a retried task sends every row to
    the same place (round-robin needs a sort for that).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, F.monotonically_increasing_id())
    return df
