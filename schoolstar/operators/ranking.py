"""Competition rank within groups without a window over whole groups.

``rank = 1 + (rows of the same group with a strictly higher value)``; equal
values share a rank and the next rank skips; NULL values rank after all
others. A window partitioned by the group would put a whole group (every
student of a semester) into one task. Instead the rows are first reduced to
the distinct (group, value) pairs with their counts (map-side combined), the
running count is taken over those pairs, and the rank is joined back on
(group, value). The distinct values of a group are far fewer than its rows,
and a hot value is one join key that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def competition_rank(
    df: DataFrame, groups: list[str], value: str, rank: str, descending: bool = True, top: int | None = None
) -> DataFrame:
    """``df`` with an INT ``rank`` column: 1 + rows of its group ranked strictly before it.

    With ``top``, only rows ranked ``top`` or better are returned. Each task
    then drops the rows that its own rows already outrank before any row moves,
    so a group that meets in one task is small and ``df`` is computed once.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    if top is not None:
        ranked = df.withColumn(rank, F.rank().over(Window.partitionBy(*groups).orderBy(order)))
        return ranked.where(F.col(rank) <= F.lit(top))
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        *[F.col(g).alias(f"__group{i}") for i, g in enumerate(groups)],
        F.col(value).alias("__value"),
        (F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1).cast("int").alias(rank),
    )
    cond = [F.col(g).eqNullSafe(F.col(f"__group{i}")) for i, g in enumerate(groups)]
    cond.append(F.col(value).eqNullSafe(F.col("__value")))
    return df.join(ranks, cond, "inner").select(*df.columns, rank)
