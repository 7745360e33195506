"""Grade measures that can be pre-aggregated below joins.

A mean is carried as (sum, graded count, row count), so facts can first be
reduced per surrogate key (a map-side combined aggregation over the large
fact) and only the small partial result is joined to dimensions and
re-aggregated by attribute. The mean is ``sum / graded``: the same double
Spark's ``avg`` gives, because integer sums stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTIAL_COLUMNS = ["n_rows", "n_graded", "sum_grade"]


def partial_measures(grade: str = "grade") -> list[Column]:
    """Per-group row count, non-NULL grade count and grade sum."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(grade).alias("n_graded"),
        F.sum(grade).alias("sum_grade"),
    ]


def merged_measures() -> list[Column]:
    """Re-aggregate partial measures."""
    return [F.sum(c).alias(c) for c in PARTIAL_COLUMNS]


def mean_of(sum_col: str = "sum_grade", count_col: str = "n_graded") -> Column:
    """Unrounded mean, NULL when nothing was graded."""
    return F.try_divide(F.col(sum_col).cast("double"), F.col(count_col).cast("double"))


def reduce_fact(fact: DataFrame, keys: list[str], non_null: list[str] | None = None) -> DataFrame:
    """Facts with every key in ``non_null`` present, reduced to partial measures per ``keys``."""
    f = fact
    for k in non_null if non_null is not None else keys:
        f = f.where(F.col(k).isNotNull())
    return f.groupBy(*keys).agg(*partial_measures())
