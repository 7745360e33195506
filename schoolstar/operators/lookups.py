"""Joins that resolve natural values to surrogate keys.

* :func:`key_lookup` is a left equi-join: a miss gives a NULL key and a
  natural id held by several dimension rows repeats the fact once per row.
  The dimension is broadcast only when its counted rows, at the width of
  their columns, are below a bound in bytes; otherwise Spark shuffles both sides and adaptive execution splits
  skewed keys.
* :func:`period_calendar` resolves dates into closed periods. Instead of a
  range join of every fact against every period (a nested loop), the
  distinct dates (a table bounded by the calendar) are range-joined to the
  periods once; facts then take their periods through one equi-join on the
  date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this size are broadcast to every task.
BROADCAST_BYTES = 128 * 1024 * 1024
# Assumed size of a value, by type: text counts several times what names and ids take.
VALUE_BYTES = {"int": 8, "bigint": 8, "smallint": 8, "double": 8, "date": 8, "timestamp": 8, "boolean": 8}
TEXT_BYTES = 64


def row_bytes(df: DataFrame) -> int:
    """The assumed size of a row in memory."""
    return 16 + sum(VALUE_BYTES.get(kind, TEXT_BYTES) for _, kind in df.dtypes)


def maybe_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its ``rows``, at their assumed size, take at most ``limit`` bytes."""
    return F.broadcast(df) if rows * row_bytes(df) <= limit else df


def key_lookup(
    fact: DataFrame,
    fact_value: F.Column,
    dim: DataFrame,
    dim_value: str,
    key: str,
    dim_rows: int,
    limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``fact`` to ``dim`` on ``fact_value == dim[dim_value]``, adding ``key``."""
    lookup = dim.select(F.col(dim_value).alias("__lookup_value"), F.col(key))
    lookup = lookup.where(F.col("__lookup_value").isNotNull())
    joined = fact.join(
        maybe_broadcast(lookup, dim_rows, limit), fact_value == F.col("__lookup_value"), "left"
    )
    return joined.drop("__lookup_value")


def period_calendar(
    dates: DataFrame,
    date_col: str,
    periods: DataFrame,
    start_col: str,
    end_col: str,
    period_key: str,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Each date with the key of every period ``[start, end]`` holding it.

    A date in no period gets one row with a NULL key; a date in several gets
    one row per period. NULL dates, NULL bounds and reversed periods match
    nothing. ``dates`` is a table of distinct dates (bounded by the
    calendar), whose ``carry`` columns are kept. Each period is
    cut to the observed date range and split into calendar months; dates meet
    them through an equi-join on the month followed by the range test.
    """
    p = periods.select(
        F.col(period_key).alias("__period_key"),
        F.col(start_col).alias("__start"),
        F.col(end_col).alias("__end"),
    ).where(F.col("__start").isNotNull() & F.col("__end").isNotNull() & (F.col("__start") <= F.col("__end")))
    d = dates.select(F.col(date_col).alias("__date"), *carry)
    inside = (F.col("__date") >= F.col("__start")) & (F.col("__date") <= F.col("__end"))
    joined = _month_bucket_join(d, p, inside)
    return joined.select(F.col("__date").alias(date_col), *carry, F.col("__period_key").alias(period_key))


def _month_bucket_join(d: DataFrame, p: DataFrame, inside: F.Column) -> DataFrame:
    """Left range join of dates into many periods without a nested loop."""
    bounds = d.agg(F.min("__date").alias("lo"), F.max("__date").alias("hi")).first()
    if bounds.lo is None:
        return d.join(p.limit(0), inside, "left")
    clamped = p.select(
        "__period_key", "__start", "__end",
        F.greatest(F.col("__start"), F.lit(bounds.lo)).alias("__from"),
        F.least(F.col("__end"), F.lit(bounds.hi)).alias("__to"),
    ).where(F.col("__from") <= F.col("__to"))
    # A period spans at most the months of the observed dates.
    months = clamped.select(
        "__period_key", "__start", "__end",
        F.explode(F.sequence(
            F.trunc("__from", "month"), F.trunc("__to", "month"), F.expr("INTERVAL 1 MONTH")
        )).alias("__month"),
    )
    keyed = d.withColumn("__date_month", F.trunc("__date", "month"))
    return keyed.join(months, (F.col("__date_month") == F.col("__month")) & inside, "left").drop(
        "__date_month", "__month", "__start", "__end"
    ).select(*d.columns, "__period_key")
