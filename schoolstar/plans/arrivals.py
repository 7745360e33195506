"""How late attendance rows arrive, to size streaming state and append batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolstar.plans.clean import attendance_clean

BLOCK_ROWS = 100_000


def attendance_late_arrivals(arrival: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows dated earlier than a row that arrived before them, with how many days late they are.

    ``arrival`` holds raw attendance with ``arrival_file`` and ``arrival_row``.
    The latest date so far is carried from block to block in a table of one
    row per ``block_rows`` rows, and inside each block row by row, so no task
    orders more than that table or one block.
    """
    typed = attendance_clean(arrival, keep=("arrival_file", "arrival_row")).drop("grade")
    typed = typed.withColumn("block", F.floor(F.col("arrival_row") / block_rows))
    before = Window.orderBy("arrival_file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = typed.groupBy("arrival_file", "block").agg(
        F.count(F.lit(1)).alias("rows"), F.max("attendance_date").alias("latest"), F.min("arrival_row").alias("first_row")
    ).select(
        "arrival_file", "block", "first_row",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.max("latest").over(before).alias("latest_before"),
    )
    inside = Window.partitionBy("arrival_file", "block").orderBy("arrival_row").rowsBetween(Window.unboundedPreceding, -1)
    dated = typed.withColumn("latest_inside", F.max("attendance_date").over(inside)).join(blocks, ["arrival_file", "block"])
    dated = dated.withColumn("latest_date", F.greatest("latest_before", "latest_inside"))
    return dated.where(F.col("attendance_date") < F.col("latest_date")).select(
        (F.col("rows_before") + F.col("arrival_row") - F.col("first_row") + 1).alias("arrival_number"),
        "attendance_id", "student_id", "class_id", "attendance_date", "latest_date",
        F.datediff("latest_date", "attendance_date").alias("days_late"),
    )
