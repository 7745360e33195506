"""Alerts about students absent on several school days in a row, while roll calls arrive.

The state of the stream holds each student's current marks, so a mark that
arrives late or is changed extends, splits, joins or withdraws alerts. A
micro-batch appends the alerts of every student for whom they changed, with
its epoch; the current alerts are those of each student's latest epoch, and
can be read at any time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schoolstar.plans.roll_call import STATUSES, readable_marks
from schoolstar.streaming.attendance import latest_per_key, read_attendance_stream, start_changelog

ABSENT = STATUSES.index("absent") + 1
# Days are counted from 1970-01-01; the arrays of a row belong together.
MARKS_SCHEMA = "days array<int>, classes array<int>, recorded array<string>, ranks array<int>"
ALERTS_SCHEMA = "student_id int, first_days array<int>, last_days array<int>, lengths array<int>"


def absent_runs(marks: dict[tuple[int, int], tuple[str, int]], min_days: int) -> list[tuple[int, int, int]]:
    """(first day, last day, days) of each run of absent days; ``marks`` maps (day, class) to (recorded, rank)."""
    absent: dict[int, bool] = {}
    for (day, _), (_, rank) in marks.items():
        absent[day] = absent.get(day, True) and rank == ABSENT
    runs, run = [], []
    for day in [*sorted(absent), None]:
        if day is not None and absent[day]:
            run.append(day)
            continue
        if len(run) >= min_days:
            runs.append((run[0], run[-1], len(run)))
        run = []
    return runs


def start_absence_alerts(
    spark: SparkSession,
    landing: str,
    changelog_folder: str,
    checkpoint: str,
    min_days: int = 3,
    source_format: str = "parquet",
    files_per_batch: int = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the alerts of all students up to date with the roll calls arriving in ``landing``."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        marks = {}
        if state.exists:
            days, classes, recorded, ranks = state.get
            marks = dict(zip(zip(days, classes), zip(recorded, ranks)))
        before = absent_runs(marks, min_days)
        for batch in batches:
            columns = [batch[c].tolist() for c in ("day", "class_id", "recorded", "rank")]
            for day, class_id, recorded_at, rank in zip(*columns):
                mark = (recorded_at, rank)
                marks[day, class_id] = max(marks.get((day, class_id), mark), mark)
        state.update((
            [day for day, _ in marks], [class_id for _, class_id in marks],
            [recorded_at for recorded_at, _ in marks.values()], [rank for _, rank in marks.values()],
        ))
        runs = absent_runs(marks, min_days)
        if runs != before:
            first, last, lengths = ([run[i] for run in runs] for i in range(3))
            yield pd.DataFrame({"student_id": [key[0]], "first_days": [first], "last_days": [last], "lengths": [lengths]})

    marks = readable_marks(read_attendance_stream(spark, landing, source_format, files_per_batch, "raw_roll_call")).select(
        "student_id", "class_id", F.unix_date("school_date").alias("day"), "rank",
        # A mark without a time comes before all others.
        F.coalesce(F.concat(F.lit("@"), "recorded_at"), F.lit("")).alias("recorded"),
    )
    alerts = marks.groupBy("student_id").applyInPandasWithState(update, ALERTS_SCHEMA, MARKS_SCHEMA, "update", "NoTimeout")
    # There is one state per student, so it is spread like any large shuffle.
    partitions = state_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return start_changelog(alerts, changelog_folder, checkpoint, available_now, partitions)


def current_alerts(changelog: DataFrame) -> DataFrame:
    """(student_id, first_date, last_date, num_days) of every run of absences as of the last micro-batch."""
    latest = latest_per_key(changelog, ["student_id"])
    runs = latest.select("student_id", F.inline(F.arrays_zip("first_days", "last_days", "lengths")))
    return runs.select(
        "student_id", F.date_from_unix_date("first_days").alias("first_date"),
        F.date_from_unix_date("last_days").alias("last_date"), F.col("lengths").cast("long").alias("num_days"),
    )
