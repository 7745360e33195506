"""Attendance rates from roll calls, which the grade fact cannot express.

A roll call has one row per mark; a later row for the same student, class and
date corrects an earlier one. The current marks are stored once and every
report reads them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstar.functions.readings import as_key_text, read_date, read_int, trimmed
from schoolstar.operators.aggregates import mean_of
from schoolstar.operators.lookups import period_calendar
from schoolstar.plans.star import Star
from schoolstar.plans.views import attribute_measures

# When two marks were entered at the same time, the later one in this list holds.
STATUSES = ["present", "excused", "absent"]
CHRONIC_ABSENCE = 0.1


def readable_marks(roll_call: DataFrame) -> DataFrame:
    """Marks whose ids, date and status can be read; ``rank`` is the status's place in ``STATUSES``, from 1."""
    return roll_call.select(
        read_int("student_id").alias("student_id"),
        read_int("class_id").alias("class_id"),
        read_date("school_date").alias("school_date"),
        F.array_position(F.lit(STATUSES), F.lower(trimmed("status"))).cast("int").alias("rank"),
        "recorded_at",
    ).where("student_id IS NOT NULL AND class_id IS NOT NULL AND school_date IS NOT NULL AND rank > 0")


def current_marks(roll_call: DataFrame) -> DataFrame:
    """(student_id, class_id, school_date, status): the latest readable mark of each lesson and student."""
    latest = readable_marks(roll_call).groupBy("student_id", "class_id", "school_date").agg(F.max(F.struct("recorded_at", "rank")).alias("last"))
    return latest.select(
        "student_id", "class_id", "school_date", F.element_at(F.lit(STATUSES), F.col("last.rank")).alias("status")
    )


def marks_by_term(marks: DataFrame, semesters: DataFrame) -> DataFrame:
    """Marks counted per student, class and each (semester_name, year) that holds their date."""
    periods = semesters.select("start_date", "end_date", F.struct("semester_name", "year").alias("term"))
    dates = marks.select("school_date").distinct()
    terms = period_calendar(dates, "school_date", periods, "start_date", "end_date", "term")
    terms = terms.where(F.col("term").isNotNull()).distinct()
    return marks.join(terms, "school_date").groupBy("student_id", "class_id", "term.semester_name", "term.year").agg(
        F.count(F.lit(1)).alias("num_marks"),
        F.count_if(F.col("status") == "absent").alias("num_absent"),
        F.count_if(F.col("status") == "excused").alias("num_excused"),
    )


def summed() -> list[F.Column]:
    return [F.sum(c).alias(c) for c in ("num_marks", "num_absent", "num_excused")]


def class_attendance_rates(marks: DataFrame, classes: DataFrame, semesters: DataFrame) -> DataFrame:
    """Students, marks and the share of present marks per class and semester."""
    per_class = marks_by_term(marks, semesters).groupBy("class_id", "semester_name", "year").agg(
        F.count(F.lit(1)).alias("num_students"), *summed()
    )
    named = classes.select("class_id", "class_name").distinct()
    present = F.col("num_marks") - F.col("num_absent") - F.col("num_excused")
    return per_class.withColumn("class_id", as_key_text("class_id")).join(named, "class_id").select(
        "class_id", "class_name", "semester_name", "year", "num_students", "num_marks", "num_absent", "num_excused",
        (present / F.col("num_marks")).alias("attendance_rate"),
    )


def chronic_absence_students(marks: DataFrame, star: Star, threshold: float = CHRONIC_ABSENCE) -> DataFrame:
    """Students who missed at least ``threshold`` of their lessons in a semester, with their mean grade there."""
    per_student = marks_by_term(marks, star.semesters.df).groupBy("student_id", "semester_name", "year").agg(*summed())
    per_student = per_student.withColumn("student_id", as_key_text("student_id"))
    missed = (F.col("num_absent") + F.col("num_excused")) / F.col("num_marks")
    known = per_student.withColumn("absence_rate", missed).where(F.col("absence_rate") >= threshold).join(
        star.students.df.select("student_id"), "student_id", "left_semi"
    )
    grades = attribute_measures(star, ["student_key", "semester_key"], [
        (star.students, "student_key", ["student_id"]), (star.semesters, "semester_key", ["semester_name", "year"]),
    ]).select(
        F.col("student_id").alias("graded_id"), F.col("semester_name").alias("graded_name"),
        F.col("year").alias("graded_year"), mean_of().alias("avg_grade"),
    )
    same_term = F.col("semester_name").eqNullSafe(F.col("graded_name")) & F.col("year").eqNullSafe(F.col("graded_year"))
    return known.join(grades, (F.col("student_id") == F.col("graded_id")) & same_term, "left").drop(
        "graded_id", "graded_name", "graded_year"
    )
