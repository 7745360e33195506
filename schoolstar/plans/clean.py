"""The clean layer: each raw table typed row for row.

Cleaning keeps every row (repeats and header lines included) and every
text column exactly as written; only the declared typed columns are read
with the integer, date and datetime readings. Each table is one narrow
projection, so Spark runs it inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstar.functions.readings import read_date, read_datetime_date, read_int

# Columns of the clean tables, in order.
CLEAN_COLUMNS: dict[str, list[str]] = {
    "teachers_clean": ["teacher_id", "first_name", "last_name", "gender", "nationality", "hire_date", "subject"],
    "semesters_clean": ["semester_id", "semester_name", "start_date", "end_date", "year"],
    "attendance_clean": ["attendance_id", "student_id", "class_id", "attendance_date", "grade"],
    "students_clean": [
        "student_id", "first_name", "last_name", "gender", "nationality", "birthdate", "grade_level", "class_name",
    ],
    "classes_clean": ["class_id", "class_name", "grade_level", "teacher_id"],
}


def teachers_clean(raw: DataFrame) -> DataFrame:
    """Teachers with ``hire_date`` as a DATE."""
    return raw.select(
        "teacher_id", "first_name", "last_name", "gender", "nationality",
        read_date("hire_date").alias("hire_date"),
        "subject",
    )


def semesters_clean(raw: DataFrame) -> DataFrame:
    """Semesters with both period bounds as DATEs and ``year`` as INT."""
    return raw.select(
        "semester_id", "semester_name",
        read_datetime_date("start_datetime").alias("start_date"),
        read_datetime_date("end_datetime").alias("end_date"),
        read_int("year").alias("year"),
    )


def attendance_clean(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Attendance with ids and grade as INT and the date as DATE.

    ``keep`` names extra columns (such as an arrival tag) passed through.
    """
    return raw.select(
        read_int("attendance_id").alias("attendance_id"),
        read_int("student_id").alias("student_id"),
        read_int("class_id").alias("class_id"),
        read_date("attendance_date").alias("attendance_date"),
        read_int("grade").alias("grade"),
        *keep,
    )


def students_clean(raw: DataFrame) -> DataFrame:
    """Students with ``birthdate`` as DATE and ``grade_level`` as INT; the id stays text."""
    return raw.select(
        "student_id", "first_name", "last_name", "gender", "nationality",
        read_date("birthdate").alias("birthdate"),
        read_int("grade_level").alias("grade_level"),
        "class_name",
    )


def classes_clean(raw: DataFrame) -> DataFrame:
    """Classes with ``grade_level`` as INT; both ids stay text."""
    return raw.select(
        "class_id", "class_name",
        read_int("grade_level").alias("grade_level"),
        "teacher_id",
    )


def typed_failures(raw: DataFrame) -> F.Column:
    """Names of the attendance columns whose typed value is NULL, in table order."""
    checks = [
        ("attendance_id", read_int("attendance_id")),
        ("student_id", read_int("student_id")),
        ("class_id", read_int("class_id")),
        ("attendance_date", read_date("attendance_date")),
        ("grade", read_int("grade")),
    ]
    return F.filter(
        F.array(*[F.when(value.isNull(), F.lit(name)) for name, value in checks]),
        lambda x: x.isNotNull(),
    )
