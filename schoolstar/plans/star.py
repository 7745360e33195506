"""The star schema: five dimensions and the attendance fact.

Every dimension keeps one row per clean row (a repeated natural id gets one
row and one key per copy) and prepends a dense INT surrogate key assigned in
binary-text order of the natural id, NULL first, with the remaining columns
as tie-breakers. The date dimension holds the observed attendance dates
(plus one NULL row when a date is missing), keyed in date order.

The fact keeps every attendance row: it is left-joined to students and
classes on the attendance id printed in plain decimal (``'007'`` reads as 7
and finds ``'7'``), and to the semesters holding its date through a small
date-to-semester calendar, so a missing dimension row gives a NULL key and
an overlap or a repeated dimension id gives one fact row per match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstar.functions.calendar import calendar_parts
from schoolstar.functions.readings import as_key_text
from schoolstar.operators.keys import Keyed, count_rows, with_dense_key
from schoolstar.operators.lookups import key_lookup, maybe_broadcast, period_calendar
from schoolstar.plans import clean as C
from schoolstar.session import checkpoint_root
from schoolstar.sources.raw import RawSources

# Distinct dates are bounded by the calendar (at most 3,652,059 DATE values),
# so the date dimension is always numbered in one task without counting.
DATE_DIMENSION_BOUND = 3_652_059

DIMENSION_COLUMNS: dict[str, list[str]] = {
    "dim_students": [
        "student_key", "student_id", "first_name", "last_name", "gender", "nationality", "birthdate",
        "grade_level", "class_name",
    ],
    "dim_teachers": [
        "teacher_key", "teacher_id", "first_name", "last_name", "gender", "nationality", "subject", "hire_date",
    ],
    "dim_classes": ["class_key", "class_id", "class_name", "grade_level", "teacher_id"],
    "dim_semesters": ["semester_key", "semester_id", "semester_name", "start_date", "end_date", "year"],
    "dim_date": ["date_key", "date_value", "year", "month", "day", "day_of_week"],
}
FACT_COLUMNS = ["attendance_id", "student_key", "class_key", "semester_key", "date_key", "grade"]


@dataclass(frozen=True)
class Clean:
    """The five clean tables."""

    teachers: DataFrame
    semesters: DataFrame
    attendance: DataFrame
    students: DataFrame
    classes: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "teachers_clean": self.teachers,
            "semesters_clean": self.semesters,
            "attendance_clean": self.attendance,
            "students_clean": self.students,
            "classes_clean": self.classes,
        }


@dataclass(frozen=True)
class Star:
    """Dimensions (with row counts) and the fact of one build."""

    students: Keyed
    teachers: Keyed
    classes: Keyed
    semesters: Keyed
    dates: Keyed
    fact: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "dim_students": self.students.df,
            "dim_teachers": self.teachers.df,
            "dim_classes": self.classes.df,
            "dim_semesters": self.semesters.df,
            "dim_date": self.dates.df,
            "fact_attendance": self.fact,
        }


def clean_tables(raw: RawSources) -> Clean:
    """The five clean tables of a raw load."""
    return Clean(
        teachers=C.teachers_clean(raw.teachers),
        semesters=C.semesters_clean(raw.semesters),
        attendance=C.attendance_clean(raw.attendance),
        students=C.students_clean(raw.students),
        classes=C.classes_clean(raw.classes),
    )


def dim_students(students_clean: DataFrame, rows: int | None = None) -> Keyed:
    """Student dimension keyed in student_id order (``rows``: the known row count)."""
    cols = DIMENSION_COLUMNS["dim_students"][1:]
    return with_dense_key(students_clean.select(*cols), "student_key", cols, rows=rows)


def dim_teachers(teachers_clean: DataFrame, rows: int | None = None) -> Keyed:
    """Teacher dimension keyed in teacher_id order, subject before hire_date."""
    cols = DIMENSION_COLUMNS["dim_teachers"][1:]
    return with_dense_key(teachers_clean.select(*cols), "teacher_key", cols, rows=rows)


def dim_classes(classes_clean: DataFrame, rows: int | None = None) -> Keyed:
    """Class dimension keyed in class_id order, keeping the teacher's natural id."""
    cols = DIMENSION_COLUMNS["dim_classes"][1:]
    return with_dense_key(classes_clean.select(*cols), "class_key", cols, rows=rows)


def dim_semesters(semesters_clean: DataFrame, rows: int | None = None) -> Keyed:
    """Semester dimension keyed in semester_id order, not date order."""
    cols = DIMENSION_COLUMNS["dim_semesters"][1:]
    return with_dense_key(semesters_clean.select(*cols), "semester_key", cols, rows=rows)


def dim_date(attendance_clean: DataFrame) -> Keyed:
    """Observed attendance dates (NULL included once) with calendar parts.

    The dimension is bounded by the calendar, so it is numbered in one task
    and checkpointed once to the shared folder: its keys are fixed, every
    later use reads the small checkpoint instead of scanning attendance
    again, and its exact size is known.
    """
    dates = attendance_clean.select(F.col("attendance_date").alias("date_value")).distinct()
    keyed = with_dense_key(dates, "date_key", ["date_value"], rows=DATE_DIMENSION_BOUND)
    checkpoint_root(attendance_clean.sparkSession)
    df = keyed.df.select("date_key", "date_value", *calendar_parts("date_value")).checkpoint()
    return Keyed(df, df.count())


def date_semester_calendar(dates: Keyed, semesters: Keyed) -> Keyed:
    """(date_value, date_key, semester_key) for every observed date, with its row count.

    The NULL date row is kept (it matches no semester and no fact).
    """
    calendar = period_calendar(
        dates.df, "date_value", semesters.df, "start_date", "end_date", "semester_key",
        carry=("date_key",),
    )
    return Keyed(calendar, calendar.count())


def fact_attendance(
    attendance_clean: DataFrame,
    students: Keyed,
    classes: Keyed,
    semesters: Keyed,
    dates: Keyed,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Resolve each attendance row's keys; no attendance row is lost.

    ``keep`` names extra attendance columns carried into the fact rows.
    """
    f = key_lookup(
        attendance_clean, as_key_text(F.col("student_id")), students.df, "student_id", "student_key", students.rows
    )
    f = key_lookup(f, as_key_text(F.col("class_id")), classes.df, "class_id", "class_key", classes.rows)
    calendar = date_semester_calendar(dates, semesters)
    # One row per observed date and holding semester: counted, and broadcast
    # within the bound (it depends on the calendar, not on the facts).
    cal = maybe_broadcast(calendar.df, calendar.rows)
    f = f.join(cal, f["attendance_date"] == cal["date_value"], "left")
    return f.select(*FACT_COLUMNS, *keep)


def build_star(clean: Clean, keep: tuple[str, ...] = ()) -> Star:
    """Dimensions and fact from the clean tables of the same run.

    ``keep`` names extra clean attendance columns carried into the fact.
    """
    n_students, n_teachers, n_classes, n_semesters = count_rows(
        clean.students, clean.teachers, clean.classes, clean.semesters
    )
    students = dim_students(clean.students, n_students)
    teachers = dim_teachers(clean.teachers, n_teachers)
    classes = dim_classes(clean.classes, n_classes)
    semesters = dim_semesters(clean.semesters, n_semesters)
    dates = dim_date(clean.attendance)
    fact = fact_attendance(clean.attendance, students, classes, semesters, dates, keep)
    return Star(students, teachers, classes, semesters, dates, fact)


def star_from_raw(raw: RawSources) -> Star:
    """Clean tables, dimensions and fact of one raw load."""
    return build_star(clean_tables(raw))
