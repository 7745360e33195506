"""The eight dashboard views and the teacher KPI, over a star.

Each view joins only the dimensions it names (inner joins, so facts whose
key for one of them is NULL drop out), groups by dimension attributes (not
keys: equal attribute values from different dimension rows form one group,
NULL being a group value) and returns rows in a total order. Means are the
unrounded mean of non-NULL grades; ``num_records`` counts fact rows, NULL
grades included.

Aggregating views first reduce the fact per surrogate key with map-side
combining, then join that small result to the dimensions and re-aggregate
by attribute, so the large fact is never shuffled by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstar.operators.aggregates import mean_of, merged_measures, reduce_fact
from schoolstar.operators.keys import Keyed
from schoolstar.operators.lookups import maybe_broadcast
from schoolstar.plans.star import Star

VIEW_NAMES = [
    "vw_student_grade_history",
    "vw_avg_grade_by_class",
    "vw_avg_grade_by_gender",
    "vw_avg_grade_by_nationality",
    "vw_grade_trends",
    "vw_student_ranking",
    "vw_class_ranking",
    "vw_daily_grades",
]


def asc(*names: str) -> list[Column]:
    """Ascending sort keys, NULLs first."""
    return [F.col(n).asc_nulls_first() for n in names]


def desc(*names: str) -> list[Column]:
    """Descending sort keys, NULLs last."""
    return [F.col(n).desc_nulls_last() for n in names]


def dim(keyed: Keyed, *columns: str) -> DataFrame:
    """A dimension's columns, broadcast when its counted size allows."""
    return maybe_broadcast(keyed.df.select(*columns), keyed.rows)


def attribute_measures(star: Star, keys: list[str], dims: list[tuple[Keyed, str, list[str]]]) -> DataFrame:
    """Partial measures per dimension attributes.

    ``keys`` are fact keys that must be non-NULL; ``dims`` lists
    (dimension, its key, attributes to group by).
    """
    reduced = reduce_fact(star.fact, keys)
    attrs: list[str] = []
    for keyed, key, columns in dims:
        reduced = reduced.join(dim(keyed, key, *columns), key)
        attrs += columns
    return reduced.groupBy(*attrs).agg(*merged_measures())


def vw_student_grade_history(star: Star) -> DataFrame:
    """Per-student timeline of facts resolved in all four dimensions."""
    f = star.fact
    for k in ["student_key", "class_key", "semester_key", "date_key"]:
        f = f.where(F.col(k).isNotNull())
    rows = (
        f.join(dim(star.students, "student_key", "student_id", "first_name", "last_name"), "student_key")
        .join(dim(star.classes, "class_key", "class_name"), "class_key")
        .join(dim(star.semesters, "semester_key", "semester_name", "year"), "semester_key")
        .join(dim(star.dates, "date_key", "date_value"), "date_key")
        .select(
            "student_id",
            F.col("first_name").alias("student_first_name"),
            F.col("last_name").alias("student_last_name"),
            "class_name", "semester_name", "year",
            F.col("date_value").alias("attendance_date"),
            "grade",
        )
    )
    return rows.orderBy(*asc(
        "student_id", "attendance_date", "student_first_name", "student_last_name", "class_name",
        "semester_name", "year", "grade",
    ))


def vw_avg_grade_by_class(star: Star) -> DataFrame:
    """Mean grade and records per class and semester."""
    m = attribute_measures(star, ["class_key", "semester_key"], [
        (star.classes, "class_key", ["class_id", "class_name"]),
        (star.semesters, "semester_key", ["semester_name", "year"]),
    ])
    out = m.select(
        "class_id", "class_name", "semester_name", "year",
        mean_of().alias("avg_grade"), F.col("n_rows").alias("num_records"),
    )
    return out.orderBy(*asc("year", "semester_name", "class_name", "class_id", "avg_grade", "num_records"))


def vw_avg_grade_by_gender(star: Star) -> DataFrame:
    """Mean grade and records per student gender value."""
    m = attribute_measures(star, ["student_key"], [(star.students, "student_key", ["gender"])])
    out = m.select("gender", mean_of().alias("avg_grade"), F.col("n_rows").alias("num_records"))
    return out.orderBy(*asc("gender"))


def vw_avg_grade_by_nationality(star: Star) -> DataFrame:
    """Mean grade and records per nationality, best first."""
    m = attribute_measures(star, ["student_key"], [(star.students, "student_key", ["nationality"])])
    out = m.select("nationality", mean_of().alias("avg_grade"), F.col("n_rows").alias("num_records"))
    return out.orderBy(*desc("avg_grade"), *asc("nationality", "num_records"))


def vw_grade_trends(star: Star) -> DataFrame:
    """Mean grade and records per semester name and year."""
    m = attribute_measures(star, ["semester_key"], [(star.semesters, "semester_key", ["semester_name", "year"])])
    out = m.select("semester_name", "year", mean_of().alias("avg_grade"), F.col("n_rows").alias("num_records"))
    return out.orderBy(*asc("year", "semester_name"))


def vw_student_ranking(star: Star) -> DataFrame:
    """Mean grade per student and semester, best first within each semester."""
    m = attribute_measures(star, ["student_key", "semester_key"], [
        (star.students, "student_key", ["student_id", "first_name", "last_name"]),
        (star.semesters, "semester_key", ["semester_name", "year"]),
    ])
    out = m.select(
        "student_id", "first_name", "last_name", "semester_name", "year", mean_of().alias("avg_grade")
    )
    return out.orderBy(
        *asc("year", "semester_name"), *desc("avg_grade"), *asc("student_id", "first_name", "last_name")
    )


def vw_class_ranking(star: Star) -> DataFrame:
    """All-time mean grade and records per class, best first."""
    m = attribute_measures(star, ["class_key"], [(star.classes, "class_key", ["class_id", "class_name"])])
    out = m.select("class_id", "class_name", mean_of().alias("avg_grade"), F.col("n_rows").alias("num_records"))
    return out.orderBy(*desc("avg_grade"), *asc("class_id", "class_name", "num_records"))


def vw_daily_grades(star: Star) -> DataFrame:
    """Mean grade and records per observed date."""
    m = attribute_measures(star, ["date_key"], [
        (star.dates, "date_key", ["date_value", "year", "month", "day"]),
    ])
    out = m.select(
        "date_value", "year", "month", "day", mean_of().alias("avg_grade"), F.col("n_rows").alias("num_records")
    )
    return out.orderBy(*asc("date_value"))


def teacher_measures(star: Star, keys: list[str], teacher_columns: list[str], extra: list[tuple[Keyed, str, list[str]]] | None = None) -> DataFrame:
    """Partial measures per teacher attributes, reached through each fact's class.

    A class's ``teacher_id`` joins every teacher row with exactly equal text;
    classes without a known teacher drop out.
    """
    reduced = reduce_fact(star.fact, ["class_key", *keys])
    by_class = reduced.join(dim(star.classes, "class_key", "teacher_id"), "class_key")
    attrs: list[str] = []
    for keyed, key, columns in extra or []:
        by_class = by_class.join(dim(keyed, key, *columns), key)
        attrs += columns
    by_teacher = by_class.groupBy("teacher_id", *attrs).agg(*merged_measures())
    teachers = dim(star.teachers, *dict.fromkeys(["teacher_id", *teacher_columns]))
    joined = by_teacher.join(teachers, "teacher_id")
    return joined.groupBy(*dict.fromkeys(["teacher_id", *teacher_columns]), *attrs).agg(*merged_measures())


def teacher_performance(star: Star) -> DataFrame:
    """Mean grade and records per teacher, reached through each fact's class."""
    m = teacher_measures(star, [], ["first_name", "last_name", "subject"])
    out = m.select(
        "teacher_id", "first_name", "last_name", "subject",
        mean_of().alias("avg_grade"), F.col("n_rows").alias("num_records"),
    )
    return out.orderBy(*desc("avg_grade"), *asc("teacher_id", "first_name", "last_name", "subject"))


VIEWS = {
    "vw_student_grade_history": vw_student_grade_history,
    "vw_avg_grade_by_class": vw_avg_grade_by_class,
    "vw_avg_grade_by_gender": vw_avg_grade_by_gender,
    "vw_avg_grade_by_nationality": vw_avg_grade_by_nationality,
    "vw_grade_trends": vw_grade_trends,
    "vw_student_ranking": vw_student_ranking,
    "vw_class_ranking": vw_class_ranking,
    "vw_daily_grades": vw_daily_grades,
}
