"""Analytics over the star beyond the eight dashboard views.

Every report follows the same plan shape as the views: reduce the fact per
surrogate key first (a map-side combined aggregation, so hot classes and
busy students are pre-aggregated before any shuffle), join the small result
to the broadcast dimensions it names, and re-aggregate by attribute.
Windows are only used over tables whose groups are bounded: a student's
semesters, a student's or the school's distinct dates, a class's distinct
grades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolstar.functions.calendar import full_years_between
from schoolstar.operators.aggregates import mean_of, merged_measures, partial_measures, reduce_fact
from schoolstar.operators.lookups import maybe_broadcast
from schoolstar.operators.ranking import competition_rank
from schoolstar.plans.star import Star
from schoolstar.plans.views import asc, attribute_measures, desc, dim, teacher_measures

AT_RISK_THRESHOLD = 60.0


def _nonnull(fact: DataFrame, keys: list[str]) -> DataFrame:
    for k in keys:
        fact = fact.where(F.col(k).isNotNull())
    return fact


def _mean_count(*attrs: str) -> list[Column]:
    return [*attrs, mean_of().alias("avg_grade"), F.col("n_rows").alias("num_records")]


# Attendance days and gaps ------------------------------------------------------

def student_attendance_days(star: Star) -> DataFrame:
    """Distinct graded days, records and first/last day per student and semester."""
    per_day = reduce_fact(star.fact, ["student_key", "semester_key", "date_key"])
    joined = (
        per_day.join(dim(star.students, "student_key", "student_id"), "student_key")
        .join(dim(star.semesters, "semester_key", "semester_name", "year"), "semester_key")
        .join(dim(star.dates, "date_key", "date_value"), "date_key")
    )
    out = joined.groupBy("student_id", "semester_name", "year").agg(
        F.count_distinct("date_value").alias("num_days"),
        F.sum("n_rows").alias("num_records"),
        F.min("date_value").alias("first_date"),
        F.max("date_value").alias("last_date"),
    )
    return out.orderBy(*asc("student_id", "year", "semester_name"))


def student_longest_gap(star: Star) -> DataFrame:
    """First and last active date, active days and the longest gap per student.

    A student's active dates are bounded by the calendar, so the window over
    them is a bounded group.
    """
    per_day = (
        _nonnull(star.fact, ["student_key", "date_key"]).select("student_key", "date_key").distinct()
        .join(dim(star.students, "student_key", "student_id"), "student_key")
        .join(dim(star.dates, "date_key", "date_value"), "date_key")
        .select("student_id", "date_value").distinct()
    )
    w = Window.partitionBy("student_id").orderBy("date_value")
    gaps = per_day.select(
        "student_id", "date_value", F.datediff("date_value", F.lag("date_value").over(w)).alias("gap")
    )
    out = gaps.groupBy("student_id").agg(
        F.min("date_value").alias("first_date"),
        F.max("date_value").alias("last_date"),
        F.count(F.lit(1)).alias("num_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )
    return out.orderBy(*asc("student_id"))


# Distributions -----------------------------------------------------------------

def grade_band(grade: Column) -> Column:
    """Ten-point band of a grade: '0-9' ... '80-89', '90-100', 'out of range' or 'missing'."""
    low = (F.floor(grade / 10) * 10).cast("int")
    return (
        F.when(grade.isNull(), F.lit("missing"))
        .when((grade < 0) | (grade > 100), F.lit("out of range"))
        .when(grade >= 90, F.lit("90-100"))
        .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))
    )


def grade_histogram_by_semester(star: Star) -> DataFrame:
    """Records per ten-point grade band and semester, with each band's share."""
    per_band = (
        _nonnull(star.fact, ["semester_key"])
        .groupBy("semester_key", grade_band(F.col("grade")).alias("grade_band"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(dim(star.semesters, "semester_key", "semester_name", "year"), "semester_key")
        .groupBy("semester_name", "year", "grade_band").agg(F.sum("n").alias("num_records"))
    )
    # At most twelve bands per semester: a bounded window.
    total = F.sum("num_records").over(Window.partitionBy("semester_name", "year"))
    out = per_band.select(
        "semester_name", "year", "grade_band", "num_records",
        (F.col("num_records") / total).alias("share"),
    )
    return out.orderBy(*asc("year", "semester_name", "grade_band"))


def class_grade_spread(star: Star) -> DataFrame:
    """Count, lowest, highest, median and sample standard deviation of grades per class.

    Computed from each class's grade histogram (distinct grades with counts),
    so a school-wide class is never gathered into one task: the exact median
    is read off the cumulative counts and the deviation from exact integer
    sums.
    """
    hist = (
        _nonnull(star.fact, ["class_key"])
        .groupBy("class_key", "grade").agg(F.count(F.lit(1)).alias("n"))
        .join(dim(star.classes, "class_key", "class_id", "class_name"), "class_key")
        .groupBy("class_id", "class_name", "grade").agg(F.sum("n").alias("n"))
    )
    group = ["class_id", "class_name"]
    graded_n = F.when(F.col("grade").isNotNull(), F.col("n")).otherwise(F.lit(0))
    w_all = Window.partitionBy(*group)
    w_cum = (
        Window.partitionBy(*group).orderBy(F.col("grade").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cum = hist.select(
        *group, "grade", "n",
        F.sum(graded_n).over(w_cum).alias("cum"),
        F.sum(graded_n).over(w_all).alias("total"),
    )
    lo_pos = F.floor((F.col("total") + 1) / 2)
    hi_pos = F.floor(F.col("total") / 2) + 1

    def holds(position: Column) -> Column:
        """The histogram row covering the 1-based ``position`` in sorted order."""
        return F.col("grade").isNotNull() & (F.col("cum") - F.col("n") < position) & (F.col("cum") >= position)

    g = F.col("grade").cast("decimal(38,0)")
    n = F.col("n").cast("decimal(38,0)")
    stats = cum.groupBy(*group).agg(
        F.sum(graded_n).alias("num_graded"),
        F.min("grade").alias("min_grade"),
        F.max("grade").alias("max_grade"),
        F.max(F.when(holds(lo_pos), F.col("grade"))).alias("lo"),
        F.max(F.when(holds(hi_pos), F.col("grade"))).alias("hi"),
        F.sum(g * n).alias("s1"),
        F.sum(g * g * n).alias("s2"),
    )
    cnt = F.col("num_graded").cast("decimal(38,0)")
    variance = F.try_divide(
        (cnt * F.col("s2") - F.col("s1") * F.col("s1")).cast("double"), (cnt * (cnt - 1)).cast("double")
    )
    out = stats.select(
        *group,
        F.col("num_graded").cast("long").alias("num_graded"),
        "min_grade", "max_grade",
        ((F.col("lo") + F.col("hi")) / 2.0).alias("median_grade"),
        F.when(F.col("num_graded") >= 2, F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("stddev_grade"),
    )
    return out.orderBy(*asc("class_id", "class_name"))


# Grouped performance -----------------------------------------------------------

def grade_level_performance(star: Star) -> DataFrame:
    """Mean grade and records per class grade level and semester."""
    m = attribute_measures(star, ["class_key", "semester_key"], [
        (star.classes, "class_key", ["grade_level"]),
        (star.semesters, "semester_key", ["semester_name", "year"]),
    ])
    return m.select(*_mean_count("grade_level", "semester_name", "year")).orderBy(
        *asc("year", "semester_name", "grade_level")
    )


def nationality_semester_trend(star: Star) -> DataFrame:
    """Mean grade and records per student nationality and semester."""
    m = attribute_measures(star, ["student_key", "semester_key"], [
        (star.students, "student_key", ["nationality"]),
        (star.semesters, "semester_key", ["semester_name", "year"]),
    ])
    return m.select(*_mean_count("nationality", "semester_name", "year")).orderBy(
        *asc("nationality", "year", "semester_name")
    )


def gender_nationality_rollup(star: Star) -> DataFrame:
    """Mean and count by (gender, nationality), by each alone, and overall."""
    per_student = reduce_fact(star.fact, ["student_key"]).join(
        dim(star.students, "student_key", "gender", "nationality"), "student_key"
    )
    cube = per_student.cube("gender", "nationality").agg(
        *merged_measures(),
        F.grouping("gender").alias("g_gender"),
        F.grouping("nationality").alias("g_nationality"),
    )
    out = cube.select(
        "gender", "nationality",
        (F.col("g_gender") == 0).alias("by_gender"),
        (F.col("g_nationality") == 0).alias("by_nationality"),
        mean_of().alias("avg_grade"),
        F.col("n_rows").alias("num_records"),
    )
    return out.orderBy(*desc("by_gender", "by_nationality"), *asc("gender", "nationality"))


def birth_year_performance(star: Star) -> DataFrame:
    """Mean grade, records and distinct students per birth year."""
    per_student = reduce_fact(star.fact, ["student_key"]).join(
        dim(star.students, "student_key", "student_id", "birthdate"), "student_key"
    )
    out = per_student.groupBy(F.year("birthdate").alias("birth_year")).agg(
        *merged_measures(), F.count_distinct("student_id").alias("num_students")
    )
    return out.select(
        "birth_year", mean_of().alias("avg_grade"), F.col("n_rows").alias("num_records"), "num_students"
    ).orderBy(*asc("birth_year"))


def report_card_measures(star: Star) -> DataFrame:
    """Partial measures, lowest and highest grade per student, semester and class."""
    keys = ["student_key", "semester_key", "class_key"]
    reduced = _nonnull(star.fact, keys).groupBy(*keys).agg(
        *partial_measures(), F.min("grade").alias("lo"), F.max("grade").alias("hi")
    )
    joined = (
        reduced.join(dim(star.students, "student_key", "student_id"), "student_key")
        .join(dim(star.semesters, "semester_key", "semester_name", "year"), "semester_key")
        .join(dim(star.classes, "class_key", "class_id", "class_name"), "class_key")
    )
    return joined.groupBy("student_id", "semester_name", "year", "class_id", "class_name").agg(
        *merged_measures(), F.min("lo").alias("min_grade"), F.max("hi").alias("max_grade")
    )


def student_report_card(star: Star) -> DataFrame:
    """Mean, lowest, highest grade and counts per student, semester and class."""
    return report_card_measures(star).select(
        "student_id", "semester_name", "year", "class_id", "class_name",
        mean_of().alias("avg_grade"), F.col("n_rows").alias("num_records"), F.col("n_graded").alias("num_graded"),
        "min_grade", "max_grade",
    ).orderBy(*asc("student_id", "year", "semester_name", "class_id", "class_name"))


def class_enrollment(star: Star) -> DataFrame:
    """Distinct students and records per class and semester."""
    per_student = reduce_fact(star.fact, ["class_key", "semester_key", "student_key"], ["class_key", "semester_key"])
    joined = (
        per_student.join(dim(star.classes, "class_key", "class_id", "class_name"), "class_key")
        .join(dim(star.semesters, "semester_key", "semester_name", "year"), "semester_key")
        .join(dim(star.students, "student_key", "student_id"), "student_key", "left")
    )
    out = joined.groupBy("class_id", "class_name", "semester_name", "year").agg(
        F.count_distinct("student_id").alias("num_students"), F.sum("n_rows").alias("num_records")
    )
    return out.orderBy(*asc("year", "semester_name", "class_id", "class_name"))


def monthly_grade_trends(star: Star) -> DataFrame:
    """Mean grade, records and distinct active students per calendar month."""
    per_student = reduce_fact(star.fact, ["date_key", "student_key"], ["date_key"])
    joined = (
        per_student.join(dim(star.dates, "date_key", "year", "month"), "date_key")
        .join(dim(star.students, "student_key", "student_id"), "student_key", "left")
    )
    out = joined.groupBy("year", "month").agg(*merged_measures(), F.count_distinct("student_id").alias("num_students"))
    return out.select(*_mean_count("year", "month"), "num_students").orderBy(*asc("year", "month"))


def weekday_grade_pattern(star: Star) -> DataFrame:
    """Mean grade, records and distinct dates per weekday name."""
    per_date = reduce_fact(star.fact, ["date_key"]).join(
        dim(star.dates, "date_key", "date_value", "day_of_week"), "date_key"
    )
    out = per_date.groupBy("day_of_week").agg(*merged_measures(), F.count_distinct("date_value").alias("num_dates"))
    return out.select(*_mean_count("day_of_week"), "num_dates").orderBy(*asc("day_of_week"))


def daily_rolling_average(star: Star) -> DataFrame:
    """Per observed date: its records and the seven-day trailing records and mean.

    One row per distinct date, so the date-ordered window is bounded by the
    calendar, not by the number of facts.
    """
    per_date = (
        reduce_fact(star.fact, ["date_key"])
        .join(dim(star.dates, "date_key", "date_value"), "date_key")
        .groupBy("date_value").agg(*merged_measures())
    )
    day = F.unix_date("date_value")
    w = Window.orderBy(day).rangeBetween(-6, 0)
    out = per_date.select(
        "date_value",
        F.col("n_rows").alias("num_records"),
        F.sum("n_rows").over(w).alias("rolling_records_7d"),
        F.try_divide(F.sum("sum_grade").over(w).cast("double"), F.sum("n_graded").over(w).cast("double"))
        .alias("rolling_avg_7d"),
    )
    return out.orderBy(*asc("date_value"))


def student_running_average(star: Star) -> DataFrame:
    """Each student's cumulative record count and mean grade, day by day."""
    per_day = (
        reduce_fact(star.fact, ["student_key", "date_key"])
        .join(dim(star.students, "student_key", "student_id"), "student_key")
        .join(dim(star.dates, "date_key", "date_value"), "date_key")
        .groupBy("student_id", "date_value").agg(*merged_measures())
    )
    # A student's rows are bounded by the distinct dates of the calendar.
    w = Window.partitionBy("student_id").orderBy("date_value").rowsBetween(Window.unboundedPreceding, 0)
    out = per_day.select(
        "student_id",
        F.col("date_value").alias("attendance_date"),
        F.col("n_rows").alias("num_records"),
        F.sum("n_rows").over(w).alias("cum_records"),
        F.try_divide(F.sum("sum_grade").over(w).cast("double"), F.sum("n_graded").over(w).cast("double"))
        .alias("cum_avg_grade"),
    )
    return out.orderBy(*asc("student_id", "attendance_date"))


# Rankings and changes ----------------------------------------------------------

def student_semester_rank(star: Star) -> DataFrame:
    """The student ranking view with a competition rank per semester."""
    m = attribute_measures(star, ["student_key", "semester_key"], [
        (star.students, "student_key", ["student_id", "first_name", "last_name"]),
        (star.semesters, "semester_key", ["semester_name", "year"]),
    ]).select("student_id", "first_name", "last_name", "semester_name", "year", mean_of().alias("avg_grade"))
    ranked = competition_rank(m, ["semester_name", "year"], "avg_grade", "rank_in_semester")
    return ranked.orderBy(*asc("year", "semester_name", "rank_in_semester", "student_id", "first_name", "last_name"))


def class_semester_rank(star: Star) -> DataFrame:
    """Classes ranked within each semester by mean grade."""
    m = attribute_measures(star, ["class_key", "semester_key"], [
        (star.classes, "class_key", ["class_id", "class_name"]),
        (star.semesters, "semester_key", ["semester_name", "year"]),
    ]).select(*_mean_count("class_id", "class_name", "semester_name", "year"))
    ranked = competition_rank(m, ["semester_name", "year"], "avg_grade", "rank_in_semester")
    return ranked.orderBy(*asc("year", "semester_name", "rank_in_semester", "class_id", "class_name"))


def top_students_per_class(star: Star, top: int = 3) -> DataFrame:
    """The best ``top`` students of each class and semester, ties at the boundary kept."""
    m = attribute_measures(star, ["student_key", "class_key", "semester_key"], [
        (star.classes, "class_key", ["class_id"]),
        (star.semesters, "semester_key", ["semester_name", "year"]),
        (star.students, "student_key", ["student_id"]),
    ]).select(*_mean_count("class_id", "semester_name", "year", "student_id")).where(F.col("avg_grade").isNotNull())
    ranked = competition_rank(m, ["class_id", "semester_name", "year"], "avg_grade", "rank", top=top)
    return ranked.orderBy(*asc("class_id", "year", "semester_name", "rank", "student_id"))


def _semester_change(star: Star, entity_key: str, entity: list[str], with_count: bool) -> DataFrame:
    keyed = {"student_key": star.students, "class_key": star.classes}[entity_key]
    sem = ["semester_id", "semester_name", "year", "start_date"]
    m = attribute_measures(star, [entity_key, "semester_key"], [
        (keyed, entity_key, entity), (star.semesters, "semester_key", sem),
    ])
    # One row per semester of an entity: a bounded window.
    w = Window.partitionBy(*entity).orderBy(*asc(*sem[3:], *sem[:3]))
    cols = [*entity, *sem, mean_of().alias("avg_grade")]
    if with_count:
        cols.append(F.col("n_rows").alias("num_records"))
    out = m.select(*cols).withColumn("prev_avg_grade", F.lag("avg_grade").over(w))
    out = out.withColumn("grade_change", F.col("avg_grade") - F.col("prev_avg_grade"))
    return out.orderBy(*asc(*entity, "start_date", "semester_id", "semester_name", "year"))


def student_semester_change(star: Star) -> DataFrame:
    """Each student's semester mean beside the previous semester's."""
    return _semester_change(star, "student_key", ["student_id"], with_count=False)


def class_semester_change(star: Star) -> DataFrame:
    """Each class's semester mean beside its previous semester's."""
    return _semester_change(star, "class_key", ["class_id"], with_count=True)


def at_risk_students(star: Star, threshold: float = AT_RISK_THRESHOLD) -> DataFrame:
    """Student-semesters whose mean grade is below ``threshold``."""
    m = attribute_measures(star, ["student_key", "semester_key"], [
        (star.students, "student_key", ["student_id", "first_name", "last_name"]),
        (star.semesters, "semester_key", ["semester_name", "year"]),
    ])
    out = m.select(
        "student_id", "first_name", "last_name", "semester_name", "year", mean_of().alias("avg_grade"),
        F.col("n_rows").alias("num_records"), F.col("n_graded").alias("num_graded"),
    ).where(F.col("avg_grade") < F.lit(float(threshold)))
    return out.orderBy(*asc("year", "semester_name", "avg_grade", "student_id", "first_name", "last_name"))


PASSING_GRADE = 60


def semester_pass_rates(star: Star, passing: int = PASSING_GRADE) -> DataFrame:
    """Graded records, passing records and the pass rate per semester and class grade level."""
    reduced = (
        star.fact.where(F.col("semester_key").isNotNull() & F.col("class_key").isNotNull() & F.col("grade").isNotNull())
        .groupBy("semester_key", "class_key")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("grade") >= F.lit(passing)).alias("p"))
    )
    joined = (
        reduced.join(dim(star.semesters, "semester_key", "semester_name", "year"), "semester_key")
        .join(dim(star.classes, "class_key", "grade_level"), "class_key")
    )
    out = joined.groupBy("semester_name", "year", "grade_level").agg(
        F.sum("n").alias("num_graded"), F.sum("p").alias("num_passed")
    )
    return out.select(
        "semester_name", "year", "grade_level", "num_graded", "num_passed",
        (F.col("num_passed") / F.col("num_graded")).alias("pass_rate"),
    ).orderBy(*asc("year", "semester_name", "grade_level"))


# Teachers ----------------------------------------------------------------------

def teacher_semester_performance(star: Star) -> DataFrame:
    """Mean grade and records per teacher (id, subject) and semester, through each fact's class."""
    m = teacher_measures(
        star, ["semester_key"], ["subject"], [(star.semesters, "semester_key", ["semester_name", "year"])]
    )
    return m.select(*_mean_count("teacher_id", "subject", "semester_name", "year")).orderBy(
        *asc("teacher_id", "subject", "year", "semester_name")
    )


def _fact_teacher_rows(star: Star, keys: list[str], teacher_columns: list[str]) -> DataFrame:
    """Partial measures per class key and ``keys``, joined to every matching teacher row."""
    reduced = reduce_fact(star.fact, ["class_key", *keys])
    by_class = reduced.join(dim(star.classes, "class_key", "teacher_id"), "class_key")
    teachers = dim(star.teachers, *dict.fromkeys(["teacher_id", *teacher_columns]))
    return by_class.join(teachers, "teacher_id")


def subject_performance(star: Star) -> DataFrame:
    """Mean grade, records and distinct teachers per taught subject."""
    rows = _fact_teacher_rows(star, [], ["subject"])
    out = rows.groupBy("subject").agg(*merged_measures(), F.count_distinct("teacher_id").alias("num_teachers"))
    return out.select(*_mean_count("subject"), "num_teachers").orderBy(*asc("subject"))


def teacher_tenure_performance(star: Star) -> DataFrame:
    """Mean grade and records by the teacher's full years of service at semester start."""
    rows = _fact_teacher_rows(star, ["semester_key"], ["hire_date"]).join(
        dim(star.semesters, "semester_key", "start_date"), "semester_key"
    )
    tenure = full_years_between(F.col("start_date"), F.col("hire_date")).alias("tenure_years")
    out = rows.groupBy(tenure).agg(*merged_measures(), F.count_distinct("teacher_id").alias("num_teachers"))
    return out.select(*_mean_count("tenure_years"), "num_teachers").orderBy(*asc("tenure_years"))


def teacher_workload(star: Star) -> DataFrame:
    """Classes, students and records per teacher, teachers without classes included."""
    classes = star.classes.df.select("class_key", "class_id", "teacher_id").where(F.col("teacher_id").isNotNull())
    per_class_student = reduce_fact(star.fact, ["class_key", "student_key"], ["class_key"])
    facts = (
        per_class_student.join(maybe_broadcast(classes, star.classes.rows), "class_key")
        .join(dim(star.students, "student_key", "student_id"), "student_key", "left")
    )
    per_teacher = facts.groupBy("teacher_id").agg(
        F.sum("n_rows").alias("num_records"), F.count_distinct("student_id").alias("num_students")
    )
    class_counts = classes.groupBy("teacher_id").agg(F.count_distinct("class_id").alias("num_classes"))
    teachers = star.teachers.df.select("teacher_id", "first_name", "last_name").distinct()
    out = teachers.join(class_counts, "teacher_id", "left").join(per_teacher, "teacher_id", "left")
    return out.select(
        "teacher_id", "first_name", "last_name",
        F.coalesce("num_classes", F.lit(0)).cast("long").alias("num_classes"),
        F.coalesce("num_students", F.lit(0)).cast("long").alias("num_students"),
        F.coalesce("num_records", F.lit(0)).cast("long").alias("num_records"),
    ).orderBy(*asc("teacher_id", "first_name", "last_name"))


def teacher_value_added(star: Star) -> DataFrame:
    """Mean grade under each teacher, and the mean that the same students reach under all others.

    Grades of students whom nobody else graded have nothing to compare with
    and are left out. A class without a known teacher counts as another teacher.
    """
    reduced = reduce_fact(star.fact.where(F.col("grade").isNotNull()), ["student_key", "class_key"])
    by_teacher = (
        reduced.join(dim(star.students, "student_key", "student_id"), "student_key")
        .join(dim(star.classes, "class_key", "teacher_id"), "class_key")
        .groupBy("student_id", "teacher_id").agg(*merged_measures())
    )
    student = Window.partitionBy("student_id")
    other_n = F.sum("n_graded").over(student) - F.col("n_graded")
    other_sum = F.sum("sum_grade").over(student) - F.col("sum_grade")
    compared = by_teacher.select("*", other_n.alias("other_n"), other_sum.alias("other_sum")).where("other_n > 0")
    teachers = star.teachers.df.select("teacher_id").distinct()
    return compared.join(teachers, "teacher_id").groupBy("teacher_id").agg(
        (F.sum("sum_grade") / F.sum("n_graded")).alias("avg_grade"),
        (F.sum(F.col("other_sum") / F.col("other_n") * F.col("n_graded")) / F.sum("n_graded")).alias("expected_grade"),
        F.sum("n_graded").alias("num_graded"),
        F.count(F.lit(1)).alias("num_students"),
    )
