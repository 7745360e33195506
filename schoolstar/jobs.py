"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

The folder holds the five raw sources, ``raw_students``, ``raw_teachers``,
``raw_classes``, ``raw_semesters`` and ``raw_attendance``, each as all-text
Parquet (``raw_students.parquet``) or as a CSV drop (``raw_students.csv``),
for some jobs also ``raw_roll_call``. A job builds the plan it needs from them (clean tables, star, report) and returns the result
as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstar.plans import arrivals as A
from schoolstar.plans import clean as C
from schoolstar.plans import estimates as E
from schoolstar.plans import models as M
from schoolstar.plans import profiles as P
from schoolstar.plans import quality as Q
from schoolstar.plans import reports as R
from schoolstar.plans import research as RE
from schoolstar.plans import roll_call as RC
from schoolstar.plans import star as S
from schoolstar.plans import views as V
from schoolstar.plans import warehouse as W
from schoolstar.operators.partitioning import spread_narrow_input
from schoolstar.plans.star import Clean, Star, build_star, clean_tables
from schoolstar.session import bound_tasks, scratch_folder
from schoolstar.sources.raw import RAW_COLUMNS, RawSources, raw_sources_from_folder, read_arrival_ordered, read_roll_call


def raw_sources(spark: SparkSession, source_dir: str) -> RawSources:
    """The five raw tables of ``source_dir``, read and reduced by tasks of bounded size."""
    bound_tasks(spark)
    return raw_sources_from_folder(spark, source_dir.rstrip("/"))


def clean_from(spark: SparkSession, source_dir: str) -> Clean:
    """The clean tables typed from the raw tables of ``source_dir``."""
    return clean_tables(raw_sources(spark, source_dir))


def star_from(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> Star:
    """The star built from the raw tables, or read from the newest complete
    rebuild under ``warehouse`` when one is given (the production flow)."""
    if warehouse is not None:
        return W.read_star(spark, warehouse)
    return build_star(clean_from(spark, source_dir))


# Clean layer -----------------------------------------------------------------

def teachers_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teachers typed row for row; hire_date read as a date."""
    return clean_from(spark, source_dir).teachers


def semesters_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Semesters typed row for row; bounds read as dates, year as an integer."""
    return clean_from(spark, source_dir).semesters


def attendance_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance typed row for row; ids and grade as integers, the date as a date."""
    return clean_from(spark, source_dir).attendance


def students_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students typed row for row; birthdate as a date, grade_level as an integer."""
    return clean_from(spark, source_dir).students


def classes_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes typed row for row; grade_level as an integer, ids kept as text."""
    return clean_from(spark, source_dir).classes


# Dashboard views -------------------------------------------------------------

def vw_student_grade_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per-student timeline of facts resolved in all four dimensions."""
    return V.vw_student_grade_history(star_from(spark, source_dir, warehouse))


def vw_avg_grade_by_class(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade and record count per class and semester."""
    return V.vw_avg_grade_by_class(star_from(spark, source_dir, warehouse))


def vw_avg_grade_by_gender(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade and record count per student gender value."""
    return V.vw_avg_grade_by_gender(star_from(spark, source_dir, warehouse))


def vw_avg_grade_by_nationality(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade and record count per nationality, best first."""
    return V.vw_avg_grade_by_nationality(star_from(spark, source_dir, warehouse))


def vw_grade_trends(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade and record count per semester name and year."""
    return V.vw_grade_trends(star_from(spark, source_dir, warehouse))


def vw_student_ranking(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade per student and semester, best first within each semester."""
    return V.vw_student_ranking(star_from(spark, source_dir, warehouse))


def vw_class_ranking(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """All-time mean grade and record count per class, best first."""
    return V.vw_class_ranking(star_from(spark, source_dir, warehouse))


def vw_daily_grades(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade and record count per observed date."""
    return V.vw_daily_grades(star_from(spark, source_dir, warehouse))


def teacher_performance(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade and record count per teacher, reached through each fact's class."""
    return V.teacher_performance(star_from(spark, source_dir, warehouse))


# Reports ----------------------------------------------------------------------

def student_attendance_days(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct graded days, records, first and last day per student and semester."""
    return R.student_attendance_days(star_from(spark, source_dir, warehouse))


def student_longest_gap(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """First and last active date, active days and the longest gap between them per student."""
    return R.student_longest_gap(star_from(spark, source_dir, warehouse))


def grade_histogram_by_semester(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Records per ten-point grade band and semester, with shares."""
    return R.grade_histogram_by_semester(star_from(spark, source_dir, warehouse))


def class_grade_spread(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Count, lowest, highest, median and standard deviation of grades per class."""
    return R.class_grade_spread(star_from(spark, source_dir, warehouse))


def grade_level_performance(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade and records per class grade level and semester."""
    return R.grade_level_performance(star_from(spark, source_dir, warehouse))


def nationality_semester_trend(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade and records per nationality and semester."""
    return R.nationality_semester_trend(star_from(spark, source_dir, warehouse))


def gender_nationality_rollup(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade and records by gender and nationality, each alone, and overall."""
    return R.gender_nationality_rollup(star_from(spark, source_dir, warehouse))


def birth_year_performance(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade, records and students per birth year."""
    return R.birth_year_performance(star_from(spark, source_dir, warehouse))


def student_report_card(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per student, semester and class: mean, lowest, highest grade and counts."""
    return R.student_report_card(star_from(spark, source_dir, warehouse))


def class_enrollment(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct students and records per class and semester."""
    return R.class_enrollment(star_from(spark, source_dir, warehouse))


def monthly_grade_trends(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade, records and active students per calendar month."""
    return R.monthly_grade_trends(star_from(spark, source_dir, warehouse))


def weekday_grade_pattern(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade, records and dates per weekday."""
    return R.weekday_grade_pattern(star_from(spark, source_dir, warehouse))


def daily_rolling_average(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Seven-day trailing mean grade and records per observed date."""
    return R.daily_rolling_average(star_from(spark, source_dir, warehouse))


def student_running_average(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each student's cumulative mean grade day by day."""
    return R.student_running_average(star_from(spark, source_dir, warehouse))


def student_semester_rank(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Student ranking per semester with a competition rank."""
    return R.student_semester_rank(star_from(spark, source_dir, warehouse))


def class_semester_rank(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Classes ranked within each semester by mean grade."""
    return R.class_semester_rank(star_from(spark, source_dir, warehouse))


def top_students_per_class(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The three best students of each class and semester, ties kept."""
    return R.top_students_per_class(star_from(spark, source_dir, warehouse))


def student_semester_change(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each student's semester mean beside the previous semester's."""
    return R.student_semester_change(star_from(spark, source_dir, warehouse))


def class_semester_change(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each class's semester mean beside the previous semester's."""
    return R.class_semester_change(star_from(spark, source_dir, warehouse))


def teacher_semester_performance(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade and records per teacher and semester."""
    return R.teacher_semester_performance(star_from(spark, source_dir, warehouse))


def subject_performance(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade, records and teachers per taught subject."""
    return R.subject_performance(star_from(spark, source_dir, warehouse))


def teacher_tenure_performance(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade and records by the teacher's full years of service."""
    return R.teacher_tenure_performance(star_from(spark, source_dir, warehouse))


def teacher_workload(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Classes, students and records per teacher, idle teachers included."""
    return R.teacher_workload(star_from(spark, source_dir, warehouse))


def semester_pass_rates(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Graded and passing records and the pass rate per semester and class grade level."""
    return R.semester_pass_rates(star_from(spark, source_dir, warehouse))


def at_risk_students(
    spark: SparkSession, source_dir: str, threshold: float = R.AT_RISK_THRESHOLD, warehouse: str | None = None
) -> DataFrame:
    """Student-semesters whose mean grade is below ``threshold`` (default 60)."""
    return R.at_risk_students(star_from(spark, source_dir, warehouse), threshold)


def teacher_value_added(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean grade under each teacher beside what the same students get from other teachers."""
    return R.teacher_value_added(star_from(spark, source_dir, warehouse))


# Roll calls and arrivals ---------------------------------------------------------

def current_marks(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The current mark of each student, class and date, written as a stored table and read back."""
    return _stored(spark, RC.current_marks(read_roll_call(spark, source_dir)), target, "current_marks")


def class_attendance_rates(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Attendance rate per class and semester from the roll calls."""
    clean = clean_from(spark, source_dir)
    return RC.class_attendance_rates(current_marks(spark, source_dir, target), clean.classes, clean.semesters)


def chronic_absence_students(
    spark: SparkSession, source_dir: str, threshold: float = RC.CHRONIC_ABSENCE, warehouse: str | None = None
) -> DataFrame:
    """Students who missed at least ``threshold`` of their lessons in a semester, beside their mean grade."""
    return RC.chronic_absence_students(current_marks(spark, source_dir), star_from(spark, source_dir, warehouse), threshold)


def attendance_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance rows that arrived after rows with later dates, with how many days late."""
    return A.attendance_late_arrivals(
        read_arrival_ordered(spark, source_dir, "raw_attendance")
    )


# Stored dimensions and fact ------------------------------------------------------

def _stored(spark: SparkSession, df: DataFrame, target: str | None, name: str) -> DataFrame:
    """Write ``df`` as a stored table in a new folder (under ``target`` if given) and read it back."""
    root = W.new_export_folder(target) if target else scratch_folder(spark, name)
    path = f"{root}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def dim_students(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Student dimension, written as a stored table and read back."""
    return _stored(spark, S.dim_students(clean_from(spark, source_dir).students).df, target, "dim_students")


def dim_teachers(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Teacher dimension, written as a stored table and read back."""
    return _stored(spark, S.dim_teachers(clean_from(spark, source_dir).teachers).df, target, "dim_teachers")


def dim_classes(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Class dimension, written as a stored table and read back."""
    return _stored(spark, S.dim_classes(clean_from(spark, source_dir).classes).df, target, "dim_classes")


def dim_semesters(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Semester dimension, written as a stored table and read back."""
    return _stored(spark, S.dim_semesters(clean_from(spark, source_dir).semesters).df, target, "dim_semesters")


def dim_date(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Date dimension of observed attendance dates, written as a stored table and read back."""
    return _stored(spark, S.dim_date(clean_from(spark, source_dir).attendance).df, target, "dim_date")


def fact_attendance(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The attendance fact of a full rebuild (dimensions of the same run), read back from storage."""
    location = warehouse or scratch_folder(spark, "warehouse")
    W.warehouse_rebuild(spark, raw_sources(spark, source_dir), location)
    return W.read_table(spark, location, "fact_attendance")


# Warehouse -------------------------------------------------------------------

def warehouse_rebuild(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Full refresh: five clean tables, five dimensions and the fact; rows written per table."""
    location = warehouse or scratch_folder(spark, "warehouse")
    return W.warehouse_rebuild(spark, raw_sources(spark, source_dir), location)


def dashboard_views_publish(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild when no warehouse is given, then publish the eight views; rows per view."""
    location = warehouse or scratch_folder(spark, "warehouse")
    if warehouse is None:
        W.warehouse_rebuild(spark, raw_sources(spark, source_dir), location)
    return W.dashboard_views_publish(spark, location)


def dashboard_export(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, target: str | None = None
) -> DataFrame:
    """Export stored tables and views as Parquet and CSV; rows written per object and format."""
    location = warehouse or scratch_folder(spark, "warehouse")
    if warehouse is None:
        W.warehouse_rebuild(spark, raw_sources(spark, source_dir), location)
    return W.dashboard_export(spark, location, target or scratch_folder(spark, "export"))


def dashboard_json_export(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, target: str | None = None
) -> DataFrame:
    """Export each view as JSON lines; lines written per view."""
    location = warehouse or scratch_folder(spark, "warehouse")
    if warehouse is None:
        W.warehouse_rebuild(spark, raw_sources(spark, source_dir), location)
    return W.dashboard_json_export(spark, location, target or scratch_folder(spark, "json"))


def student_profile_documents(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, target: str | None = None
) -> DataFrame:
    """One stored JSON document per student with all semesters and classes."""
    return P.write_profiles(spark, star_from(spark, source_dir, warehouse), target or scratch_folder(spark, "profiles"))


def research_grade_export(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, target: str | None = None,
    k: int = 5, secret: str | None = None,
) -> DataFrame:
    """Grades under codes instead of names and ids, with traits that at least ``k`` students share."""
    star = star_from(spark, source_dir, warehouse)
    return RE.write_research_grades(spark, star, target or scratch_folder(spark, "research"), k, secret)


# Data quality ----------------------------------------------------------------

def validate_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank and untypable values per typed raw column."""
    return Q.validate_casts(raw_sources(spark, source_dir))


def validate_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys held by more than one raw row."""
    return Q.validate_unique_keys(raw_sources(spark, source_dir))


def validate_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child ids without a parent row."""
    return Q.validate_references(raw_sources(spark, source_dir))


def validate_period_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance dates in no semester or in several."""
    return Q.validate_period_coverage(clean_from(spark, source_dir))


def attendance_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw attendance rows delivered more than once with identical text."""
    return Q.attendance_exact_duplicates(raw_sources(spark, source_dir).attendance)


def attendance_quarantine(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Split raw attendance into typed accepted rows and held-back rows with their failed columns.

    Both sets are written under ``target``; the held-back rows are returned.
    """
    root = W.new_export_folder(target) if target else scratch_folder(spark, "quarantine")
    tagged = Q.attendance_with_failures(raw_sources(spark, source_dir).attendance)
    accepted = tagged.where(F.size("failed_columns") == 0)
    C.attendance_clean(accepted).write.parquet(f"{root}/accepted")
    tagged.where(F.size("failed_columns") > 0).write.parquet(f"{root}/held_back")
    return spark.read.parquet(f"{root}/held_back")


def data_quality_report(spark: SparkSession, source_dir: str, target: str | None = None, warehouse: str | None = None) -> DataFrame:
    """All data-quality findings of a load, written and read back: beside the tables of ``warehouse`` if one is given."""
    raw = raw_sources(spark, source_dir)
    profile = _stored(spark, Q.attendance_profile(raw.attendance), None, "attendance_profile")
    report = Q.data_quality_report(raw, S.clean_tables(raw), profile)
    beside = f"{warehouse.rstrip('/')}/quality" if warehouse else None
    return _stored(spark, report, target or beside, "data_quality_report")


# Estimates, samples and components -------------------------------------------------

def approx_distinct_students_by_class(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Estimated distinct students (HyperLogLog) and exact records per class and semester."""
    return E.approx_distinct_students_by_class(star_from(spark, source_dir, warehouse))


def approx_grade_quantiles_by_semester(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Approximate grade quartiles and 90th percentile per semester."""
    return E.approx_grade_quantiles_by_semester(star_from(spark, source_dir, warehouse))


def approx_heavy_classes(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Classes carrying the most records, from bounded-memory frequent-item summaries."""
    return E.approx_heavy_classes(star_from(spark, source_dir, warehouse))


def tagged_star_from(spark: SparkSession, source_dir: str) -> Star:
    """The star whose fact rows carry ``row_tag``, the identity of their raw attendance row
    (a hash of the file's place in the table and the row's position in it)."""
    folder = source_dir.rstrip("/")
    raw = raw_sources(spark, folder)
    arrival = read_arrival_ordered(spark, folder, "raw_attendance")
    # A copy of the folder elsewhere keeps its tags.
    place = F.substring_index("arrival_file", "raw_attendance.parquet", -1)
    tagged = spread_narrow_input(arrival.select(
        *RAW_COLUMNS["raw_attendance"], F.xxhash64(place, "arrival_row").alias("row_tag")
    ))
    clean = S.clean_tables(raw)
    clean = S.Clean(clean.teachers, clean.semesters, C.attendance_clean(tagged, keep=("row_tag",)),
                    clean.students, clean.classes)
    return S.build_star(clean, keep=("row_tag",))


def grade_history_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of the grade history, each row kept with probability ``fraction``."""
    return E.grade_history_sample(tagged_star_from(spark, source_dir), fraction, seed)


def student_class_components(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Groups of students connected through shared classes."""
    return E.student_class_components(star_from(spark, source_dir, warehouse))


# Models ------------------------------------------------------------------------

def student_grade_clusters(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Performance segments of students from their per-subject grade profiles (k-means)."""
    return M.student_grade_clusters(star_from(spark, source_dir, warehouse))


def at_risk_classifier(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Probability that each student's coming semester mean falls below the passing grade."""
    return M.at_risk_classifier(star_from(spark, source_dir, warehouse))


def next_semester_grade_forecast(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Forecast of each student's mean grade in the coming semester."""
    return M.next_semester_grade_forecast(star_from(spark, source_dir, warehouse))
