"""Data-quality checks of a raw load.

The clean layer never drops a row, so faults travel silently into the star:
a value that does not type becomes NULL, a repeated natural key multiplies
facts, an orphan id leaves a fact without a key (and the views drop it), a
date in no semester or in several loses or multiplies facts, and a re-sent
row counts twice. Each check below reports one of these as a small table.

All checks are aggregations with map-side combining; referential checks first
reduce the child rows to distinct ids with counts, so the anti-join only
sees one row per id, however hot an id is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstar.functions.readings import as_key_text, is_blank, read_date, read_datetime_date, read_int
from schoolstar.operators.lookups import maybe_broadcast
from schoolstar.plans.clean import typed_failures
from schoolstar.plans.star import Clean
from schoolstar.sources.raw import RawSources

# The typed raw columns and the reading each uses.
TYPED_COLUMNS: list[tuple[str, str, str]] = [
    ("raw_teachers", "hire_date", "date"),
    ("raw_semesters", "start_datetime", "datetime"),
    ("raw_semesters", "end_datetime", "datetime"),
    ("raw_semesters", "year", "int"),
    ("raw_attendance", "attendance_id", "int"),
    ("raw_attendance", "student_id", "int"),
    ("raw_attendance", "class_id", "int"),
    ("raw_attendance", "attendance_date", "date"),
    ("raw_attendance", "grade", "int"),
    ("raw_students", "birthdate", "date"),
    ("raw_students", "grade_level", "int"),
    ("raw_classes", "grade_level", "int"),
]

_READINGS = {"int": read_int, "date": read_date, "datetime": read_datetime_date}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def validate_casts(raw: RawSources, without: str = "") -> DataFrame:
    """Per typed raw column: rows, blank values, and non-blank values that type to NULL.

    One aggregation pass per table covers all its typed columns; table ``without`` is left out.
    """
    tables = raw.by_name()
    frames = []
    for table in dict.fromkeys(t for t, _, _ in TYPED_COLUMNS if t != without):
        cols = [(c, kind) for t, c, kind in TYPED_COLUMNS if t == table]
        aggs: list[Column] = [F.count(F.lit(1)).alias("num_rows")]
        for c, kind in cols:
            blank = is_blank(c)
            aggs.append(F.count_if(blank).alias(f"b_{c}"))
            aggs.append(F.count_if(~blank & _READINGS[kind](c).isNull()).alias(f"i_{c}"))
        counts = tables[table].agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"b_{c}").alias("num_blank"), F.col(f"i_{c}").alias("num_invalid"))
            for c, _ in cols
        ])).alias("s")
        frames.append(counts.select(F.lit(table).alias("table_name"), "num_rows", stacked).select(
            "table_name", "s.column_name", "num_rows", "s.num_blank", "s.num_invalid"
        ))
    return _union(frames).orderBy("table_name", "column_name")


def validate_unique_keys(raw: RawSources, without: str = "") -> DataFrame:
    """Natural keys held by more than one row: as written, and attendance ids by integer reading; table ``without`` is left out."""
    keys = [
        ("raw_students", raw.students, F.col("student_id")),
        ("raw_teachers", raw.teachers, F.col("teacher_id")),
        ("raw_classes", raw.classes, F.col("class_id")),
        ("raw_semesters", raw.semesters, F.col("semester_id")),
        ("raw_attendance", raw.attendance, as_key_text(read_int("attendance_id"))),
    ]
    frames = [
        df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("num_rows"))
        .where(F.col("num_rows") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "num_rows")
        for name, df, key in keys if name != without
    ]
    return _union(frames).orderBy("table_name", F.col("key_value").asc_nulls_first())


def _counted(keys: DataFrame) -> DataFrame:
    return keys.groupBy("key_value").agg(F.count(F.lit(1)).alias("num_rows"))


def _orphans(relation: str, counted: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Child key values (with row counts) that no parent id equals; NULL never has a parent."""
    parents = parent_ids.where(F.col("parent_id").isNotNull()).distinct()
    missing = counted.join(parents, counted["key_value"] == parents["parent_id"], "left_anti")
    return missing.select(F.lit(relation).alias("relation"), "key_value", "num_rows")


def validate_references(raw: RawSources, students_of: DataFrame | None = None, classes_of: DataFrame | None = None) -> DataFrame:
    """Child ids without a parent row, per relation, with the child rows carrying them.

    ``students_of`` and ``classes_of`` are the attendance rows per student and class, if already counted.
    """
    if students_of is None:
        students_of = _counted(raw.attendance.select(as_key_text(read_int("student_id")).alias("key_value")))
    if classes_of is None:
        classes_of = _counted(raw.attendance.select(as_key_text(read_int("class_id")).alias("key_value")))
    students = raw.students.select(F.col("student_id").alias("parent_id"))
    classes = raw.classes.select(F.col("class_id").alias("parent_id"))
    teachers = raw.teachers.select(F.col("teacher_id").alias("parent_id"))
    frames = [
        _orphans("attendance_student", students_of, students),
        _orphans("attendance_class", classes_of, classes),
        _orphans("class_teacher", _counted(raw.classes.select(F.col("teacher_id").alias("key_value"))), teachers),
    ]
    return _union(frames).orderBy("relation", F.col("key_value").asc_nulls_first())


def period_counts(clean: Clean, per_date: DataFrame | None = None) -> DataFrame:
    """Per distinct attendance date (NULL included): holding semester rows and attendance rows.

    Dates are reduced first, so the range join only sees the calendar;
    ``per_date`` are the attendance rows per date, if already counted.
    """
    if per_date is None:
        per_date = clean.attendance.groupBy(F.col("attendance_date").alias("date_value")).agg(F.count(F.lit(1)).alias("num_rows"))
    periods = clean.semesters.select("start_date", "end_date").where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    )
    matched = per_date.join(
        maybe_broadcast(periods, periods.count()),
        (F.col("date_value") >= F.col("start_date")) & (F.col("date_value") <= F.col("end_date")),
        "left",
    )
    return matched.groupBy("date_value", "num_rows").agg(F.count("start_date").alias("num_periods"))


def validate_period_coverage(clean: Clean) -> DataFrame:
    """Attendance dates in no semester or in several, with their attendance rows."""
    counts = period_counts(clean).where(F.col("num_periods") != 1)
    return counts.select("date_value", "num_periods", "num_rows").orderBy(F.col("date_value").asc_nulls_first())


def attendance_with_failures(raw_attendance: DataFrame) -> DataFrame:
    """Raw attendance with ``failed_columns``: the columns whose typed value is NULL."""
    return raw_attendance.select(*raw_attendance.columns, typed_failures(raw_attendance).alias("failed_columns"))


def attendance_quarantine(raw_attendance: DataFrame) -> DataFrame:
    """Raw attendance rows held back because at least one column does not type."""
    tagged = attendance_with_failures(raw_attendance)
    return tagged.where(F.size("failed_columns") > 0)


def attendance_exact_duplicates(raw_attendance: DataFrame) -> DataFrame:
    """Raw attendance rows delivered more than once with identical text, with their copies."""
    cols = ["attendance_id", "student_id", "class_id", "attendance_date", "grade"]
    return (
        raw_attendance.groupBy(*cols).agg(F.count(F.lit(1)).alias("num_copies"))
        .where(F.col("num_copies") >= 2)
        .orderBy(F.desc("num_copies"), *[F.col(c).asc_nulls_first() for c in cols])
    )


def attendance_profile(raw_attendance: DataFrame) -> DataFrame:
    """Everything the checks count about attendance, from one scan: (kind, key, num_rows).

    Copies of a row are counted first, as written; the rest is counted from the distinct rows.

    ``kind`` is ``row`` (the whole text of a row) or ``id``, both only where
    repeated, ``student``, ``class``, ``date``, or ``casts``: which columns are
    blank (b), unreadable (i) or fine (o), in the order of TYPED_COLUMNS.
    """
    flags = [
        F.when(is_blank(c), "b").when(_READINGS[kind](c).isNull(), "i").otherwise("o")
        for table, c, kind in TYPED_COLUMNS if table == "raw_attendance"
    ]
    kinds = {
        "row": F.when(F.col("copies") > 1, F.to_json(F.struct(*raw_attendance.columns))), "id": as_key_text(read_int("attendance_id")),
        "student": as_key_text(read_int("student_id")), "class": as_key_text(read_int("class_id")),
        "date": read_date("attendance_date").cast("string"), "casts": F.concat(*flags),
    }
    distinct = raw_attendance.groupBy(*raw_attendance.columns).agg(F.count(F.lit(1)).alias("copies"))
    names = [f"k_{kind}" for kind in kinds]
    read = distinct.select("copies", *(column.alias(name) for name, column in zip(names, kinds.values(), strict=True)))
    counted = read.groupingSets([[name] for name in names], *names).agg(
        F.grouping_id().alias("absent"), F.sum("copies").alias("num_rows")
    )
    # Each group has one of the keys; the bits of the others say that they are absent.
    every = (1 << len(names)) - 1
    kind = F.coalesce(*(F.when(F.col("absent") == every - (1 << (len(names) - 1 - i)), kind) for i, kind in enumerate(kinds)))
    profile = counted.select(kind.alias("kind"), F.coalesce(*names).alias("key"), "num_rows")
    once = (F.col("kind") == "row") & F.col("key").isNull()
    return profile.where(~once & (~F.col("kind").isin("row", "id") | (F.col("num_rows") > 1)))


def data_quality_report(raw: RawSources, clean: Clean, profile: DataFrame | None = None) -> DataFrame:
    """All findings of a load as (check_name, subject, num_findings), zero counts left out.

    Give the :func:`attendance_profile` as ``profile`` once it is stored: attendance is then scanned once for all checks.
    """
    profile = attendance_profile(raw.attendance) if profile is None else profile

    def of(kind: str, key: str = "key_value") -> DataFrame:
        return profile.where(F.col("kind") == kind).select(F.col("key").alias(key), "num_rows")

    columns = [c for table, c, _ in TYPED_COLUMNS if table == "raw_attendance"]
    unreadable = F.explode(F.filter(F.array(*(
        F.when(F.substring("key_value", i + 1, 1) == "i", c) for i, c in enumerate(columns)
    )), lambda c: c.isNotNull()))
    of_attendance = of("casts").select(unreadable.alias("column_name"), "num_rows").groupBy("column_name").agg(F.sum("num_rows").alias("num_invalid"))
    others = validate_casts(raw, without="raw_attendance").select("table_name", "column_name", "num_invalid")
    casts = others.unionByName(of_attendance.withColumn("table_name", F.lit("raw_attendance"))).select(
        F.lit("invalid_values").alias("check_name"),
        F.concat_ws(".", "table_name", "column_name").alias("subject"),
        F.col("num_invalid").alias("num_findings"),
    )
    key_columns = {
        "raw_students": "student_id", "raw_teachers": "teacher_id", "raw_classes": "class_id",
        "raw_semesters": "semester_id", "raw_attendance": "attendance_id",
    }
    key_subject = F.create_map(*[x for t, c in key_columns.items() for x in (F.lit(t), F.lit(f"{t}.{c}"))])
    repeated = validate_unique_keys(raw, without="raw_attendance").unionByName(of("id").withColumn("table_name", F.lit("raw_attendance")))
    keys = repeated.groupBy("table_name").agg(F.sum("num_rows").alias("num_findings")).select(
        F.lit("repeated_keys").alias("check_name"), key_subject[F.col("table_name")].alias("subject"), "num_findings"
    )
    refs = validate_references(raw, of("student"), of("class")).groupBy("relation").agg(F.sum("num_rows").alias("num_findings")).select(
        F.lit("missing_references").alias("check_name"), F.col("relation").alias("subject"), "num_findings"
    )
    per_date = of("date", "date_value").withColumn("date_value", F.col("date_value").cast("date"))
    periods = period_counts(clean, per_date).agg(
        F.sum(F.when(F.col("num_periods") == 0, F.col("num_rows"))).alias("uncovered"),
        F.sum(F.when(F.col("num_periods") > 1, F.col("num_rows"))).alias("overlapping"),
    )
    dates = periods.select(F.explode(F.array(
        F.struct(F.lit("uncovered_dates").alias("check_name"), F.col("uncovered").alias("num_findings")),
        F.struct(F.lit("overlapping_dates").alias("check_name"), F.col("overlapping").alias("num_findings")),
    )).alias("s")).select(
        "s.check_name", F.lit("raw_attendance.attendance_date").alias("subject"), "s.num_findings"
    )
    repeats = of("row").agg(F.sum(F.col("num_rows") - 1).alias("num_findings")).select(
        F.lit("repeated_rows").alias("check_name"), F.lit("raw_attendance").alias("subject"), "num_findings"
    )
    report = _union([casts, keys, refs, dates, repeats]).select(
        "check_name", "subject", F.col("num_findings").cast("long").alias("num_findings")
    )
    return report.where(F.col("num_findings") > 0).orderBy("check_name", "subject")
