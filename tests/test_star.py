import datetime

from pyspark.sql import functions as F

from edge import FACT, edge_raw
from schoolstar.operators.keys import with_dense_key
from schoolstar.plans import star as S


def _star(spark):
    return S.star_from_raw(edge_raw(spark))


def test_clean_keeps_every_row(spark):
    clean = S.clean_tables(edge_raw(spark))
    assert clean.attendance.count() == 8
    assert [r.grade for r in clean.attendance.orderBy("attendance_id").collect()] == [80, 90, None, 70, 60, 50, 100, 40]
    sem = {r.semester_id: (r.start_date, r.end_date) for r in clean.semesters.collect()}
    assert sem["3"] == (datetime.date(2024, 9, 1), datetime.date(2025, 1, 5))
    assert sem["4"] == (None, datetime.date(2024, 8, 31))
    students = {r.student_id: (r.birthdate, r.grade_level) for r in clean.students.collect()}
    assert students["2"] == (None, 8) and students["10"] == (datetime.date(2009, 11, 20), None)


def test_dimension_keys_follow_binary_text_order(spark):
    star = _star(spark)
    keys = {r.student_id: r.student_key for r in star.students.df.collect()}
    assert keys == {"007": 1, "1": 2, "10": 3, "2": 4}
    dates = [(r.date_key, r.date_value, r.day_of_week) for r in star.dates.df.orderBy("date_key").collect()]
    assert dates[0] == (1, None, None)
    assert dates[1] == (2, datetime.date(2024, 1, 10), "Wednesday")
    assert [d[0] for d in dates] == [1, 2, 3, 4, 5, 6]
    teachers = star.teachers.df.columns
    assert teachers == ["teacher_key", "teacher_id", "first_name", "last_name", "gender", "nationality", "subject", "hire_date"]


def test_fact_of_edge_school(spark):
    fact = [tuple(r) for r in _star(spark).fact.collect()]
    assert sorted(fact, key=repr) == sorted(FACT, key=repr)


def test_fact_keeps_repeated_rows_and_multiplies_repeated_ids(spark):
    raw = edge_raw(spark)
    more_students = raw.students.unionByName(raw.students.where(F.col("student_id") == "1"))
    more_attendance = raw.attendance.unionByName(raw.attendance.where(F.col("attendance_id") == "1"))
    star = S.star_from_raw(type(raw)(raw.teachers, raw.semesters, more_attendance, more_students, raw.classes))
    rows = star.fact.where(F.col("attendance_id") == 1).collect()
    # Two copies of the raw row, each matching two student rows.
    assert len(rows) == 4
    assert sorted(r.student_key for r in rows) == [2, 2, 3, 3]


def test_range_numbering_equals_single_task_numbering(spark):
    rows = [(f"{i % 37}", f"n{i % 5}", i % 3) for i in range(500)] + [(None, "x", 1)] * 40 + [("7", "same", 2)] * 170
    df = spark.createDataFrame(rows, "id string, name string, v int")
    order = ["id", "name", "v"]
    single = with_dense_key(df, "k", order).df
    ranged = with_dense_key(df, "k", order, rows_per_partition=60).df
    a = sorted(tuple(r) for r in single.collect())
    b = sorted(tuple(r) for r in ranged.collect())
    assert [r[0] for r in b] == list(range(1, len(rows) + 1))
    assert a == b


def test_fact_plan_has_no_nested_loop_over_facts_and_no_python(spark):
    plan = _star(spark).fact._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # The only nested-loop join is between distinct dates and semesters.
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "LeftOuter" in line


def test_calendar_equals_comparing_each_date_with_each_semester(spark):
    star = _star(spark)
    found = S.date_semester_calendar(star.dates, star.semesters).df.select("date_value", "semester_key").collect()
    semesters = [r for r in star.semesters.df.collect() if r.start_date and r.end_date]
    expected = []
    for row in star.dates.df.collect():
        day = row.date_value
        keys = [s.semester_key for s in semesters if day and s.start_date <= day <= s.end_date]
        expected += [(day, key) for key in keys or [None]]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert len(expected) == 7
