"""Roll calls, late arrivals, corrections and teacher comparison, on rows made up for the tests."""

from datetime import date

import pytest
from pyspark.sql import types as T

from schoolstar.plans import reports as R
from schoolstar.plans import roll_call as RC
from schoolstar.plans import sql_warehouse as SW
from schoolstar.plans import star as S
from schoolstar.plans.arrivals import attendance_late_arrivals
from schoolstar.plans.clean import attendance_clean
from schoolstar.sources.raw import ROLL_CALL_COLUMNS, RawSources, raw_schema
from tests.edge import edge_raw

MARKS = [
    ("student_id", "class_id", "school_date", "status", "recorded_at"),
    ("1", "1", "2024-03-05", "absent", "2024-03-05T09:00:00"),
    ("01", " 1", "2024-03-05", " Excused ", "2024-03-09T09:00:00"),
    ("1", "1", "2024-03-06", "PRESENT", None),
    ("1", "1", "2024-06-20", "present", "2024-06-20T09:00:00"),
    ("1", "1", "2024-06-20", "absent", "2024-06-20T09:00:00"),
    ("2", "1", "2024-03-05", "present", "2024-03-05T09:00:00"),
    ("2", "1", "2024-03-06", "sick", "2024-03-06T09:00:00"),
    ("2", "88", "2024-03-05", "absent", "2024-03-05T09:00:00"),
    ("2", "1", "2030-01-01", "absent", "2030-01-01T09:00:00"),
    (None, "1", "2024-03-05", "absent", "2024-03-05T09:00:00"),
]


def roll_call(spark, rows):
    return spark.createDataFrame(rows, T.StructType([T.StructField(c, T.StringType()) for c in ROLL_CALL_COLUMNS]))


def arrivals(spark, rows):
    schema = T.StructType([*raw_schema("raw_attendance").fields, T.StructField("arrival_file", T.StringType()), T.StructField("arrival_row", T.LongType())])
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def star(spark):
    return S.star_from_raw(edge_raw(spark))


def test_last_entered_mark_counts_and_ties_go_to_absent(spark):
    found = {(r.student_id, r.class_id, str(r.school_date)): r.status for r in RC.current_marks(roll_call(spark, MARKS)).collect()}
    assert found == {
        (1, 1, "2024-03-05"): "excused", (1, 1, "2024-03-06"): "present", (1, 1, "2024-06-20"): "absent",
        (2, 1, "2024-03-05"): "present", (2, 88, "2024-03-05"): "absent", (2, 1, "2030-01-01"): "absent",
    }


def test_class_rates_count_a_day_in_two_terms_for_both(spark, star):
    marks = RC.current_marks(roll_call(spark, MARKS))
    twice = star.classes.df.unionByName(star.classes.df)
    found = RC.class_attendance_rates(marks, twice, star.semesters.df).collect()
    assert sorted(map(tuple, found)) == [
        ("1", "Algebra", "Spring", 2024, 2, 4, 1, 1, 0.5),
        ("1", "Algebra", "Summer", 2024, 1, 1, 1, 0, 0.0),
    ]


def test_chronic_absence_stands_beside_the_mean_grade(spark, star):
    marks = RC.current_marks(roll_call(spark, MARKS))
    found = RC.chronic_absence_students(marks, star, 0.5).collect()
    assert sorted(map(tuple, found), key=repr) == [
        ("1", "Spring", 2024, 3, 1, 1, 2 / 3, 90.0),
        ("1", "Summer", 2024, 1, 1, 0, 1.0, 90.0),
        ("2", "Spring", 2024, 2, 1, 0, 0.5, None),
    ]
    assert RC.chronic_absence_students(marks.limit(0), star).count() == 0


def late_by_hand(rows):
    latest, out = None, []
    for number, row in enumerate(rows, 1):
        day = row.attendance_date
        if day and latest and day < latest:
            out.append((number, row.attendance_id, day, latest, (latest - day).days))
        latest = max(filter(None, [latest, day]), default=None)
    return out


@pytest.mark.parametrize("block", [1, 3, 100])
def test_late_arrivals_equal_a_walk_through_all_rows(spark, block):
    days = ["2024-01-05", "n/a", "2024-01-03", "2024-01-09", None, "2024-01-09", "2024-01-04", "2024-1-8", "2024-01-10", "2024-01-01"]
    rows = [(str(i), "1", "1", d, "70", "a" if i < 6 else "b", i if i < 6 else i - 6) for i, d in enumerate(days)]
    raw = arrivals(spark, rows)
    expected = late_by_hand(attendance_clean(raw, keep=("arrival_file", "arrival_row")).orderBy("arrival_file", "arrival_row").collect())
    found = attendance_late_arrivals(raw, block).orderBy("arrival_number")
    assert [tuple(r) for r in found.drop("student_id", "class_id").collect()] == expected
    assert len(expected) == 4


def test_teachers_are_compared_on_the_same_students(spark):
    raw = edge_raw(spark)
    graded = [
        ("1", "1", "1", "2024-03-05", "80"), ("2", "1", "1", "2024-03-06", "90"), ("3", "1", "2", "2024-03-06", "60"),
        ("4", "2", "3", "2024-03-06", "50"), ("5", "10", "1", "2024-03-06", "70"), ("6", "10", "2", "2024-03-06", "90"),
        ("7", "10", "2", "2024-03-06", "absent"),
    ]
    attendance = spark.createDataFrame(graded, raw_schema("raw_attendance"))
    star = S.star_from_raw(RawSources(raw.teachers.unionByName(raw.teachers), raw.semesters, attendance, raw.students, raw.classes))
    # Student 2 has one teacher only; the teacher of class 2 is unknown and gets no row.
    assert [tuple(r) for r in R.teacher_value_added(star).collect()] == [("T1", 80.0, 70.0, 3, 2)]


def write_drops(raw, folder):
    folders = {name: f"{folder}/{name}" for name in raw.by_name()}
    for name, df in raw.by_name().items():
        df.write.option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folders[name])
    return folders


def test_published_names_follow_the_newest_drops_and_open_again(spark, scratch):
    raw = edge_raw(spark)
    warehouse = f"{scratch}/my warehouse"
    first = SW.publish_sql_warehouse(spark, write_drops(raw, f"{scratch}/a"), warehouse)
    counts = {r.object_name: (r.object_type, r.num_rows) for r in first.collect()}
    assert len(counts) == 24 and counts["raw_attendance"] == ("table", 8) and counts["fact_attendance"] == ("table", 9)
    fewer = RawSources(raw.teachers, raw.semesters, raw.attendance.where("attendance_id = '1'"), raw.students, raw.classes)
    SW.publish_sql_warehouse(spark, write_drops(fewer, f"{scratch}/b"), warehouse)
    assert spark.sql("SELECT num_records FROM vw_daily_grades").collect() == [(1,)]
    later = spark.newSession()
    assert SW.open_sql_warehouse(later, warehouse).count() == 24
    assert later.sql("SELECT * FROM fact_attendance").count() == 1
    assert later.table("vw_daily_grades").count() == 1
