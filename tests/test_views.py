import pytest

from edge import edge_raw
from schoolstar.plans import star as S
from schoolstar.plans import views as V


@pytest.fixture(scope="module")
def star(spark):
    return S.star_from_raw(edge_raw(spark))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_grade_history(star):
    rows = [(r.student_id, r.semester_name, r.grade) for r in V.vw_student_grade_history(star).collect()]
    assert rows == [("1", "Spring", 80), ("1", "Spring", 90), ("1", "Summer", 90), ("10", "Fall", 70), ("2", "Spring", None)]


def test_avg_by_class(star):
    rows = [(r.class_id, r.semester_name, r.avg_grade, r.num_records) for r in V.vw_avg_grade_by_class(star).collect()]
    assert rows == [("2", "Fall", 70.0, 1), ("1", "Spring", pytest.approx(230 / 3), 4), ("1", "Summer", 90.0, 1)]


def test_avg_by_gender_and_nationality(star):
    assert _rows(V.vw_avg_grade_by_gender(star)) == [(None, 70.0, 1), ("F", 90.0, 4), ("M", 45.0, 3)]
    assert _rows(V.vw_avg_grade_by_nationality(star)) == [("PT", 90.0, 4), ("NG", 70.0, 1), ("CN", 45.0, 3)]


def test_trends_and_rankings(star):
    assert _rows(V.vw_grade_trends(star)) == [("Fall", 2024, 70.0, 1), ("Spring", 2024, 82.5, 5), ("Summer", 2024, 90.0, 1)]
    ranking = [(r.semester_name, r.student_id, r.avg_grade) for r in V.vw_student_ranking(star).collect()]
    assert ranking == [("Fall", "10", 70.0), ("Spring", "1", 90.0), ("Spring", "2", None), ("Summer", "1", 90.0)]
    assert V.vw_student_ranking(star).columns == ["student_id", "first_name", "last_name", "semester_name", "year", "avg_grade"]
    classes = [(r.class_id, r.avg_grade, r.num_records) for r in V.vw_class_ranking(star).collect()]
    assert classes == [("1", 80.0, 5), ("2", 55.0, 2), ("3", 50.0, 1)]


def test_daily_grades(star):
    rows = [(str(r.date_value), r.avg_grade, r.num_records) for r in V.vw_daily_grades(star).collect()]
    assert rows == [("2024-01-10", 80.0, 1), ("2024-03-05", 80.0, 3), ("2024-06-20", 90.0, 2),
                    ("2024-08-01", 50.0, 1), ("2025-01-05", 70.0, 1)]


def test_teacher_performance(star):
    assert [(r.teacher_id, r.avg_grade, r.num_records) for r in V.teacher_performance(star).collect()] == [("T1", 74.0, 6)]


def test_views_aggregate_below_the_joins(star):
    plan = V.vw_avg_grade_by_class(star)._jdf.queryExecution().optimizedPlan().toString()
    # The fact is reduced per key before any dimension is joined.
    assert plan.count("Aggregate") >= 2
