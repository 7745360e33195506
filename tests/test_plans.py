"""Plan shapes the jobs rely on at scale, checked on the edge school."""

import pytest

from edge import edge_raw
from schoolstar.plans import estimates as E
from schoolstar.plans import quality as Q
from schoolstar.plans import reports as R
from schoolstar.plans import star as S
from schoolstar.plans import views as V

REPORTS = [
    "student_attendance_days", "student_longest_gap", "grade_histogram_by_semester", "class_grade_spread",
    "grade_level_performance", "nationality_semester_trend", "gender_nationality_rollup",
    "birth_year_performance", "student_report_card", "class_enrollment", "monthly_grade_trends",
    "weekday_grade_pattern", "daily_rolling_average", "student_running_average", "student_semester_rank",
    "class_semester_rank", "top_students_per_class", "student_semester_change", "class_semester_change",
    "teacher_semester_performance", "subject_performance", "teacher_tenure_performance", "teacher_workload",
    "at_risk_students", "semester_pass_rates",
]


@pytest.fixture(scope="module")
def star(spark):
    return S.star_from_raw(edge_raw(spark))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _check(plan, python_allowed=False):
    assert "CartesianProduct" not in plan
    if not python_allowed:
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            # Only range joins of distinct dates with semester bounds (made an inner
            # join by the optimizer where a view needs the semester key).
            assert "date" in line and "start" in line and "end" in line


@pytest.mark.parametrize("name", list(V.VIEWS) + ["teacher_performance"])
def test_view_plans(star, name):
    build = V.VIEWS.get(name) or getattr(V, name)
    _check(_plan(build(star)))


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans(star, name):
    _check(_plan(getattr(R, name)(star)))


def test_estimate_and_quality_plans(spark, star):
    for df in [E.approx_distinct_students_by_class(star), E.approx_grade_quantiles_by_semester(star)]:
        _check(_plan(df))
    heavy = _plan(E.approx_heavy_classes(star))
    _check(heavy, python_allowed=True)
    assert "MapInPandas" in heavy
    raw = edge_raw(spark)
    for df in [Q.validate_casts(raw), Q.validate_unique_keys(raw), Q.validate_references(raw),
               Q.data_quality_report(raw, S.clean_tables(raw))]:
        _check(_plan(df))


def test_attendance_profile_counts_copies_before_it_expands_rows(spark):
    plan = _plan(Q.attendance_profile(edge_raw(spark).attendance))
    assert "Exchange hashpartitioning(attendance_id" in plan[plan.index("Expand"):]
