import dataclasses

from edge import edge_raw, write_raw_folder
from schoolstar import jobs
from schoolstar.plans import quality as Q
from schoolstar.plans import star as S


def test_cast_counts(spark):
    rows = {(r.table_name, r.column_name): (r.num_rows, r.num_blank, r.num_invalid)
            for r in Q.validate_casts(edge_raw(spark)).collect()}
    assert rows[("raw_attendance", "grade")] == (8, 0, 1)
    assert rows[("raw_attendance", "attendance_date")] == (8, 0, 1)
    assert rows[("raw_semesters", "start_datetime")] == (5, 0, 1)
    assert rows[("raw_teachers", "hire_date")] == (2, 0, 1)
    assert rows[("raw_students", "grade_level")] == (4, 0, 1)
    assert len(rows) == 12


def test_references(spark):
    rows = {(r.relation, r.key_value): r.num_rows for r in Q.validate_references(edge_raw(spark)).collect()}
    # '007' reads as 7 and no student is written '7'; class 99 and teacher T9 are unknown.
    assert rows == {("attendance_student", "7"): 1, ("attendance_class", "99"): 1, ("class_teacher", "T9"): 1}


def test_period_coverage(spark):
    clean = S.clean_tables(edge_raw(spark))
    rows = {(str(r.date_value) if r.date_value else None): (r.num_periods, r.num_rows)
            for r in Q.validate_period_coverage(clean).collect()}
    assert rows == {None: (0, 1), "2024-06-20": (2, 1), "2024-08-01": (0, 1)}


def test_quarantine_and_duplicates(spark):
    raw = edge_raw(spark)
    held = {r.attendance_id: r.failed_columns for r in Q.attendance_quarantine(raw.attendance).collect()}
    assert held == {"3": ["grade"], "8": ["attendance_date"]}
    doubled = raw.attendance.unionByName(raw.attendance.limit(0)).unionByName(
        raw.attendance.where("attendance_id = '1'")
    )
    dups = [tuple(r) for r in Q.attendance_exact_duplicates(doubled).collect()]
    assert dups == [("1", "1", "1", "2024-01-10", "80", 2)]


def test_report_has_no_zero_rows(spark):
    raw = edge_raw(spark)
    report = {(r.check_name, r.subject): r.num_findings for r in Q.data_quality_report(raw, S.clean_tables(raw)).collect()}
    assert all(v > 0 for v in report.values())
    assert report[("uncovered_dates", "raw_attendance.attendance_date")] == 2
    assert report[("overlapping_dates", "raw_attendance.attendance_date")] == 1
    assert report[("missing_references", "attendance_class")] == 1
    assert ("repeated_rows", "raw_attendance") not in report


def test_one_scan_counts_what_the_single_checks_count(spark, scratch):
    raw = edge_raw(spark)
    raw = dataclasses.replace(raw, attendance=raw.attendance.unionByName(raw.attendance.where("attendance_id IN ('1', '3')")))
    clean = S.clean_tables(raw)
    report = {(r.check_name, r.subject): r.num_findings for r in Q.data_quality_report(raw, clean).collect()}
    want = {("invalid_values", f"{r.table_name}.{r.column_name}"): r.num_invalid for r in Q.validate_casts(raw).collect() if r.num_invalid}
    for r in Q.validate_references(raw).collect():
        key = ("missing_references", r.relation)
        want[key] = want.get(key, 0) + r.num_rows
    want["repeated_rows", "raw_attendance"] = sum(r.num_copies - 1 for r in Q.attendance_exact_duplicates(raw.attendance).collect())
    assert {k: v for k, v in report.items() if k[0] in {"invalid_values", "missing_references", "repeated_rows"}} == want
    assert want["repeated_rows", "raw_attendance"] == 2
    repeated = sum(r.num_rows for r in Q.validate_unique_keys(raw).where("table_name = 'raw_attendance'").collect())
    assert report["repeated_keys", "raw_attendance.attendance_id"] == repeated >= 4
    profile = Q.attendance_profile(spark.read.schema(raw.attendance.schema).csv(scratch))
    assert profile._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_report_lies_beside_the_loaded_tables(spark, scratch):
    folder, warehouse = write_raw_folder(spark, f"{scratch}/raw"), f"{scratch}/wh"
    report = jobs.data_quality_report(spark, folder, warehouse=warehouse)
    assert report.count() > 0 and all(f"{warehouse}/quality/" in path for path in report.inputFiles())
