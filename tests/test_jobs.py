from pyspark.sql import functions as F

from schoolstar import jobs
from schoolstar import session as session_settings
from schoolstar.plans import warehouse as W


def test_quarantine_splits_every_row_once(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    held = jobs.attendance_quarantine(spark, folder, target=f"{scratch}/q")
    accepted_path = [p for p in held.inputFiles()][0].rsplit("/held_back/", 1)[0] + "/accepted"
    accepted = spark.read.parquet(accepted_path)
    raw = jobs.raw_sources(spark, folder).attendance
    assert accepted.count() + held.count() == raw.count()
    clean = jobs.attendance_clean(spark, folder)
    complete = clean.dropna()
    assert sorted(map(repr, accepted.collect())) == sorted(map(repr, complete.collect()))
    assert held.where(F.size("failed_columns") == 0).count() == 0


def test_rebuild_counts_equal_each_table_job(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    counts = {r.table_name: r.num_rows for r in jobs.warehouse_rebuild(spark, folder, f"{scratch}/wh").collect()}
    for name in W.WAREHOUSE_TABLES:
        assert counts[name] == getattr(jobs, name)(spark, folder).count(), name


def test_quality_report_is_stored(spark, data_root, scratch):
    report = jobs.data_quality_report(spark, f"{data_root}/odd", target=f"{scratch}/dq")
    assert all(f.startswith("file:") and "/dq/" in f for f in report.inputFiles())
    assert report.where(F.col("num_findings") <= 0).count() == 0
    assert {r.check_name for r in report.collect()} >= {"invalid_values", "repeated_keys", "missing_references"}


def test_jobs_bound_their_tasks_unless_the_session_names_sizes(spark):
    session = spark.newSession()
    files, rows = session_settings.TASK_BYTES
    session.conf.set(rows, "5000000")
    session_settings.bound_tasks(session)
    assert session.conf.get(files) == str(session_settings.TASK_BYTES[files]) and session.conf.get(rows) == "5000000"
