import csv
import dataclasses
import glob
import json

import pytest
from edge import write_raw_folder
from pyspark.sql.utils import AnalysisException
from schoolstar import jobs
from schoolstar.plans import warehouse as W
from schoolstar.plans.refresh import WarehouseLoader, reading, replaced_runs
from schoolstar.plans.views import VIEWS
from schoolstar.session import local_path
from schoolstar.sources.raw import RAW_TABLES, raw_sources_from_folder


def csv_text(value):
    return "" if value is None else str(value)


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_rebuild_twice_gives_same_tables(spark, scratch):
    folder = write_raw_folder(spark, f"{scratch}/raw")
    wh = f"{scratch}/wh"
    first = sorted(tuple(r) for r in jobs.warehouse_rebuild(spark, folder, wh).collect())
    run1 = W.current_run(spark, wh)
    fact1 = _sorted(W.read_table(spark, wh, "fact_attendance"))
    second = sorted(tuple(r) for r in jobs.warehouse_rebuild(spark, folder, wh).collect())
    assert first == second
    assert W.current_run(spark, wh) != run1
    assert _sorted(W.read_table(spark, wh, "fact_attendance")) == fact1
    assert dict(first)["fact_attendance"] == 9 and len(first) == 11


def test_unfinished_rebuild_is_never_read(spark, scratch):
    folder = write_raw_folder(spark, f"{scratch}/raw")
    wh = f"{scratch}/wh"
    jobs.warehouse_rebuild(spark, folder, wh)
    done = W.current_run(spark, wh)
    # A run that stopped before its manifest: tables written, no commit.
    spark.range(1).write.parquet(f"{wh}/runs/99999999999999-stopped/fact_attendance")
    assert W.current_run(spark, wh) == done


def test_publish_and_export_read_back(spark, scratch):
    folder = write_raw_folder(spark, f"{scratch}/raw")
    wh, out, js = f"{scratch}/wh", f"{scratch}/export", f"{scratch}/json"
    jobs.warehouse_rebuild(spark, folder, wh)
    published = dict((r.view_name, r.num_rows) for r in W.dashboard_views_publish(spark, wh).collect())
    assert published["vw_avg_grade_by_class"] == 3
    assert [r.class_id for r in spark.table("vw_class_ranking").collect()] == ["1", "2", "3"]
    exported = {(r.object_name, r.format): r.num_rows for r in W.dashboard_export(spark, wh, out).collect()}
    assert len(exported) == 38
    assert exported[("fact_attendance", "csv")] == exported[("fact_attendance", "parquet")] == 9
    lines = []
    for path in sorted(glob.glob(f"{local_path(out)}/*/csv/dim_students/part-*.csv")):
        with open(path, newline="") as f:
            lines += list(csv.reader(f))
    assert lines[0][:3] == ["student_key", "student_id", "first_name"]
    assert ["4", "2", "Bo", "Li, Jr"] == lines[4][:4]
    for name in VIEWS:
        # One file after the other holds the view in its order.
        paths = sorted(glob.glob(f"{local_path(out)}/*/csv/{name}/part-*.csv"))
        written = [line for path in paths for line in list(csv.DictReader(open(path, newline="")))]
        view = spark.table(name)
        assert [tuple(r.values()) for r in written] == [tuple(map(csv_text, r)) for r in view.collect()], name
    W.dashboard_json_export(spark, wh, js)
    objects = []
    for path in sorted(glob.glob(f"{local_path(js)}/*/vw_avg_grade_by_gender/part-*.json")):
        with open(path) as f:
            objects += [json.loads(line) for line in f]
    assert objects[0] == {"gender": None, "avg_grade": 70.0, "num_records": 1}
    assert len(glob.glob(f"{local_path(js)}/*/vw_student_grade_history")) == 1


def test_jobs_over_the_stored_star_equal_jobs_from_raw(spark, scratch):
    folder = write_raw_folder(spark, f"{scratch}/raw")
    wh = f"{scratch}/wh"
    jobs.warehouse_rebuild(spark, folder, wh)
    for name in ["vw_student_grade_history", "class_grade_spread", "student_semester_rank", "teacher_workload"]:
        stored = getattr(jobs, name)(spark, folder, warehouse=wh)
        fresh = getattr(jobs, name)(spark, folder)
        assert [tuple(r) for r in stored.collect()] == [tuple(r) for r in fresh.collect()], name


def doubled(spark, folder, target):
    """The raw tables of ``folder`` with attendance delivered twice."""
    write_raw_folder(spark, target)
    attendance = spark.read.parquet(f"{folder}/raw_attendance.parquet")
    attendance.unionByName(attendance).coalesce(1).write.mode("overwrite").parquet(f"{target}/raw_attendance.parquet")
    return target


def test_published_views_show_the_newest_load_of_any_session(spark, scratch):
    folder, warehouse = write_raw_folder(spark, f"{scratch}/raw"), f"{scratch}/my warehouse"
    jobs.warehouse_rebuild(spark, folder, warehouse)
    consumer = spark.newSession()
    jobs.dashboard_views_publish(consumer, folder, warehouse)
    before = consumer.table("vw_daily_grades").agg({"num_records": "sum"}).first()[0]
    jobs.warehouse_rebuild(spark, doubled(spark, folder, f"{scratch}/twice"), warehouse)
    assert consumer.table("vw_daily_grades").agg({"num_records": "sum"}).first()[0] == 2 * before
    for name in VIEWS:
        found, want = consumer.table(name), getattr(jobs, name)(spark, folder, warehouse=warehouse)
        assert found.dtypes == want.dtypes and list(map(tuple, found.collect())) == list(map(tuple, want.collect())), name
    # A run that stopped before its manifest.
    spark.range(1).write.parquet(W.table_folder(warehouse, "99999-stopped", "fact_attendance"))
    assert consumer.table("vw_daily_grades").agg({"num_records": "sum"}).first()[0] == 2 * before


def data_files(folder):
    return {path for path in glob.glob(f"{local_path(folder)}/tables/*/*/*.parquet")}


def test_loader_frees_replaced_loads_that_nobody_reads(spark, scratch):
    raw, warehouse = raw_sources_from_folder(spark, write_raw_folder(spark, f"{scratch}/raw")), f"{scratch}/wh"
    W.warehouse_rebuild(spark, raw, warehouse)
    foreign = data_files(warehouse)
    loader = WarehouseLoader(spark, warehouse, keep_seconds=0)
    loader.load(raw)
    first = data_files(warehouse) - foreign
    with reading(spark, warehouse) as star:
        loader.load(raw)
        assert first <= data_files(warehouse) and star.fact.count() == 9
        second = data_files(warehouse) - foreign - first
    assert len(loader.free_replaced()) == 1
    # Loads of others stay and are named.
    assert data_files(warehouse) == foreign | second and len(replaced_runs(spark, warehouse)) == 1
    broken = dataclasses.replace(raw, classes=raw.classes.drop("class_name"))
    with pytest.raises(AnalysisException):
        loader.load(broken)
    assert data_files(warehouse) == foreign | second and W.read_star(spark, warehouse).fact.count() == 9
    slow = WarehouseLoader(spark, warehouse, keep_seconds=60)
    slow.load(raw)
    slow.load(raw)
    assert slow.free_replaced() == []


def test_jobs_read_csv_drops_like_parquet(spark, scratch):
    folder, drops = write_raw_folder(spark, f"{scratch}/raw"), f"{scratch}/drops"
    for name in RAW_TABLES:
        writer = spark.read.parquet(f"{folder}/{name}.parquet").coalesce(1).write.option("escape", '"')
        writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{drops}/{name}.csv")
    for name in ["fact_attendance", "vw_student_grade_history", "data_quality_report", "attendance_late_arrivals"]:
        from_parquet, from_csv = (getattr(jobs, name)(spark, place) for place in (folder, drops))
        assert _sorted(from_parquet) == _sorted(from_csv), name
