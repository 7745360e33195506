"""Rebuild, publish and export the stored warehouse.

A rebuild writes the five clean tables as Parquet, reads them back (so the
raw text is parsed once and the surrogate keys are fixed before the fact
uses them), writes the five dimensions, then the fact, each as a new
partition of its stored table. The run's manifest (table name and rows
written) is written last and is the commit point: readers always take the
newest run that has a manifest, so a stopped rebuild never leaves a fact
beside dimension keys of another run, and simply running it again completes
a whole new set that replaces the previous one.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from schoolstar.operators.keys import Keyed
from schoolstar.plans import star as S
from schoolstar.plans.live_views import view_sql
from schoolstar.plans.views import VIEWS
from schoolstar.sources.raw import RawSources

CLEAN_TABLES = ["teachers_clean", "semesters_clean", "attendance_clean", "students_clean", "classes_clean"]
STAR_TABLES = ["dim_students", "dim_teachers", "dim_classes", "dim_semesters", "dim_date", "fact_attendance"]
WAREHOUSE_TABLES = CLEAN_TABLES + STAR_TABLES
MANIFEST = "_manifest"
RUNS, TABLES = "runs", "tables"


def table_folder(warehouse: str, run: str, name: str) -> str:
    """Where a run keeps one of its tables: a partition of the table's folder."""
    return f"{warehouse.rstrip('/')}/{TABLES}/{name}/run_name={run}"


def new_run(spark: SparkSession, warehouse: str) -> tuple[int, str]:
    """Number and name of the next rebuild."""
    number = (newest(spark, f"{warehouse.rstrip('/')}/{RUNS}") or (0, ""))[0] + 1
    return number, f"{number:09d}-{uuid.uuid4().hex[:8]}"


def _write_parquet(df: DataFrame, path: str) -> int:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def warehouse_rebuild(spark: SparkSession, raw: RawSources, warehouse: str, run: tuple[int, str] | None = None) -> DataFrame:
    """Full refresh of the warehouse at ``warehouse``, as ``run`` if given; returns rows written per table."""
    number, run_name = run or new_run(spark, warehouse)

    def folder(name: str) -> str:
        return table_folder(warehouse, run_name, name)

    counts: dict[str, int] = {}
    clean = S.clean_tables(raw)
    for name, df in clean.by_name().items():
        counts[name] = _write_parquet(df, folder(name))
    stored = S.Clean(**{n[: -len("_clean")]: spark.read.parquet(folder(n)) for n in CLEAN_TABLES})
    dims = {
        "dim_students": S.dim_students(stored.students),
        "dim_teachers": S.dim_teachers(stored.teachers),
        "dim_classes": S.dim_classes(stored.classes),
        "dim_semesters": S.dim_semesters(stored.semesters),
        "dim_date": S.dim_date(stored.attendance),
    }
    keyed: dict[str, Keyed] = {}
    for name, k in dims.items():
        counts[name] = _write_parquet(k.df, folder(name))
        keyed[name] = Keyed(spark.read.parquet(folder(name)), counts[name])
    fact = S.fact_attendance(
        stored.attendance, keyed["dim_students"], keyed["dim_classes"], keyed["dim_semesters"], keyed["dim_date"]
    )
    counts["fact_attendance"] = _write_parquet(fact, folder("fact_attendance"))
    written = commit(spark, f"{warehouse.rstrip('/')}/{RUNS}/{run_name}", number, run_name, [(n, counts[n]) for n in WAREHOUSE_TABLES])
    return written.select("table_name", "num_rows")


def commit(spark: SparkSession, folder: str, number: int, name: str, rows: list[tuple[str, int]]) -> DataFrame:
    """Write the manifest that makes ``folder`` complete, and read it back."""
    manifest = spark.createDataFrame(
        [(number, name, *row) for row in rows], "run_number long, run_name string, table_name string, num_rows long"
    )
    manifest.coalesce(1).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def newest(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Number and name of the newest complete run under ``folder``, None if there is none.

    Runs are numbered, so neither clocks nor the speed of two runs decide.
    """
    try:
        manifests = spark.read.parquet(f"{folder}/*/{MANIFEST}")
    except AnalysisException:
        return None
    last = manifests.agg(F.max(F.struct("run_number", "run_name")).alias("run")).first()["run"]
    return (last["run_number"], last["run_name"]) if last else None


def current_run(spark: SparkSession, warehouse: str) -> str:
    """The name of the newest run of ``warehouse`` whose manifest was written."""
    last = newest(spark, f"{warehouse.rstrip('/')}/{RUNS}")
    if last is None:
        raise FileNotFoundError(f"no complete rebuild under {warehouse}")
    return last[1]


def read_star(spark: SparkSession, warehouse: str, run: str | None = None) -> S.Star:
    """The star of ``run``, by default the newest complete rebuild."""
    run = run or current_run(spark, warehouse)
    manifest = spark.read.parquet(f"{warehouse.rstrip('/')}/{RUNS}/{run}/{MANIFEST}")
    counts = {r.table_name: r.num_rows for r in manifest.collect()}

    def keyed(name: str) -> Keyed:
        return Keyed(spark.read.parquet(table_folder(warehouse, run, name)), counts[name])

    return S.Star(
        students=keyed("dim_students"), teachers=keyed("dim_teachers"), classes=keyed("dim_classes"),
        semesters=keyed("dim_semesters"), dates=keyed("dim_date"),
        fact=spark.read.parquet(table_folder(warehouse, run, "fact_attendance")),
    )


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """One stored table of the newest complete rebuild."""
    return spark.read.parquet(table_folder(warehouse, current_run(spark, warehouse), name))


def dashboard_views_publish(spark: SparkSession, warehouse: str) -> DataFrame:
    """Create or replace the eight views for SQL consumers of this session.

    Each read of a view finds the newest complete rebuild, whichever session
    or cluster made it, and keeps the view's row order. Returns the rows a
    consumer reads from each view.
    """
    current_run(spark, warehouse)
    root = warehouse.rstrip("/")
    for name in VIEWS:
        text = view_sql(name, f"{root}/{TABLES}", f"{root}/{RUNS}/*/{MANIFEST}")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return view_sizes(spark)


def view_sizes(spark: SparkSession) -> DataFrame:
    """The rows that this session reads from each published view."""
    return spark.createDataFrame([(name, spark.table(name).count()) for name in VIEWS], "view_name string, num_rows bigint")


def _csv_writer(df: DataFrame):
    return (
        df.write
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def in_stored_order(stored: DataFrame) -> DataFrame:
    """A table read from Parquet in the order in which it was written."""
    place = stored.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    return place.orderBy("__file", "__row").drop("__file", "__row")


def new_export_folder(target: str) -> str:
    """A new folder under ``target`` for one run of a job; earlier folders are left in place."""
    return f"{target.rstrip('/')}/{datetime.now(UTC):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def new_export(spark: SparkSession, target: str) -> tuple[int, str]:
    """Number and name of the next export under ``target``; once complete, it replaces earlier ones."""
    number = (newest(spark, target.rstrip("/")) or (0, ""))[0] + 1
    return number, f"{number:09d}-{uuid.uuid4().hex[:8]}"


def current_export(spark: SparkSession, target: str) -> str:
    """The folder of the newest complete export under ``target``."""
    last = newest(spark, target.rstrip("/"))
    if last is None:
        raise FileNotFoundError(f"no complete export under {target}")
    return f"{target.rstrip('/')}/{last[1]}"


def dashboard_export(spark: SparkSession, warehouse: str, target: str) -> DataFrame:
    """Write every stored table and view as Parquet and as CSV with a header.

    One folder per object and format (``<run>/parquet/<name>``,
    ``<run>/csv/<name>``) in a new run folder under ``target``, which
    replaces earlier exports for readers of the newest run. Returns the data
    rows written per object and format, counted from the written files.
    """
    run = current_run(spark, warehouse)
    star = read_star(spark, warehouse, run)
    objects: dict[str, DataFrame] = {n: spark.read.parquet(table_folder(warehouse, run, n)) for n in WAREHOUSE_TABLES}
    objects.update({n: build(star) for n, build in VIEWS.items()})
    rows = []
    number, export = new_export(spark, target)
    root = f"{target.rstrip('/')}/{export}"
    for name, df in objects.items():
        parquet_path, csv_path = f"{root}/parquet/{name}", f"{root}/csv/{name}"
        df.write.parquet(parquet_path)
        stored = spark.read.parquet(parquet_path)
        rows.append((name, "parquet", stored.count()))
        # A view's query runs once: its CSV comes from the stored rows, in their order.
        _csv_writer(in_stored_order(stored) if name in VIEWS else stored).csv(csv_path)
        written = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(csv_path)
        rows.append((name, "csv", written.count()))
    commit(spark, root, number, export, [(f"{name}.{kind}", n) for name, kind, n in rows])
    return spark.createDataFrame(rows, "object_name string, format string, num_rows bigint")


def dashboard_json_export(spark: SparkSession, warehouse: str, target: str) -> DataFrame:
    """Write each view as JSON lines (``<run>/<view>`` in a new run folder under ``target``),
    NULL fields kept, dates as yyyy-MM-dd."""
    star = read_star(spark, warehouse)
    rows = []
    number, export = new_export(spark, target)
    root = f"{target.rstrip('/')}/{export}"
    for name, build in VIEWS.items():
        path = f"{root}/{name}"
        (
            build(star).write
            .option("ignoreNullFields", False)
            .option("dateFormat", "yyyy-MM-dd")
            .json(path)
        )
        rows.append((name, spark.read.text(path).count()))
    commit(spark, root, number, export, rows)
    return spark.createDataFrame(rows, "view_name string, num_rows bigint")
