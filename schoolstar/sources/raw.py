"""The five raw school sources, read as positional all-text tables.

A raw drop is comma-separated text with double quotes; columns are bound by
position to a declared list of nullable strings. No header line is skipped
(a header arrives as a data row), nothing is trimmed or typed. An empty
field reads as NULL, a missing trailing field is NULL, an extra field is
dropped and blank lines are skipped.

The same tables may also be kept as all-text Parquet; :func:`read_raw_parquet`
reads those with the same declared columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolstar.operators.partitioning import spread_narrow_input
from schoolstar.sources.folders import exists

# Declared positional columns of each raw source, in file order.
RAW_COLUMNS: dict[str, list[str]] = {
    "raw_teachers": ["teacher_id", "first_name", "last_name", "gender", "nationality", "hire_date", "subject"],
    "raw_semesters": ["semester_id", "semester_name", "start_datetime", "end_datetime", "year"],
    "raw_attendance": ["attendance_id", "student_id", "class_id", "attendance_date", "grade"],
    "raw_students": [
        "student_id", "first_name", "last_name", "gender", "nationality", "birthdate", "grade_level", "class_name",
    ],
    "raw_classes": ["class_id", "class_name", "grade_level", "teacher_id"],
}

RAW_TABLES = list(RAW_COLUMNS)

# Marks from roll calls, a drop of its own that the star does not need.
ROLL_CALL_COLUMNS = ["student_id", "class_id", "school_date", "status", "recorded_at"]
COLUMNS = RAW_COLUMNS | {"raw_roll_call": ROLL_CALL_COLUMNS}


def raw_schema(table: str) -> T.StructType:
    """The all-text schema of a raw source."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in COLUMNS[table]])


@dataclass(frozen=True)
class RawSources:
    """The five raw tables as DataFrames with their declared columns."""

    teachers: DataFrame
    semesters: DataFrame
    attendance: DataFrame
    students: DataFrame
    classes: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "raw_teachers": self.teachers,
            "raw_semesters": self.semesters,
            "raw_attendance": self.attendance,
            "raw_students": self.students,
            "raw_classes": self.classes,
        }


def read_raw_csv(spark: SparkSession, path: str, table: str, escape: str = '"') -> DataFrame:
    """Read one raw CSV folder by position with the declared all-text schema.

    ``escape='"'`` reads a doubled quote inside quotes as one quote; pass
    ``escape='\\\\'`` for drops that escape quotes with a backslash.
    """
    return (
        spark.read.schema(raw_schema(table))
        .option("header", False)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
        .option("multiLine", False)
        .csv(path)
    )


def read_raw_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw table stored as all-text Parquet, in declared column order."""
    return spark.read.schema(raw_schema(table)).parquet(path).select(*COLUMNS[table])


def source_path(spark: SparkSession, folder: str, table: str) -> tuple[str, bool]:
    """Where ``folder`` keeps a raw table, and whether as CSV: ``<table>.parquet``, or else ``<table>.csv``."""
    path = f"{folder.rstrip('/')}/{table}"
    return (f"{path}.csv", True) if exists(spark, f"{path}.csv") else (f"{path}.parquet", False)


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table of ``folder``, kept as Parquet or CSV, as text in declared column order."""
    path, is_csv = source_path(spark, folder, table)
    return read_raw_csv(spark, path, table) if is_csv else read_raw_parquet(spark, path, table)


def read_roll_call(spark: SparkSession, folder: str) -> DataFrame:
    """The raw roll-call marks of ``folder``."""
    return read_raw(spark, folder, "raw_roll_call")


def read_arrival_ordered(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A raw table with its arrival position.

    Rows were delivered in the order of ``arrival_file``, then of
    ``arrival_row``. For Parquet these are the file and the row's position in
    it; for CSV each part of a file that a task reads counts as a file of its
    own. Reading them costs no shuffle; batch and stream jobs can replay the
    drop in order.
    """
    path, is_csv = source_path(spark, folder, table)
    if is_csv:
        start = F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")
        position = F.concat_ws(":", "_metadata.file_path", start), F.monotonically_increasing_id()
        rows = read_raw_csv(spark, path, table)
    else:
        position = F.col("_metadata.file_path"), F.col("_metadata.row_index")
        rows = spark.read.schema(raw_schema(table)).parquet(path)
    return rows.select(*COLUMNS[table], position[0].alias("arrival_file"), position[1].alias("arrival_row"))


def raw_sources_from_folder(spark: SparkSession, folder: str) -> RawSources:
    """The five raw tables of ``folder``, each kept as Parquet or CSV.

    Attendance, the one large source, is spread over the cluster's cores
    when its scan alone would not use them.
    """
    tables = {name: read_raw(spark, folder, name) for name in RAW_TABLES}
    tables["raw_attendance"] = spread_narrow_input(tables["raw_attendance"])
    return RawSources(**{name[len("raw_"):]: df for name, df in tables.items()})


def raw_sources_from_csv(spark: SparkSession, folders: dict[str, str], escape: str = '"') -> RawSources:
    """The five raw tables from one CSV folder each, keyed by raw table name."""
    return RawSources(**{
        name[len("raw_"):]: read_raw_csv(spark, folders[name], name, escape) for name in RAW_TABLES
    })


def _quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def drop_definition(spark: SparkSession, table: str) -> None:
    """Forget an external table's definition; its files stay. A managed table, whose files would go, is an error."""
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "MANAGED":
        raise ValueError(f"{table} is a managed table of the catalog and is not replaced")
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def register_raw_tables(spark: SparkSession, folders: dict[str, str], database: str | None = None) -> DataFrame:
    """Declare each raw CSV folder as a named all-text table over its files.

    The tables are external: dropping or re-registering them replaces only
    the definition and never touches the files. Returns one row per table
    with the number of rows a reader of it gets.
    """
    rows = []
    for name in RAW_TABLES:
        qualified = _quoted(name) if database is None else f"{_quoted(database)}.{_quoted(name)}"
        if database is not None:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
        columns = ", ".join(f"{_quoted(c)} STRING" for c in RAW_COLUMNS[name])
        location = folders[name].replace("'", "\\'")
        drop_definition(spark, qualified)
        spark.sql(
            f"CREATE TABLE {qualified} ({columns}) USING csv "
            f"OPTIONS (header 'false', sep ',', quote '\"', escape '\"', mode 'PERMISSIVE') "
            f"LOCATION '{location}'"
        )
        rows.append((name, spark.table(qualified).count()))
    return spark.createDataFrame(rows, "table_name string, num_rows bigint")
