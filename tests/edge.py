"""A small hand-written school: overlapping and broken semesters, padded and
unknown ids, bad grades and dates, and repeated facts. All names and values
are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from schoolstar.sources.raw import RawSources, raw_schema

STUDENTS = [
    ("1", "Ana", "Silva", "F", "PT", "2010-03-01", "8", "8A"),
    ("2", "Bo", "Li, Jr", "M", "CN", "2010-02-30", "8", "8A"),
    ("10", "Cy", "Okoro", None, "NG", "2009-11-20", "nine", "9B"),
    ("007", "Di", "Novak", "F", "CZ", "2010-07-07", "8", "8A"),
]
TEACHERS = [
    ("T1", "Eli", "Haddad", "M", "LB", "2015-09-01", "Math"),
    ("T2", "Fay", "Berg", "F", "SE", "01/09/2018", "Art"),
]
CLASSES = [("1", "Algebra", "8", "T1"), ("2", "Drawing", "9", "T9"), ("3", "Algebra", "9", "T1")]
SEMESTERS = [
    ("1", "Spring", "2024-01-10T08:00:00", "2024-06-20T17:00:00", "2024"),
    ("2", "Summer", "2024-06-20T08:00:00", "2024-07-15T17:00:00", "2024"),
    ("3", "Fall", "2024-09-01T08:00:00.000", "2025-01-05T17:00:00Z", "2024"),
    ("4", "Broken", "2024-07-16", "2024-08-31T00:00:00", "2024"),
    ("5", "Reversed", "2024-08-31T00:00:00", "2024-07-16T00:00:00", "2024"),
]
ATTENDANCE = [
    ("1", "1", "1", "2024-01-10", "80"),
    ("2", "1", "1", "2024-06-20", "90"),
    ("3", "2", "1", "2024-03-05", "absent"),
    ("4", "10", "2", "2025-01-05", "70.9"),
    ("5", "007", "1", "2024-03-05", "60"),
    ("6", "02", "3", "2024-08-01", "50"),
    ("7", "1", "99", "2024-03-05", "100"),
    ("8", "2", "2", "n/a", "40"),
]

# Expected fact rows: (attendance_id, student_key, class_key, semester_key, date_key, grade).
FACT = [
    (1, 2, 1, 1, 2, 80),
    (2, 2, 1, 1, 4, 90),
    (2, 2, 1, 2, 4, 90),
    (3, 4, 1, 1, 3, None),
    (4, 3, 2, 3, 6, 70),
    (5, None, 1, 1, 3, 60),
    (6, 4, 3, None, 5, 50),
    (7, 2, None, 1, 3, 100),
    (8, 4, 2, None, None, 40),
]


def edge_raw(spark: SparkSession) -> RawSources:
    def df(rows, table):
        return spark.createDataFrame(rows, raw_schema(table))

    return RawSources(
        teachers=df(TEACHERS, "raw_teachers"),
        semesters=df(SEMESTERS, "raw_semesters"),
        attendance=df(ATTENDANCE, "raw_attendance"),
        students=df(STUDENTS, "raw_students"),
        classes=df(CLASSES, "raw_classes"),
    )


def write_raw_folder(spark: SparkSession, folder: str) -> str:
    """The edge school as a folder of all-text Parquet tables."""
    for name, df in edge_raw(spark).by_name().items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
