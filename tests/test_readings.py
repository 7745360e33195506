import datetime

import pytest
from pyspark.sql import functions as F

from schoolstar.functions.calendar import full_years_between
from schoolstar.functions.readings import is_blank, read_date, read_datetime_date, read_int
from schoolstar.sources.raw import read_raw_csv


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


@pytest.mark.parametrize("text, expected", [
    ("85", 85), (" 85 ", 85), ("85.", 85), ("85.7", 85), ("007", 7), ("+5", 5), ("-85.7", -85),
    ("\t12\n", 12), ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("", None), ("abc", None), (".5", None), ("1e2", None), ("0x10", None), ("1_000", None),
    ("2147483648", None), ("absent", None), ("B+", None), (None, None), ("- 5", None), ("٣", None),
])
def test_integer_reading(spark, text, expected):
    assert _apply(spark, read_int, [text]) == [expected]


@pytest.mark.parametrize("text, expected", [
    ("2024-03-05", datetime.date(2024, 3, 5)), ("2024-3-5", datetime.date(2024, 3, 5)),
    (" 2024-03-05 ", datetime.date(2024, 3, 5)), ("2024-03-05T10:00:00", datetime.date(2024, 3, 5)),
    ("2024-03-05 10:00:00", datetime.date(2024, 3, 5)), ("2024-02-29", datetime.date(2024, 2, 29)),
    ("", None), ("2024", None), ("2024-03", None), ("2024-02-30", None), ("2024/03/05", None),
    ("03/05/2024", None), ("epoch", None), ("n/a", None), (None, None), ("-123-01-01", None),
    ("12024-03-05", None), ("2024-03-05x", None),
])
def test_date_reading(spark, text, expected):
    assert _apply(spark, read_date, [text]) == [expected]


@pytest.mark.parametrize("text, expected", [
    ("2024-03-05T10:00:00", datetime.date(2024, 3, 5)),
    ("2024-03-05T10:00:00.000", datetime.date(2024, 3, 5)),
    ("2024-03-05T10:00:00Z", datetime.date(2024, 3, 5)),
    (" 2023-09-02T08:00:00 ", datetime.date(2023, 9, 2)),
    ("2024-03-05", None), ("2024-03-05 10:00:00", None), ("2024-02-30T00:00:00", None),
    ("2024-03-05T24:00:00", None), (None, None),
])
def test_datetime_reading(spark, text, expected):
    assert _apply(spark, read_datetime_date, [text]) == [expected]


def test_blank(spark):
    assert _apply(spark, is_blank, [None, "", "  ", "\t", "x", " x "]) == [True, True, True, True, False, False]


def test_full_years(spark):
    df = spark.createDataFrame(
        [(datetime.date(2024, 9, 1), datetime.date(2015, 9, 1)), (datetime.date(2024, 8, 31), datetime.date(2015, 9, 1)),
         (datetime.date(2024, 1, 10), datetime.date(2025, 5, 1)), (datetime.date(2024, 1, 10), None)],
        "later date, earlier date",
    )
    got = [r[0] for r in df.select(full_years_between(F.col("later"), F.col("earlier"))).collect()]
    assert got == [9, 8, -2, None]


def test_csv_positional_reading(spark, scratch):
    with open(f"{scratch}/drop.csv", "w") as f:
        f.write('1,"x,y",z\n2,,""\n3,short\n4,p,q,extra\n5,"say ""hi""",z\n\nclass_id,class_name,grade_level\n')
    rows = [tuple(r) for r in read_raw_csv(spark, scratch, "raw_classes").collect()]
    assert sorted(rows, key=repr) == sorted([
        ("1", "x,y", "z", None), ("2", None, None, None), ("3", "short", None, None), ("4", "p", "q", "extra"),
        ("5", 'say "hi"', "z", None), ("class_id", "class_name", "grade_level", None),
    ], key=repr)


def test_register_raw_tables_twice_leaves_files(spark, scratch):
    import os

    from schoolstar.sources.raw import RAW_TABLES, register_raw_tables

    folders = {}
    for i, name in enumerate(RAW_TABLES):
        folders[name] = f"{scratch}/{name}"
        os.makedirs(folders[name])
        with open(f"{folders[name]}/part-0.csv", "w") as f:
            f.write("id,name\n" + "".join(f'{k},"n, {k}"\n' for k in range(i + 2)) + "\n")
    before = {n: sorted(os.listdir(p)) for n, p in folders.items()}
    first = {r.table_name: r.num_rows for r in register_raw_tables(spark, folders).collect()}
    second = {r.table_name: r.num_rows for r in register_raw_tables(spark, folders).collect()}
    # Header line included, blank line skipped.
    assert first == second == {name: i + 3 for i, name in enumerate(RAW_TABLES)}
    assert {n: sorted(os.listdir(p)) for n, p in folders.items()} == before
    assert spark.table("raw_classes").columns == ["class_id", "class_name", "grade_level", "teacher_id"]
    assert spark.sql("SELECT class_name FROM raw_classes WHERE class_id = '1'").first()[0] == "n, 1"
