"""Documents per student and grades for researchers; all people are made up for the tests."""

import hashlib
import json
from collections import Counter
from datetime import date

from edge import edge_raw
from schoolstar.plans import research as RE
from schoolstar.plans import star as S
from schoolstar.sources.raw import RawSources, raw_schema


def plain_traits(people, k):
    """What may be shown of each person, by counting again after each step."""
    shown = [list(p) for p in people]
    for column in (1, 2, 0):
        sizes = Counter(map(tuple, shown))
        shown = [[None if i == column and sizes[tuple(s)] < k else v for i, v in enumerate(s)] for s in shown]
    sizes = Counter(map(tuple, shown))
    return [tuple(s) if sizes[tuple(s)] >= k else None for s in shown]


def test_rare_traits_are_blanked_step_by_step(spark):
    people = [("F", "PT", 2010)] * 3 + [("F", "CN", 2010), ("F", None, 2010), ("F", "NG", 2011), ("M", "PT", 2010), (None, "PT", None)]
    people += [("M", "PT", 2012)] * 2 + [("X", "CZ", 2009)]
    for k in (1, 2, 3, 4, 12):
        df = spark.createDataFrame(people, "gender string, nationality string, birth_year int")
        got = {tuple(r)[:3]: tuple(r)[3:] for r in RE.common_traits(df, k).collect()}
        assert [got.get(p) for p in people] == plain_traits(people, k), k


def test_research_grades_hide_ids(spark, scratch):
    raw = edge_raw(spark)
    students = [(str(i), "Ana", "Silva", "F", "PT" if i % 5 else "CN", "2010-03-01", "8", "8A") for i in range(1, 11)]
    students += [("1", "Other", "Row", "M", "NG", "2001-01-01", "8", "8A")]
    marks = [(str(i), str(i), "1", "2024-03-05", str(50 + i)) for i in range(1, 11)] + [("90", "2", "1", "2024-03-06", "none")]
    raw = RawSources(raw.teachers, raw.semesters, spark.createDataFrame(marks, raw_schema("raw_attendance")),
                     spark.createDataFrame(students, raw_schema("raw_students")), raw.classes)
    star = S.star_from_raw(raw)
    rows = RE.write_research_grades(spark, star, scratch, k=3, secret="made up").collect()
    # The two students from CN are too few with or without their nationality.
    shown = Counter((r.gender, r.nationality, r.birth_year) for r in rows)
    assert shown == {("F", "PT", 2010): 8} and len({r.student_code for r in rows}) == 8
    again = RE.write_research_grades(spark, star, scratch, k=3, secret="made up").collect()
    other = RE.write_research_grades(spark, star, scratch, k=3).collect()
    assert rows == again and not {r.student_code for r in rows} & {r.student_code for r in other}
    plain = {hashlib.sha256(str(i).encode()).hexdigest() for i in range(11)}
    assert not plain & {r.student_code for r in rows}
    assert date(2010, 3, 1) not in [v for r in rows for v in r]
