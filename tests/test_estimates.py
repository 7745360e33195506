import bisect
import collections

import pytest
from pyspark.sql import functions as F

from schoolstar import jobs
from schoolstar.operators.components import connected_components
from schoolstar.operators.sampling import bernoulli_sample
from schoolstar.operators.sketches import frequent_items
from schoolstar.plans import estimates as E


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def star(spark, folder):
    return jobs.star_from(spark, folder)


def _fact_rows(star):
    f = star.fact
    return (
        f.join(star.classes.df.select("class_key", "class_id", "class_name"), "class_key", "left")
        .join(star.semesters.df.select("semester_key", "semester_name", "year"), "semester_key", "left")
        .join(star.students.df.select("student_key", "student_id"), "student_key", "left")
        .collect()
    )


def test_distinct_students_within_error(star):
    exact = collections.defaultdict(set)
    for r in _fact_rows(star):
        if r.class_key is not None and r.semester_key is not None:
            s = exact[(r.class_id, r.class_name, r.semester_name, r.year)]
            if r.student_key is not None:
                s.add(r.student_id)
    got = {(r.class_id, r.class_name, r.semester_name, r.year): r.approx_students
           for r in E.approx_distinct_students_by_class(star).collect()}
    assert set(got) == set(exact)
    close = 0
    for key, students in exact.items():
        c = len(students)
        assert abs(got[key] - c) <= 0.15 * c + 1
        close += abs(got[key] - c) <= 0.05 * c
    assert close >= 0.95 * len(exact)


def test_quantiles_within_rank_error(star):
    grades = collections.defaultdict(list)
    for r in _fact_rows(star):
        if r.semester_key is not None and r.grade is not None:
            grades[(r.semester_name, r.year)].append(r.grade)
    rows = E.approx_grade_quantiles_by_semester(star).collect()
    assert len(rows) == len(grades)
    for r in rows:
        g = sorted(grades[(r.semester_name, r.year)])
        n = len(g)
        assert r.num_graded == n
        for q, v in zip([0.25, 0.5, 0.75, 0.9], [r.p25, r.p50, r.p75, r.p90]):
            lo, hi = bisect.bisect_left(g, v), bisect.bisect_right(g, v)
            assert lo < hi, "the quantile must be a grade of the group"
            assert lo + 1 - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_classes(star):
    counts = collections.Counter(r.class_id for r in _fact_rows(star) if r.class_key is not None)
    n = sum(counts.values())
    got = {r.class_id: r.approx_records for r in E.approx_heavy_classes(star).collect()}
    assert all(c in got for c, v in counts.items() if v >= 0.01 * n)
    assert all(counts[c] >= 0.005 * n for c in got)
    assert all(abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_frequent_items_bound_with_few_counters(spark):
    # A hot item with a third of the rows, a long tail, and NULLs.
    rows = [("hot",)] * 3000 + [(f"t{i % 700}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "item string").repartition(6)
    k = 40
    got = {r.item: (r.approx_count, r.total_rows) for r in frequent_items(df, "item", k).collect()}
    truth = collections.Counter(r[0] for r in rows)
    n = len(rows)
    assert got["hot"][1] == n and got[None][0] == 50
    for item, (est, _) in got.items():
        assert truth[item] - n / (k + 1) <= est <= truth[item]


def test_sample_is_reproducible_and_near_the_rate(spark, folder):
    a = jobs.grade_history_sample(spark, folder, 0.1, 3)
    b = jobs.grade_history_sample(spark, folder, 0.1, 3)
    rows_a = sorted(map(repr, a.collect()))
    assert rows_a == sorted(map(repr, b.collect()))
    full = jobs.vw_student_grade_history(spark, folder)
    strata = {(r.semester_name, r.year): r["count"] for r in full.groupBy("semester_name", "year").count().collect()}
    kept = {(r.semester_name, r.year): r["count"] for r in a.groupBy("semester_name", "year").count().collect()}
    for key, n in strata.items():
        if n >= 100:
            k = kept.get(key, 0)
            assert abs(k - 0.1 * n) <= 4 * (0.1 * n * 0.9) ** 0.5 + 1
    whole = collections.Counter(map(repr, full.collect()))
    assert all(whole[r] >= c for r, c in collections.Counter(rows_a).items())


def test_bernoulli_sample_independent_of_partitioning(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 7).alias("g"))
    one = bernoulli_sample(df.coalesce(1), 0.2, 11, ["id"]).collect()
    many = bernoulli_sample(df.repartition(9), 0.2, 11, ["id"]).collect()
    assert sorted(one) == sorted(many)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = collections.defaultdict(list)
    for m, g in edges:
        by_group[g].append(m)
        find(m)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = collections.defaultdict(list)
    for m in parent:
        comps[find(m)].append(m)
    return {m: (min(ms), len(ms)) for ms in comps.values() for m in ms}


def test_components_match_union_find(spark):
    edges = [("s1", "c1"), ("s2", "c1"), ("s3", "c2"), ("s4", "c2"), ("s2", "c3"), ("s4", "c3"),
             ("s5", "c4"), ("s10", "c5"), ("s6", "c5"), ("s7", "c6"), ("s7", "c6")]
    df = spark.createDataFrame(edges, "student string, klass string")
    got = {r.student: (r.component_id, r.component_size) for r in connected_components(df, "student", "klass").collect()}
    assert got == _union_find(edges)


def test_student_components_on_tables(spark, star):
    edges = {(r.student_id, r.class_id) for r in _fact_rows(star) if r.student_key is not None and r.class_key is not None}
    got = {r.student_id: (r.component_id, r.component_size) for r in E.student_class_components(star).collect()}
    assert got == _union_find(sorted(edges))


def test_components_on_a_long_chain(spark):
    # Student i shares class i with student i + 1: one component with a long diameter.
    edges = [(f"s{i:03d}", f"c{i:03d}") for i in range(60)] + [(f"s{i + 1:03d}", f"c{i:03d}") for i in range(60)]
    df = spark.createDataFrame(edges, "student string, klass string")
    got = {r.student: (r.component_id, r.component_size) for r in connected_components(df, "student", "klass").collect()}
    assert got == _union_find(edges)
    assert set(got.values()) == {("s000", 61)}
