"""Estimates, samples and graph structure over the star.

* distinct students per class and semester by HyperLogLog sketches;
* grade quantiles per semester by mergeable quantile sketches;
* classes carrying the most records by Misra-Gries summaries;
* a reproducible stratified sample of the grade history;
* groups of students connected through shared classes.

Each is one distributed pass (or a few rounds for components) whose
per-task memory is bounded by the sketch size, not by a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstar.operators.components import connected_components
from schoolstar.operators.sampling import unit_hash
from schoolstar.operators.sketches import frequent_items
from schoolstar.plans.star import Star
from schoolstar.plans.views import asc, dim, vw_student_grade_history

# A distinct-count sketch has 2^12 registers: a standard error of 1.6 %.
DISTINCT_LOG2_REGISTERS = 12
# Accuracy of the quantile sketch: rank error about 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.25, 0.5, 0.75, 0.9]
# Counters per partition of the frequent-items summary: error <= N/(k+1).
HEAVY_COUNTERS = 2_000
# Report classes whose estimated share reaches this, between the 0.5% that
# must be left out and the 1% that must be found.
HEAVY_SHARE = 0.0075


def approx_distinct_students_by_class(star: Star) -> DataFrame:
    """Estimated distinct students and exact records per class and semester."""
    facts = star.fact.where(F.col("class_key").isNotNull() & F.col("semester_key").isNotNull())
    known = facts.join(dim(star.students, "student_key", "student_id"), "student_key", "left")
    sketched = known.groupBy("class_key", "semester_key").agg(
        F.hll_sketch_agg("student_id", F.lit(DISTINCT_LOG2_REGISTERS)).alias("students"), F.count(F.lit(1)).alias("n_rows")
    )
    joined = sketched.join(dim(star.classes, "class_key", "class_id", "class_name"), "class_key").join(
        dim(star.semesters, "semester_key", "semester_name", "year"), "semester_key"
    )
    out = joined.groupBy("class_id", "class_name", "semester_name", "year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("students")).alias("approx_students"),
        F.sum("n_rows").alias("num_records"),
    )
    return out.orderBy(*asc("year", "semester_name", "class_name", "class_id"))


def approx_grade_quantiles_by_semester(star: Star) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th percentile grades per semester."""
    graded = star.fact.where(F.col("semester_key").isNotNull() & F.col("grade").isNotNull())
    joined = graded.join(dim(star.semesters, "semester_key", "semester_name", "year"), "semester_key")
    q = F.percentile_approx("grade", QUANTILES, QUANTILE_ACCURACY)
    out = joined.groupBy("semester_name", "year").agg(F.count(F.lit(1)).alias("num_graded"), q.alias("q"))
    return out.select(
        "semester_name", "year", "num_graded",
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    ).orderBy(*asc("year", "semester_name"))


def approx_heavy_classes(star: Star, counters: int = HEAVY_COUNTERS, share: float = HEAVY_SHARE) -> DataFrame:
    """Classes whose estimated share of records reaches ``share``, in one bounded-memory pass."""
    facts = star.fact.where(F.col("class_key").isNotNull()).select("class_key")
    with_id = facts.join(dim(star.classes, "class_key", "class_id"), "class_key")
    items = frequent_items(with_id, "class_id", counters)
    heavy = items.where(F.col("item").isNotNull() & (F.col("approx_count") >= F.col("total_rows") * F.lit(share)))
    return heavy.select(F.col("item").alias("class_id"), F.col("approx_count").alias("approx_records")).orderBy(
        F.desc("approx_records"), "class_id"
    )


def grade_history_sample(star: Star, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of the grade history, each row kept with probability ``fraction``.

    The star's fact must carry ``row_tag``, a stable identity of its raw
    attendance row. A fact row is identified by that tag and its keys (one
    raw row may give several facts), and kept when its seeded hash falls
    below ``fraction``: the same seed and input keep the same rows however
    Spark partitions them, and each semester stratum is sampled at the same
    rate independently of row values.
    """
    identity = [F.col(c) for c in ["row_tag", "student_key", "class_key", "semester_key", "date_key"]]
    sampled_fact = star.fact.where(unit_hash(seed, *identity) < F.lit(float(fraction)))
    sampled = Star(star.students, star.teachers, star.classes, star.semesters, star.dates, sampled_fact)
    return vw_student_grade_history(sampled)


def student_class_components(star: Star) -> DataFrame:
    """Students connected through shared classes, with the component's smallest id and size."""
    pairs = (
        star.fact.where(F.col("student_key").isNotNull() & F.col("class_key").isNotNull())
        .select("student_key", "class_key").distinct()
        .join(dim(star.students, "student_key", "student_id"), "student_key")
        .join(dim(star.classes, "class_key", "class_id"), "class_key")
        .select("student_id", "class_id")
    )
    return connected_components(pairs, "student_id", "class_id").orderBy("component_id", "student_id")
