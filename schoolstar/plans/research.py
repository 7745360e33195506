"""Grades for outside researchers, in which nobody can be singled out.

Ids become codes that only the holder of a secret can compute. Nationality,
then birth year, then gender are blanked for students whose combination of
the three is rarer than a given number of students; who is still rare after
that is left out.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schoolstar.operators.aggregates import mean_of, merged_measures, reduce_fact
from schoolstar.plans.profiles import first_row_per_student
from schoolstar.plans.star import Star
from schoolstar.plans.views import dim
from schoolstar.plans.warehouse import commit, current_export, new_export

TRAITS = ["gender", "nationality", "birth_year"]
# The order in which traits of rare combinations are blanked.
BLANKED = ["nationality", "birth_year", "gender"]


def common_traits(people: DataFrame, k: int) -> DataFrame:
    """Each combination of traits as ``own_*`` columns, with what may be shown of it to cover ``k`` people.

    Combinations that stay rarer than ``k`` are missing. The work is done on
    combinations and their sizes, never on the people in them.
    """
    groups = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("people"))
    groups = groups.select(*[F.col(t).alias(f"own_{t}") for t in TRAITS], *TRAITS, "people")
    size = F.sum("people").over(Window.partitionBy(*TRAITS))
    for trait in BLANKED:
        groups = groups.withColumn("size", size).withColumn(trait, F.when(F.col("size") >= k, F.col(trait)))
    return groups.withColumn("size", size).where(F.col("size") >= k).drop("size", "people")


def research_grades(star: Star, secret: str, k: int = 5) -> DataFrame:
    """Mean grade per student and semester under a code, with traits that at least ``k`` students share."""
    students = first_row_per_student(star.students.df, "student_key", "gender", "nationality", "birthdate").select(
        "student_id", "student_key", "gender", "nationality", F.year("birthdate").alias("birth_year")
    )
    graded = reduce_fact(star.fact.where(F.col("grade").isNotNull()), ["student_key", "semester_key"])
    terms = graded.join(dim(star.semesters, "semester_key", "semester_name", "year"), "semester_key").groupBy(
        "student_key", "semester_name", "year"
    ).agg(*merged_measures())
    people = students.join(terms, "student_key", "left_semi")
    shown = common_traits(people, k)
    same = [F.col(f"own_{t}").eqNullSafe(people[t]) for t in TRAITS]
    # Hashed twice with the secret, so that no code helps to compute another.
    inner = F.sha2(F.concat(F.lit(secret), "student_id"), 256)
    coded = people.join(shown, same).select(
        "student_key", F.sha2(F.concat(F.lit(secret), inner), 256).alias("student_code"), *[shown[t] for t in TRAITS]
    )
    rows = coded.join(terms, "student_key").select(
        "student_code", *TRAITS, "semester_name", "year", mean_of().alias("avg_grade"), F.col("n_graded").alias("num_graded")
    )
    # The order of codes says nothing about that of ids.
    return rows.orderBy("student_code", "year", "semester_name")


def write_research_grades(spark: SparkSession, star: Star, target: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Store the export as Parquet under ``target`` and read it back.

    Give the same ``secret`` again to keep a student's code over several
    exports; without one, each export draws its own and forgets it.
    """
    number, export = new_export(spark, target)
    root = f"{target.rstrip('/')}/{export}"
    research_grades(star, secret or secrets.token_hex(32), k).write.parquet(f"{root}/grades")
    grades = spark.read.parquet(f"{root}/grades")
    commit(spark, root, number, export, [("grades", grades.count())])
    return spark.read.parquet(f"{current_export(spark, target)}/grades")
