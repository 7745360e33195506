"""schoolstar: a Spark star-schema warehouse for school records.

Raw text drops of students, teachers, classes, semesters and graded
attendance are typed, keyed into five dimensions and one fact table, and
served as dashboard views, data-quality reports and analytics, all as
DataFrame plans that Spark optimises and runs at cluster scale.

Entry points for a data team live in :mod:`schoolstar.jobs`; every job
takes a SparkSession and the folder holding the raw tables.
"""

__all__ = ["jobs"]
