"""SQL text of the dashboard views over whatever rebuild is the newest when they are read.

A view made from a DataFrame keeps the files it first saw. These are made from
text, which Spark resolves again at each read: it lists the stored tables anew
and keeps the rows of the run whose manifest was committed last. As in the
DataFrame views, facts are reduced by key before they meet the dimensions.
"""

from __future__ import annotations

from typing import NamedTuple

KEYS = {"dim_students": "student_key", "dim_classes": "class_key", "dim_semesters": "semester_key", "dim_date": "date_key"}
MEAN, RECORDS = "sum(total) / nullif(sum(graded), 0) AS avg_grade", "sum(records) AS num_records"


class View(NamedTuple):
    """The columns that a view takes from each dimension, its measures and its order."""

    dimensions: dict[str, list[str]]
    measures: list[str]
    order: str


MEASURED = {
    "vw_avg_grade_by_class": View(
        {"dim_classes": ["class_id", "class_name"], "dim_semesters": ["semester_name", "year"]}, [MEAN, RECORDS],
        "year, semester_name, class_name, class_id, avg_grade, num_records",
    ),
    "vw_avg_grade_by_gender": View({"dim_students": ["gender"]}, [MEAN, RECORDS], "gender"),
    "vw_avg_grade_by_nationality": View({"dim_students": ["nationality"]}, [MEAN, RECORDS], "avg_grade DESC, nationality, num_records"),
    "vw_grade_trends": View({"dim_semesters": ["semester_name", "year"]}, [MEAN, RECORDS], "year, semester_name"),
    "vw_student_ranking": View(
        {"dim_students": ["student_id", "first_name", "last_name"], "dim_semesters": ["semester_name", "year"]}, [MEAN],
        "year, semester_name, avg_grade DESC, student_id, first_name, last_name",
    ),
    "vw_class_ranking": View({"dim_classes": ["class_id", "class_name"]}, [MEAN, RECORDS], "avg_grade DESC, class_id, class_name, num_records"),
    "vw_daily_grades": View({"dim_date": ["date_value", "year", "month", "day"]}, [MEAN, RECORDS], "date_value"),
}
HISTORY = {
    "dim_students": ["student_id", "first_name AS student_first_name", "last_name AS student_last_name"],
    "dim_classes": ["class_name"], "dim_semesters": ["semester_name", "year"], "dim_date": ["date_value AS attendance_date"],
}
HISTORY_ORDER = "student_id, attendance_date, student_first_name, student_last_name, class_name, semester_name, year, grade"


def files(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"


def view_sql(name: str, tables: str, manifests: str) -> str:
    """The query of view ``name`` over stored tables below ``tables``, partitioned by run, and the manifests of complete runs."""
    newest = f"(SELECT max(struct(run_number, run_name)).run_name FROM {files(manifests)})"

    def rows(table: str) -> str:
        return f"(SELECT * FROM {files(f'{tables}/{table}')} WHERE run_name = {newest})"

    def meet(dimensions: dict[str, list[str]]) -> str:
        return " ".join(f"JOIN {rows(table)} AS {table} USING ({KEYS[table]})" for table in dimensions)

    def columns(dimensions: dict[str, list[str]]) -> list[str]:
        return [f"{table}.{column}" for table, own in dimensions.items() for column in own]

    if name == "vw_student_grade_history":
        return f"SELECT {', '.join(columns(HISTORY))}, facts.grade FROM {rows('fact_attendance')} AS facts {meet(HISTORY)} ORDER BY {HISTORY_ORDER}"
    view = MEASURED[name]
    keys, attributes = ", ".join(KEYS[table] for table in view.dimensions), columns(view.dimensions)
    reduced = f"SELECT {keys}, sum(grade) AS total, count(grade) AS graded, count(*) AS records FROM {rows('fact_attendance')} GROUP BY {keys}"
    return (
        f"SELECT {', '.join([*attributes, *view.measures])} FROM ({reduced}) AS facts {meet(view.dimensions)} "
        f"GROUP BY {', '.join(attributes)} ORDER BY {view.order}"
    )
