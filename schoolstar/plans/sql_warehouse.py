"""The warehouse under SQL names: raw drops, typed tables and dashboard views.

A publication loads CSV drops, rebuilds the warehouse from them and records
where each table lies; the record is committed last, so SQL users never see
half a load. Opening the warehouse, in this or any later session, declares
all names over the newest publication without loading anything again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from schoolstar.operators.keys import Keyed
from schoolstar.plans import star as S
from schoolstar.plans import warehouse as W
from schoolstar.plans.views import VIEWS
from schoolstar.sources.raw import RAW_TABLES, drop_definition, raw_sources_from_csv, register_raw_tables

PUBLICATIONS = "publications"


def publish_sql_warehouse(spark: SparkSession, folders: dict[str, str], warehouse: str) -> DataFrame:
    """Load the CSV drop in each of ``folders`` (by raw table name), replace what was published
    before, and open it. The drops stay where they are."""
    root = warehouse.rstrip("/")
    counts = {r.table_name: r.num_rows for r in W.warehouse_rebuild(spark, raw_sources_from_csv(spark, folders), root).collect()}
    run = W.current_run(spark, root)
    places = [(name, folders[name], None) for name in RAW_TABLES]
    places += [(name, W.table_folder(root, run, name), counts[name]) for name in W.WAREHOUSE_TABLES]
    number = (W.newest(spark, f"{root}/{PUBLICATIONS}") or (0, ""))[0] + 1
    name = f"{number:09d}-{uuid.uuid4().hex[:8]}"
    folder = f"{root}/{PUBLICATIONS}/{name}"
    spark.createDataFrame(places, "object_name string, location string, num_rows long").write.parquet(f"{folder}/places")
    W.commit(spark, folder, number, name, [(place[0], place[2] or 0) for place in places])
    return open_sql_warehouse(spark, root)


def open_sql_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """Declare the tables and views of the newest publication; (object_name, object_type, num_rows) of each.

    Tables are external and last as long as the session's catalog; views
    belong to the session.
    """
    root = f"{warehouse.rstrip('/')}/{PUBLICATIONS}"
    last = W.newest(spark, root)
    if last is None:
        raise FileNotFoundError(f"nothing was published under {warehouse}")
    places = {r.object_name: r for r in spark.read.parquet(f"{root}/{last[1]}/places").collect()}  # one row per table
    register_raw_tables(spark, {name: places[name].location for name in RAW_TABLES})
    for name in W.WAREHOUSE_TABLES:
        drop_definition(spark, name)
        spark.catalog.createTable(name, path=places[name].location, source="parquet")

    def keyed(name: str) -> Keyed:
        return Keyed(spark.table(name), places[name].num_rows)

    star = S.Star(
        students=keyed("dim_students"), teachers=keyed("dim_teachers"), classes=keyed("dim_classes"),
        semesters=keyed("dim_semesters"), dates=keyed("dim_date"), fact=spark.table("fact_attendance"),
    )
    for name, build in VIEWS.items():
        build(star).createOrReplaceTempView(name)
    rows = [(name, "table", spark.table(name).count()) for name in [*RAW_TABLES, *W.WAREHOUSE_TABLES]]
    rows += [(name, "view", spark.table(name).count()) for name in VIEWS]
    return spark.createDataFrame(rows, "object_name string, object_type string, num_rows bigint")
