from edge import write_raw_folder
from schoolstar.__main__ import job_names, main


def test_job_names_are_dataframe_jobs():
    names = job_names()
    assert {"warehouse_rebuild", "vw_grade_trends", "semester_pass_rates"} <= set(names)
    assert not {"star_from", "raw_sources", "clean_from", "tagged_star_from"} & set(names)


def test_main_writes_the_result(spark, scratch):
    folder = write_raw_folder(spark, f"{scratch}/raw")
    main(["vw_class_ranking", folder, "--out", f"{scratch}/out"])
    assert [r.class_id for r in spark.read.parquet(f"{scratch}/out").collect()] == ["1", "2", "3"]
