"""Files and folders on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _opened(spark, path)
    return files.exists(place)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds, none if there is no such folder."""
    files, place = _opened(spark, path)
    return sorted(found.getPath().getName() for found in files.listStatus(place)) if files.exists(place) else []


def create_file(spark: SparkSession, path: str) -> None:
    """A new empty file, with the folders it needs."""
    files, place = _opened(spark, path)
    files.create(place, False).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller itself made."""
    files, place = _opened(spark, path)
    files.delete(place, True)
