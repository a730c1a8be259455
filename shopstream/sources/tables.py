"""Reading the Parquet tables a deployment provides, by folder and name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the path is a folder, as of a table in several files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system's scheme, as Spark reports the files in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly in ``path``; none where it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getName() for found in fs.listStatus(hpath) if found.isDirectory()] if fs.exists(hpath) else []
