"""Parquet folders that appear whole or not at all."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """A path of any file system that the session reaches, with that file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    where, files = hadoop_path(spark, path)
    return files.exists(where)


def write_once(frame: DataFrame, root: str, name: str, records_per_file: int = 0,
               partition_by: Sequence[str] = ()) -> bool:
    """Write ``frame`` as the folder ``name`` of ``root``, unless that is there already.

    Rows are first written to a hidden folder, which readers of ``root`` pass over, and
    then renamed in one step. A write that fails midway shows nothing, and repeating a
    finished one changes nothing. Says whether the folder is new. Needs a file system that
    renames a folder in one step, such as HDFS, and one writer for each name at a time.
    """
    spark = frame.sparkSession
    final, files = hadoop_path(spark, os.path.join(root, name))
    if files.exists(final):
        return False
    hidden = os.path.join(root, "_incoming", f"{name}-{uuid.uuid4().hex[:12]}")
    frame.write.option("maxRecordsPerFile", int(records_per_file)).partitionBy(*partition_by).parquet(hidden)
    if not files.rename(hadoop_path(spark, hidden)[0], final):
        raise RuntimeError(f"could not move {hidden} to {final}")
    return True


def committed(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders that ``write_once`` finished under ``root``."""
    where, files = hadoop_path(spark, root)
    if not files.exists(where):
        return []
    names = [status.getPath().getName() for status in files.listStatus(where)]
    return sorted(name for name in names if not name.startswith(("_", ".")))
