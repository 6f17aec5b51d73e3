"""Small file-system checks through Hadoop's FileSystem (works on any cluster store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when a finished Spark write is at ``path`` (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")
