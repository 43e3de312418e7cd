"""Tables kept as versioned Parquet folders.

A table is a folder of versions ``v000001-<id>``, ``v000002-<id>``...; readers use the
highest version that finished writing (it holds Spark's ``_SUCCESS`` marker).  A full
replacement writes a new version, so it becomes visible all at once and never removes
files; an append adds files to the current version in one committed write job.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{6})-[0-9a-f]+$")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    fs, p = _fs_path(spark, table_dir)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if match and status.isDirectory():
            marker = status.getPath().suffix("/_SUCCESS")
            if fs.exists(marker):
                found.append((int(match.group(1)), str(status.getPath())))
    return sorted(found)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the latest complete version, or None when the table does not exist."""
    versions = _versions(spark, table_dir)
    return versions[-1][1] if versions else None


def table_exists(spark: SparkSession, table_dir: str) -> bool:
    return current_version(spark, table_dir) is not None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current contents of a table; fails when it does not exist."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no table at {table_dir}")
    return spark.read.parquet(path)


def replace(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the table's next version and return its path."""
    versions = _versions(df.sparkSession, table_dir)
    number = versions[-1][0] + 1 if versions else 1
    path = f"{table_dir.rstrip('/')}/v{number:06d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def append(df: DataFrame, table_dir: str) -> str:
    """Add the rows of ``df`` to the current version (creating the table if absent)."""
    path = current_version(df.sparkSession, table_dir)
    if path is None:
        return replace(df, table_dir)
    df.write.mode("append").parquet(path)
    return path


def create_if_absent(spark: SparkSession, table_dir: str, schema: StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; True when created."""
    if table_exists(spark, table_dir):
        return False
    replace(spark.createDataFrame([], schema), table_dir)
    return True
