"""Stored tables that are replaced as a whole.

A folder of tables is written anew under ``versions``, beside the one in use. When all of it
is there, an empty marker file whose name says so makes it the current one. A stop before that
leaves the tables as they were, readers never see half a version, and nothing of an earlier
version shows through. Earlier versions stay on disk until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _names(spark: SparkSession, folder: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def new_version(root: str) -> str:
    """A folder to write the next version of the tables at ``root`` to."""
    return f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}"


def make_current(spark: SparkSession, root: str, version: str) -> None:
    """From now on, ``current_version`` gives ``version``."""
    markers = _names(spark, f"{root.rstrip('/')}/current")
    number = int(markers[-1].split("-")[0]) + 1 if markers else 1
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/current/{number:012d}-{version.rsplit('/', 1)[1]}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False).close()


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the tables in use at ``root``."""
    markers = _names(spark, f"{root.rstrip('/')}/current")
    if not markers:
        raise FileNotFoundError(f"no tables published at {root}")
    return f"{root.rstrip('/')}/versions/{markers[-1].split('-')[1]}"


def replace_table(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> None:
    """Store ``df`` in place of the whole table at ``root``. ``df`` may read that table."""
    version = new_version(root)
    df.write.partitionBy(*partition_by).parquet(version)
    make_current(df.sparkSession, root, version)


def read_replaced(spark: SparkSession, root: str) -> DataFrame:
    """The table last stored at ``root`` by ``replace_table``."""
    return spark.read.parquet(current_version(spark, root))
