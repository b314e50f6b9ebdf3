"""Intermediate tables in the cluster's shared folder, which cut lineage and survive lost executors,
and how much text Python workers get at once."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from capsheet.session import checkpoint_root


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python 8 MB at a time, unless the session has a limit of its own. A batch is held several times,
    by Spark and by Python, so Spark's default of 64 MB would take most of a small executor's memory."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(8 << 20))


def released(batches: Iterator) -> Iterator:
    """The same batches; after each, freed memory goes back to the system. Spark keeps Python workers for later tasks,
    and what they hold on to (up to 120 MB each) would be missing there."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        if trim:
            trim(0)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder beside the session's checkpoints and read it from there.
    Spark then knows its size, which decides how it is joined."""
    small_batches(df.sparkSession)
    path = f"{checkpoint_root(df.sparkSession)}/capsheet/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
