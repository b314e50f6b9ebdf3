"""Exactly-once result tables for streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` when no
    micro-batch has written anything yet."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class PartialCounts:
    """Counts of a stream as the sum of those of its micro-batches.

    Each micro-batch writes its counts into its own ``batch_id=<n>`` folder. A
    repeated attempt overwrites the folder, so a restart never counts a row twice.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def total(self, spark: SparkSession, keys: Sequence[str], schema: str) -> DataFrame:
        """``requests`` by key over all micro-batches."""
        return read_or_empty(spark, self.path, f"{schema}, batch_id BIGINT").groupBy(*keys).agg(F.expr("sum(requests) AS requests"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
