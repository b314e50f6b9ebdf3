"""Distinct callers over spans of days, from a stored sketch for each day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.functions.times import utc_date_sql
from capsheet.plans.storage import _tag
from capsheet.session import work_dir
from capsheet.sources.tables import Tables
from capsheet.sources.versions import read_replaced, replace_table

# Registers of a sketch, as a power of two: 2**14 keep estimates within one percent in most cases.
REGISTERS = 14


def daily_callers(log: DataFrame) -> DataFrame:
    """``(day, callers)``: a mergeable sketch of each UTC day's callers. Copies and order change nothing."""
    return log.groupBy(F.expr(f"{utc_date_sql('received_at')} AS day")).agg(F.expr(f"hll_sketch_agg(client_key, {REGISTERS}) AS callers"))


def callers_between(daily: DataFrame, first: date, last: date) -> int:
    """Estimated distinct callers from ``first`` to ``last``, both included."""
    span = daily.where(F.col("day").between(first, last))
    return span.agg(F.expr("coalesce(hll_sketch_estimate(hll_union_agg(callers)), 0)")).first()[0]


def trailing_callers(daily: DataFrame, spans: tuple[int, ...]) -> DataFrame:
    """For every date from the first day to the last, estimated distinct callers of so many days up to it, as
    ``callers_<n>_days``."""
    days = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").selectExpr("explode(sequence(a, b)) AS day")
    # A day's sketch counts for that day and those that still look back on it.
    seen = daily.selectExpr("callers", "day AS seen", f"explode(sequence(day, date_add(day, {max(spans) - 1}))) AS day")
    merged = seen.groupBy("day").agg(*[
        F.expr(f"hll_sketch_estimate(hll_union_agg(callers) FILTER (WHERE datediff(day, seen) < {n})) AS callers_{n}_days") for n in spans])
    return days.join(merged, "day", "left").selectExpr("day", *[f"coalesce(callers_{n}_days, 0) AS callers_{n}_days" for n in spans])


def approx_active_callers(spark: SparkSession, root: str) -> DataFrame:
    """Store the log's daily sketches, and estimate from them how many callers each day's last 7 and 30 days had."""
    store = work_dir(spark, "tables", f"daily-callers-{_tag(root)}")
    replace_table(daily_callers(Tables(spark, root).request_log), store)
    return trailing_callers(read_replaced(spark, store), (7, 30))
