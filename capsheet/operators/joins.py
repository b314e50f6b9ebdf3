"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left",
                buckets: int = 16, spread_by: Column | None = None, keep_salt: bool = False) -> DataFrame:
    """Equi-join a skewed ``big`` side to a ``small`` side that is unique per key.

    Every ``big`` row gets a salt in ``0..buckets-1`` (from ``spread_by``, a
    well-spread column such as a request id, or a hash of the whole row;
    deterministic, so a retried task salts its rows the same way) and ``small`` is
    repeated once per salt value, so the rows of a hot key are split over
    ``buckets`` shuffle partitions instead of landing in one task. The cost is
    ``buckets`` copies of the small side in the shuffle. Both sides are shuffled
    whatever their size: Spark judges the small side by its size before it is
    repeated, and would gather all copies in the driver to broadcast them. Only
    inner and left joins keep their meaning under salting. With ``keep_salt`` the ``_salt`` column is
    kept, so a later aggregation keyed by the join keys, the salt and more columns
    can reuse the join's partitioning instead of shuffling again.
    """
    if how not in ("inner", "left", "left_outer"):
        raise ValueError("salted_join supports inner and left joins")
    salt_src = F.xxhash64(spread_by if spread_by is not None else F.struct(*big.columns))
    salted_big = big.withColumn("_salt", F.pmod(salt_src, F.lit(buckets)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).hint("merge")
    joined = salted_big.join(salted_small, [*on, "_salt"], how)
    return joined if keep_salt else joined.drop("_salt")
