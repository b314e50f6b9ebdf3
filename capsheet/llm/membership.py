"""Pick rows by a large set of ids without shuffling the other rows.

A bitmap of fixed size tells for most rows that their id isn't in the set. Only the rest
are joined with it, so results are exact however full the bitmap gets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsheet.llm.storage import released

#: 8 MB; a set of 30 million ids fills a third of it.
BITS = 1 << 26


def bitmap(places: DataFrame) -> Broadcast:
    """A broadcast of ``BITS`` bits, those at ``places`` (a single bigint column, below ``BITS``) set."""
    place = f"`{places.columns[0]}`"
    words = places.groupBy(F.expr(f"{place} DIV 64").alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, CAST({place} % 64 AS INT)))").alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return places.sparkSession.sparkContext.broadcast(bits)


def is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places // 64] >> (places % 64) & 1).astype(bool)


def _possible(ids: DataFrame) -> Column:
    """For a column of ids: whether one may be among ``ids`` (a single bigint column)."""
    shared = bitmap(ids.selectExpr(f"pmod(xxhash64(`{ids.columns[0]}`), {BITS}) AS place"))

    @F.arrow_udf("boolean")
    def possible(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for places in batches:
            yield pa.array(is_set(shared.value, places.to_numpy(zero_copy_only=False)))

    return lambda column: possible(F.expr(f"pmod(xxhash64(`{column}`), {BITS})"))


def rows_among(df: DataFrame, ids: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows of ``df`` joined with ``ids``, on the first column of ``ids`` (a bigint in both). With ``parts``,
    they are dealt out to so many partitions by that column, without another shuffle."""
    key = ids.columns[0]
    rows = df.where(_possible(ids.select(key))(key))
    if not parts:
        return rows.join(ids, key)
    # Where the session shuffles into more partitions, so does the join; whole ones are put together then.
    return rows.repartition(parts, key).join(ids.repartition(parts, key).hint("merge"), key).coalesce(parts)


def made_among(df: DataFrame, ids: DataFrame, column: str, make: Callable[[pa.Array], Iterator[bytes]]) -> DataFrame:
    """``ids``, joined on their first column with what ``make`` gives for ``column`` of the rows of ``df``, as ``made``.

    Rows are picked and worked on in one step, so that a task needs one Python worker."""
    key = ids.columns[0]
    shared = bitmap(ids.selectExpr(f"pmod(xxhash64(`{key}`), {BITS}) AS place"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            chosen = batch.filter(pa.array(is_set(shared.value, batch.column(1).to_numpy())))
            if len(chosen):
                yield pa.RecordBatch.from_arrays([chosen.column(0), pa.array(make(chosen.column(2)), pa.binary())], [key, "made"])

    rows = df.where(F.col(key).isNotNull()).select(key, F.expr(f"pmod(xxhash64(`{key}`), {BITS})"), column)
    return rows.mapInArrow(pick, f"`{key}` bigint, made binary").join(ids, key)


def rows_not_among(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose id isn't in ``ids``, null ids included."""
    key = ids.columns[0]
    possible = _possible(ids.select(key))(key)
    return df.where(~possible).union(df.where(possible).join(ids, key, "left_anti").select(df.columns))
