"""Balanced shards on a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring of hash values. A row belongs to the
first point clockwise of its key's hash, unless that point's shard is full: then the
row goes on clockwise to the next shard with room. Shard capacities differ by one row
at most and add up to the number of rows, so shards are balanced whatever the keys
are, and most rows stay where they are when a shard is added.

Only the number of rows in each of a fixed number of ring cells comes to the driver.
Which rows of a cell overflow follows from their rank in the cell, so the outcome
doesn't depend on partitioning. Equal rows are counted first and spread out at the
end, so that a key repeated any number of times is one row until then. Null keys share
one place on the ring.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CELLS = 1 << 14
POINTS = 128


def ring_points(shards: int, points: int = POINTS, cells: int = CELLS) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, clockwise. A shard's points don't
    depend on how many shards there are."""
    place = lambda s, p: int.from_bytes(hashlib.blake2b(f"{s}/{p}".encode(), digest_size=8).digest()) % cells
    return sorted((place(s, p), s) for s in range(shards) for p in range(points))


def fill_ring(counts: Sequence[int], shards: int, points: int = POINTS) -> list[tuple[int, int, int, int, int]]:
    """Assign the rows of every cell: ``(cell, first rank, end rank, shard, first slot)``.

    Cells are walked clockwise from 0. Each cell's rows go to the first shard clockwise
    that has room. ``counts[c]`` is the number of rows in cell ``c``.
    """
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    slots = [0] * shards
    ring = ring_points(shards, points, len(counts))
    cells = [c for c, _ in ring]
    out = []
    for cell, n in enumerate(counts):
        at, done = bisect.bisect_left(cells, cell), 0
        while done < n:
            shard = ring[at % len(ring)][1]
            if take := min(n - done, room[shard]):
                out.append((cell, done, done + take, shard, slots[shard]))
                room[shard] -= take
                slots[shard] += take
                done += take
            at += 1
    return out


def assign_shards(df: DataFrame, key: str, shards: int, points: int = POINTS) -> DataFrame:
    """Give every row of ``df`` a ``shard`` and a ``slot`` (gapless from 0 in each shard).

    Rows are told apart by all their columns, which must be comparable; select the few
    that are needed (keys, sizes, checksums) rather than whole texts.
    """
    if clash := {"shard", "slot"} & set(df.columns):
        raise ValueError(f"columns {sorted(clash)} exist already")
    spark, columns = df.sparkSession, df.columns
    quoted = [f"`{c.replace('`', '``')}`" for c in columns]
    by_key = f"`{key.replace('`', '``')}`"
    counted = df.groupBy(*quoted).count().toDF(*[f"c{i}" for i in range(len(columns))], "n")
    by_key = f"c{columns.index(key)}"
    placed = counted.selectExpr("*", f"xxhash64({by_key}) AS place").selectExpr("*", f"CAST(pmod(place, {CELLS}) AS INT) AS cell")
    counts = [0] * CELLS
    for cell, n in placed.groupBy("cell").agg({"n": "sum"}).collect():
        counts[cell] = n
    runs = spark.createDataFrame(fill_ring(counts, shards, points) or [(-1, 0, 0, 0, 0)],
                                 "run_cell INT, run_start BIGINT, run_end BIGINT, shard INT, first_slot BIGINT")
    order = ", ".join(["place", *[f"c{i}" for i in range(len(columns))]])
    ranked = placed.selectExpr("*", f"sum(n) OVER (PARTITION BY cell ORDER BY {order} ROWS UNBOUNDED PRECEDING) - n AS rank")
    # The runs number at most CELLS plus a few for each shard.
    joined = ranked.join(runs.hint("broadcast"), (ranked.cell == runs.run_cell) & (runs.run_start < ranked["rank"] + ranked.n) & (runs.run_end > ranked["rank"]))
    spread = joined.selectExpr(
        *[f"c{i} AS {name}" for i, name in enumerate(quoted)], "shard", "first_slot - run_start AS shift",
        "explode(sequence(greatest(rank, run_start), least(rank + n, run_end) - 1)) AS at")
    return spread.selectExpr(*quoted, "shard", "at + shift AS slot")


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, with its size in bytes and a checksum for the copy job.
    Row counts of any two shards differ by one at most."""
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr(
        "doc_id", "CAST(coalesce(octet_length(text), 0) + 1 AS BIGINT) AS size", "crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32")
    return assign_shards(docs, "doc_id", shards).selectExpr(
        "doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot", "CAST(NULL AS INT) AS grown_shard")
