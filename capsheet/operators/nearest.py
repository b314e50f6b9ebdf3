"""Nearest rows by Euclidean distance, without comparing all pairs.

Space is cut into cells by a k-d tree: each split halves a sample of the rows along the widest
dimension. Every row first looks for neighbours in its own cell. Their distance then tells which
other cells could hold nearer ones, and the row is sent only to those. A cell holds some thousands
of rows, whatever the size of the table, and is cut again in the same way while it is searched, so
the work for a row hardly grows with the table.

Rows are folded before cells are searched: of rows at one point, a few stand for all as
neighbours, and those of one owner ask once. A point that a third of all rows share thus costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsheet.session import checkpoint_root

# Rows that the tree is built from. They decide how well cells are balanced, not what is found.
SAMPLE = 100_000
# Rows of a cell, and of the smaller cells that it is cut into while it is searched.
CELL, SMALL_CELL = 8000, 200
# Most asking rows that one task compares with a cell at a time.
ASKING = 20_000


class Cells:
    """A k-d tree whose leaves, the cells, cover all space."""

    def __init__(self, points: np.ndarray, most: float):
        """Split until no cell has more than ``most`` of the points, except where they coincide."""
        full = np.full(points.shape[1], np.inf)
        low, high, axes, at, below, cell = [-full], [full], [], [], [], []
        todo, self.count = [points], 0
        for node, inside in enumerate(todo):  # grows meanwhile; the children of a node stand side by side
            todo[node] = None
            width = np.ptp(inside, axis=0) if len(inside) > most else np.zeros(1)
            axis = int(width.argmax())
            if not width[axis] > 0:
                axes.append(-1), at.append(0.0), below.append(0), cell.append(self.count)
                self.count += 1
                continue
            along = inside[:, axis]
            middle = np.median(along)
            if not (along < middle).any():
                middle = along[along > middle].min()
            axes.append(axis), at.append(middle), below.append(len(todo)), cell.append(-1)
            todo += [inside[along < middle], inside[along >= middle]]
            end, start = high[node].copy(), low[node].copy()
            end[axis] = start[axis] = middle
            low += [low[node], start]
            high += [end, high[node]]
        self.low, self.high = np.stack(low), np.stack(high)
        self.axis, self.at, self.below, self.cell = np.array(axes), np.array(at), np.array(below), np.array(cell)

    def home(self, x: np.ndarray) -> np.ndarray:
        """The cell that each point lies in; a cell includes its lower bounds."""
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(rows := rows[self.axis[node[rows]] >= 0]):
            here = node[rows]
            node[rows] = self.below[here] + (x[rows, self.axis[here]] >= self.at[here])
        return self.cell[node]

    def within(self, x: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a cell that is nearer to it than its ``reach``."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for start in range(0, len(x), 1000):
            rows = np.arange(start, min(start + 1000, len(x)))
            node = np.zeros(len(rows), np.int64)
            while len(rows):
                gap = np.maximum(np.maximum(self.low[node] - x[rows], x[rows] - self.high[node]), 0)
                near = (gap**2).sum(1) < reach[rows]**2
                rows, node = rows[near], node[near]
                leaf = self.axis[node] < 0
                found.append((rows[leaf], self.cell[node[leaf]]))
                rows, node = np.repeat(rows[~leaf], 2), (self.below[node[~leaf], None] + [0, 1]).ravel()
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _points(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _first(rows: np.ndarray, others: np.ndarray, far: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of each row, and their places from 0."""
    order = np.lexsort((far, rows))
    rows, others, far = rows[order], others[order], far[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return tuple(v[place < k] for v in (rows, others, far, place))


def nearest_in_cell(x: np.ndarray, owner: np.ndarray, reach: np.ndarray, y: np.ndarray, owners: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``x``, rows of ``y`` and their distances: for each ``x`` the ``k`` nearest of other owners that
    aren't farther than its ``reach``."""
    if not len(x) or not len(y):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    cells = Cells(y, SMALL_CELL)
    there = cells.home(y)
    order = np.argsort(there, kind="stable")
    starts = np.searchsorted(there[order], np.arange(cells.count + 1))
    middle = y.mean(0)
    # Squares from products are quick but inexact by less than this; what they let through is measured exactly.
    blur = 1e-13 * max(((x - middle)**2).sum(1).max(), ((y - middle)**2).sum(1).max())

    def compare(rows: np.ndarray, cell: np.ndarray, first: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        by_cell = np.argsort(cell, kind="stable")
        rows, ends = rows[by_cell], np.searchsorted(cell[by_cell], np.arange(cells.count + 1))
        for c in np.flatnonzero(np.diff(ends)):
            inside = order[starts[c]:starts[c + 1]]
            b = y[inside] - middle
            for i in range(ends[c], ends[c + 1] if len(inside) else ends[c], 2000):
                asking = rows[i:min(i + 2000, ends[c + 1])]
                a = x[asking] - middle
                squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
                limit = reach[asking]**2
                if first:
                    squares[owner[asking, None] == owners[inside]] = np.inf
                    if len(inside) > k:
                        limit = np.minimum(limit, np.partition(squares, k - 1, axis=1)[:, k - 1])
                at, other = np.nonzero(squares <= limit[:, None] + 4 * blur)
                at, other = asking[at], inside[other]
                keep = owner[at] != owners[other]
                at, other = at[keep], other[keep]
                yield at, other, np.sqrt(((x[at] - y[other])**2).sum(1))

    def gathered(parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return tuple(np.concatenate(v) for v in zip((np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), *parts))

    new = np.flatnonzero(np.isinf(reach))
    home = np.full(len(x), -1)
    home[new] = cells.home(x[new])
    *near, place = _first(*gathered(list(compare(new, home[new], True))), k)
    reach = reach.copy()
    reach[near[0][place == k - 1]] = near[2][place == k - 1]
    rows, cell = cells.within(x, reach)
    away = cell != home[rows]
    return _first(*gathered([near, *compare(rows[away], cell[away], False)]), k)[:3]


def nearest_rows(rows: DataFrame, k: int, slack: float = 1.0, cells: int | None = None) -> DataFrame:
    """``(id, rank, other, distance)``: for every row the ``k`` nearest of other owners, ``distance`` exact.

    ``rows`` has ``id`` (bigint, unique), ``owner`` (string) and ``x`` (array of finite doubles). With ``slack`` above 1,
    cells that could only hold rows nearer by less than that factor aren't searched, so a distance may be
    ``slack`` times the true one at most. Ties may fall either way. Read ``rows`` from storage: it is used several times."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = rows.count()
    if not n:
        return spark.createDataFrame([], "id bigint, rank int, other bigint, distance double")
    size = len(rows.first()["x"])
    sample = _points(rows.select("x").sample(min(1.0, SAMPLE / n), seed=5).limit(2 * SAMPLE).toArrow()["x"], size)
    space = Cells(sample, max(len(sample) / (cells or max(n / CELL, 32)), 16))

    # Of rows at one point, the first 2k when owners take turns leave k of others to any owner, if there are so many.
    turn = rows.withColumn("turn", F.row_number().over(Window.partitionBy("x", "owner").orderBy("id"))).where(f"turn <= {k}")
    stand_ins = turn.withColumn("place", F.row_number().over(Window.partitionBy("x").orderBy("turn", "id"))).where(f"place <= {2 * k}").select("id", "owner", "x")
    asking = rows.groupBy("x", "owner").agg(F.min("id").alias("id")).select("id", "owner", "x")

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(space.home(_points(batch["x"], size)), pa.int32()))

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, home = _points(batch["x"], size), batch["cell"].to_numpy()
            for i in range(0, len(x), 1000):
                row, cell = space.within(x[i:i + 1000], batch["reach"].to_numpy()[i:i + 1000] / slack)
                away = cell != home[row + i]
                yield batch.drop_columns(["cell"]).take(pa.array(row[away] + i)).append_column("cell", pa.array(cell[away], pa.int32()))

    def compared(asked: pa.Table, there: pa.Table) -> pa.Table:
        owner = pa.concat_arrays([part for t in (asked, there) for part in t["owner"].chunks] or [pa.array([], pa.string())]).dictionary_encode(null_encoding="encode").indices.to_numpy()
        row, other, far = nearest_in_cell(_points(asked["x"], size), owner[:len(asked)], asked["reach"].to_numpy(),
                                          _points(there["x"], size), owner[len(asked):], k)
        return pa.table({"ask": asked["id"].take(pa.array(row)), "other": there["id"].take(pa.array(other)), "distance": far})

    def search(asked: DataFrame) -> DataFrame:
        # A cell that many rows ask is searched in several tasks.
        shares = asked.groupBy("cell").agg(F.expr(f"CAST(ceil(count(1) / {ASKING}) AS INT) AS parts"))
        left = asked.join(F.broadcast(shares), "cell").selectExpr("cell", "pmod(xxhash64(id), parts) AS part", "id", "owner", "x", "reach")
        right = stand_ins.join(F.broadcast(shares), "cell").selectExpr("cell", "explode(sequence(0L, parts - 1L)) AS part", "id", "owner", "x")
        return left.groupBy("cell", "part").cogroup(right.groupBy("cell", "part")).applyInArrow(compared, "ask bigint, other bigint, distance double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("ask").orderBy("distance", "other")
        return found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}")

    row = "id bigint, owner string, x array<double>"
    stand_ins = stand_ins.mapInArrow(at_home, f"{row}, cell int").checkpoint()
    asking = asking.mapInArrow(at_home, f"{row}, cell int").checkpoint()
    near = search(asking.selectExpr("*", "double('infinity') AS reach")).checkpoint()
    reach = near.groupBy("ask").agg(F.expr(f"IF(count(1) < {k}, double('infinity'), max(distance)) AS reach"))
    wider = asking.join(reach, asking["id"] == reach["ask"], "left").selectExpr("id", "owner", "x", "coalesce(reach, double('infinity')) AS reach", "cell") \
        .mapInArrow(elsewhere, f"{row}, reach double, cell int")
    found = best(near.union(search(wider)))
    return rows.join(asking.selectExpr("x", "owner", "id AS ask"), ["x", "owner"]).join(found, "ask").select("id", "rank", "other", "distance")
