"""Approximate nearest neighbours by cosine, from a neighbour graph built in Spark.

NN-descent starts from rough neighbours (vectors close on random lines, compared in blocks of
fixed size) and improves them by joins: the neighbours of a vector are probably neighbours of
one another, so each vector's neighbourhood is gathered, compared within itself, and every
member keeps the best it has met. A query then searches the graph greedily: it follows the
neighbours of the nearest vectors found so far until none of them leads to a nearer one.

The work follows the table: joins go on until they change few neighbours, and searches follow
more vectors at a time until a sample of queries finds nearly all that a comparison with every
vector finds.

Equal vectors are one node, so copies in any number neither crowd a neighbourhood nor a task.
Vectors that are null, zero, of an unusual length, or hold a null or non-finite component take
no part. Ids should be unique; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.llm.storage import stored

NEIGHBOURS = 24
BLOCK = 2048
LINES = 3
#: The graph is done when a round changes no more than this share of its edges.
CHANGED = 0.01
#: Nearest vectors that a search keeps and follows, at least.
BEAM = 400
#: Share of the true neighbours that searches must find, and the number of queries it is measured on.
RECALL = 0.95
SAMPLE = 200

#: Nodes that one task answers searches for, about.
PART = 4096

#: ``fresh`` edges are new in this round.
EDGES = "node bigint, other bigint, near float, fresh boolean"


def usable_vectors(df: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """``(id, vector)`` of the vectors that take part, as doubles."""
    rows = df.selectExpr(f"CAST(`{vector_id}` AS BIGINT) AS id", f"CAST(`{vector}` AS ARRAY<DOUBLE>) AS vector").where(
        "id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length[0] if length else 0))


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float32) -> np.ndarray:
    """Packed rows of ``kind`` as a matrix."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1) if rows else np.empty((0, 1), kind)


def _edges(node: np.ndarray, other: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": node, "other": other, "near": near.astype(np.float32), "fresh": np.ones(len(node), bool)})


def _best(names: np.ndarray, near: np.ndarray, k: int, least: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Of a square of similarities, the ``k`` best of every row that beat its ``least``."""
    np.fill_diagonal(near, -9)
    k = min(k, len(names) - 1)
    if k < 1:
        return names[:0], names[:0], near[:0, 0]
    top = np.argpartition(-near, k - 1, 1)[:, :k]
    found = np.take_along_axis(near, top, 1)
    row, column = np.nonzero(found > (-8 if least is None else least[:, None]))
    return names[row], names[top[row, column]], found[row, column]


def _start(nodes: DataFrame, line: int) -> DataFrame:
    """Best neighbours within blocks of vectors that are close on a random line."""
    @F.arrow_udf("float")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = _matrix(batch)
            yield pa.array(x @ np.random.default_rng(line).normal(size=x.shape[1]).astype(np.float32), pa.float32())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows = np.empty(0, np.int64), []
        for batch in batches:
            names, rows = np.append(names, batch["node"].to_numpy()), rows + batch["unit"].to_pylist()
            while len(rows) >= 2 * BLOCK:
                x = _matrix(pa.array(rows[:BLOCK]))
                yield _edges(*_best(names[:BLOCK], x @ x.T, NEIGHBOURS))
                names, rows = names[BLOCK:], rows[BLOCK:]
        if rows:
            x = _matrix(pa.array(rows))
            yield _edges(*_best(names, x @ x.T, NEIGHBOURS))

    # A vector only meets those of its partition, so each has a full block at least.
    partitions = max(1, min(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), nodes.count() // BLOCK))
    placed = nodes.select("node", "unit", place("unit").alias("place"))
    return placed.repartitionByRange(partitions, "place", "node").sortWithinPartitions("place", "node").select("node", "unit").mapInArrow(compare, EDGES)


def _keep_best(edges: DataFrame) -> DataFrame:
    """Each node's nearest neighbours."""
    def merge(table: pa.Table) -> pa.Table:
        node, other, near, fresh = (table[c].to_numpy() for c in ("node", "other", "near", "fresh"))
        # A pair met again may have another similarity by rounding. It keeps the one it had, and isn't fresh.
        order = np.lexsort((-near, fresh, other, node))
        order = order[np.concatenate([[True], (node[order][1:] != node[order][:-1]) | (other[order][1:] != other[order][:-1])])] if len(order) else order
        order = order[np.lexsort((other[order], -near[order], node[order]))]
        node, other, near, fresh = node[order], other[order], near[order], fresh[order]
        first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])) if len(node) else np.empty(0, np.int64)
        rank = np.arange(len(node)) - np.repeat(first, np.diff(np.append(first, len(node))))
        keep = rank < NEIGHBOURS
        return pa.table({"node": node[keep], "other": other[keep], "near": near[keep], "fresh": fresh[keep]})

    return edges.groupBy(_part(edges, "node")).applyInArrow(merge, EDGES)


def _part(df: DataFrame, column: str) -> F.Column:
    return F.expr(f"pmod(xxhash64({column}), {int(df.sparkSession.conf.get('spark.sql.shuffle.partitions'))})").alias("part")


def _improve(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round: compare every vector's neighbours, and those it is a neighbour of, with one another."""
    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table["hub"].to_numpy(), kind="stable")
        hub, names, least = (table[c].to_numpy()[order] for c in ("hub", "node", "least"))
        x = _matrix(table["half"], np.float16)[order]
        edge = np.flatnonzero(np.concatenate([[True], hub[1:] != hub[:-1], [True]])) if len(hub) else [0]
        found = []
        for a, b in zip(edge, edge[1:]):
            own = x[a:b].astype(np.float32)
            found.append(_best(names[a:b], own @ own.T, 8, least[a:b]))
        return pa.Table.from_batches([_edges(*(np.concatenate(c) for c in zip(*found)))]) if found else table.select([]).slice(0, 0)

    both = graph.selectExpr("node AS hub", "other AS node").union(graph.selectExpr("other", "node")).distinct()
    some = both.withColumn("rank", F.expr("row_number() OVER (PARTITION BY hub ORDER BY xxhash64(hub, node))")).where(f"rank <= {2 * NEIGHBOURS}").drop("rank")
    least = graph.groupBy("node").agg(F.expr(f"IF(count(*) < {NEIGHBOURS}, -8F, min(near))").alias("least"))
    with_vectors = some.join(nodes.select("node", "half").join(least, "node"), "node")
    return _keep_best(graph.withColumn("fresh", F.lit(False)).union(with_vectors.groupBy(_part(graph, "hub")).applyInArrow(compare, EDGES)))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``(node, other, near)``: about :data:`NEIGHBOURS` near neighbours of every node. ``nodes`` has
    ``node``, its unit vector as packed floats in ``unit`` and as half floats in ``half``."""
    start = _start(nodes, 0)
    for line in range(1, LINES):
        start = start.union(_start(nodes, line))
    graph = stored(_keep_best(start))
    while True:
        graph = stored(_improve(graph, nodes))
        fresh, n = graph.selectExpr("count_if(fresh)", "count(1)").first()
        if fresh <= CHANGED * n:
            return graph.drop("fresh")


STATE = "query bigint, unit binary, ids binary, near binary, ask binary"


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """``(query, node, near)``: the ``beam`` nearest nodes found for each query. ``queries`` has ``query``,
    ``unit``, and in ``ask`` the packed ids of the nodes to start from."""
    # A query asks every part that holds one of its nodes, so parts follow the nodes and not the cluster.
    parts = nodes.count() // PART + 1
    links = graph.groupBy("node").agg(F.collect_list("other").alias("others"))  # NEIGHBOURS at most
    places = stored(nodes.select("node", "unit").join(links, "node", "left").withColumn("part", F.expr(f"pmod(node, {parts})")))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for query, unit, near, wanted in zip(*(batch[c].to_pylist() for c in ("query", "unit", "near", "ask"))):
                wanted, near = np.frombuffer(wanted, np.int64), np.frombuffer(near, np.float32)
                least = float(near[-1]) if len(near) >= beam else -8.0
                out += [(int(p), query, unit, least, wanted[wanted % parts == p].tobytes()) for p in np.unique(wanted % parts)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.float32(), pa.binary()))],
                                             ["part", "query", "unit", "least", "ask"])

    def answer(asked: pa.Table, here: pa.Table) -> pa.Table:
        order = np.argsort(here["node"].to_numpy())
        names, x = here["node"].to_numpy()[order], _matrix(here["unit"])[order]
        links = [here["others"][int(k)].as_py() or [] for k in order]
        out = []
        for query, unit, least, wanted in zip(*(asked[c].to_pylist() for c in ("query", "unit", "least", "ask"))):
            at = np.searchsorted(names, np.frombuffer(wanted, np.int64))
            near = x[at] @ np.frombuffer(unit, np.float32)
            keep = near > least
            at, near = at[keep], near[keep]
            out.append((query, names[at].tobytes(), near.tobytes(), np.array([len(links[k]) for k in at], np.int32).tobytes(), np.array([i for k in at for i in links[k]], np.int64).tobytes()))
        return pa.table({n: pa.array([r[k] for r in out], t) for k, (n, t) in enumerate((("query", pa.int64()), *((c, pa.binary()) for c in ("ids", "near", "sizes", "links"))))})

    def follow(before: pa.Table, answers: pa.Table) -> pa.Table:
        ids, near = (np.frombuffer(before[c][0].as_py(), t) for c, t in (("ids", np.int64), ("near", np.float32)))
        new, how_near, sizes, links = (np.frombuffer(b"".join(answers[c].to_pylist()), t) for c, t in (("ids", np.int64), ("near", np.float32), ("sizes", np.int32), ("links", np.int64)))
        edge = np.concatenate([[0], np.cumsum(sizes)])
        fresh = np.flatnonzero(~np.isin(new, ids))
        every, score = np.concatenate([ids, new[fresh]]), np.concatenate([near, how_near[fresh]])
        order = np.lexsort((every, -score))[:beam]
        # What was known before has been followed; follow those that have just come into the beam.
        come = fresh[order[order >= len(ids)] - len(ids)]
        wanted = np.unique(np.concatenate([np.empty(0, np.int64), *(links[edge[k]:edge[k + 1]] for k in come)]))
        wanted = wanted[~np.isin(wanted, every)]
        return pa.table({"query": before["query"], "unit": before["unit"], **{n: pa.array([v.tobytes()], pa.binary()) for n, v in (("ids", every[order]), ("near", score[order]), ("ask", wanted))}})

    state = stored(queries.selectExpr("query", "unit", "CAST('' AS BINARY) AS ids", "CAST('' AS BINARY) AS near", "ask"))
    while not state.where("length(ask) > 0").isEmpty():
        asked = state.where("length(ask) > 0").mapInArrow(ask, "part bigint, query bigint, unit binary, least float, ask binary")
        answers = asked.groupBy("part").cogroup(places.groupBy("part")).applyInArrow(answer, "query bigint, ids binary, near binary, sizes binary, links binary")
        state = stored(state.groupBy("query").cogroup(answers.groupBy("query")).applyInArrow(follow, STATE))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = [len(x) // 8 for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"query": np.repeat(batch["query"].to_numpy(), size), "node": np.frombuffer(b"".join(batch["ids"].to_pylist()), np.int64),
                                              "near": np.frombuffer(b"".join(batch["near"].to_pylist()), np.float32)})

    return state.select("query", "ids", "near").mapInArrow(unpack, "query bigint, node bigint, near float")


def true_neighbours(nodes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query, near)``: how near the ``k`` nearest other nodes are to each of a few queries, by comparison with all."""
    few = queries.select("query", "unit").toArrow()
    names, x = few["query"].to_numpy(), _matrix(few["unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(names):
                near = x @ _matrix(batch["unit"]).T
                near[names[:, None] == batch["node"].to_numpy()] = -9
                best = -np.sort(-near, 1)[:, :k]
                yield pa.RecordBatch.from_pydict({"query": np.repeat(names, best.shape[1]), "near": best.ravel()})

    found = nodes.select("node", "unit").mapInArrow(compare, "query bigint, near float").where("near > -8")
    return found.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query ORDER BY near DESC)")).where(f"rank <= {k}").drop("rank")


def sufficient_beam(graph: DataFrame, nodes: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> tuple[int, float]:
    """The beam, doubled from ``beam`` as often as needed, with which a sample of ``queries`` finds
    :data:`RECALL` of its ``k`` nearest nodes, and the share found. A beam as large as the table follows all it can reach."""
    sample = stored(queries.orderBy(F.xxhash64("query"), "query").limit(SAMPLE))
    true = stored(true_neighbours(nodes, sample, k))
    farthest, wanted, n = true.groupBy("query").agg(F.min("near").alias("farthest")), true.count(), nodes.count()
    while True:
        found = search(graph, nodes, sample, beam).where("node != query").join(farthest, "query").where("near >= farthest - 1e-6")
        hits = found.groupBy("query").count().agg(F.sum(F.least("count", F.lit(k)))).first()[0] or 0
        recall = hits / wanted if wanted else 1.0
        if recall >= RECALL or beam >= n:
            return beam, recall
        beam *= 2


def nearest(df: DataFrame, queries: str, k: int = 5, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest other rows found for every row that satisfies
    ``queries``, a condition on ``id``; by cosine in double precision."""
    rows = stored(usable_vectors(df, vector_id, vector))
    # Of equal vectors, no more than k + 1 can be among the nearest.
    copies = rows.withColumn("rank", F.expr("row_number() OVER (PARTITION BY vector ORDER BY id)")).where(f"rank <= {k + 1}")
    copies = copies.groupBy("vector").agg(F.min("id").alias("node"), F.collect_list("id").alias("ids"))

    @F.arrow_udf("struct<unit: binary, half: binary>")
    def scaled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = np.array(batch.to_pylist(), np.float64).reshape(len(batch), -1)
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            yield pa.StructArray.from_arrays([pa.array([r.tobytes() for r in x.astype(kind)], pa.binary()) for kind in (np.float32, np.float16)], ["unit", "half"])

    nodes = stored(copies.select("node", "ids", "vector", scaled("vector").alias("s")).select("node", "ids", "vector", "s.*"))
    graph = neighbour_graph(nodes)

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([np.array(x.as_py(), np.int64).tobytes() for x in batch], pa.binary())

    # A query is a row of the graph: it starts from itself and its neighbours.
    asked = stored(rows.where(queries).select(F.col("id").alias("query"), "vector").join(nodes.select("node", "vector", "unit"), "vector"))
    links = graph.groupBy("node").agg(F.collect_list("other").alias("others"))
    starts = asked.select("node", "unit").distinct().join(links, "node", "left").select(
        F.col("node").alias("query"), "unit", packed(F.expr("concat(array(node), coalesce(others, array()))")).alias("ask"))
    starts = stored(starts)
    beam, _ = sufficient_beam(graph, nodes, starts, k)
    found = search(graph, nodes, starts, beam).withColumn("rank", F.expr("row_number() OVER (PARTITION BY query ORDER BY near DESC, node)")).where(f"rank <= {4 * k}")
    pairs = found.selectExpr("query AS of", "node").join(nodes.selectExpr("node", "ids", "vector AS other"), "node").join(asked.selectExpr("node AS of", "query", "vector"), "of")

    @F.arrow_udf("double")
    def cosine(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            x, y = (np.array(v.to_pylist(), np.float64).reshape(len(v), -1) for v in (left, right))
            yield pa.array((x * y).sum(1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)), pa.float64())

    scored = pairs.select("query", "ids", cosine("vector", "other").alias("score")).selectExpr("query AS query_id", "explode(ids) AS id", "score").where("id != query_id")
    return scored.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)")).where(f"rank <= {k}").select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), "id % 50 = 0").withColumnRenamed("id", "vec_id")
