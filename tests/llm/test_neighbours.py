"""Nearest neighbours of random vectors."""

import numpy as np

from capsheet.llm import neighbours
from capsheet.llm.storage import stored


def test_fewer_vectors_than_partitions(spark):
    x = np.random.default_rng(8).normal(size=(30, 6))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = neighbours.nearest(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id int, embedding array<double>"), "id < 10").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T
    assert {(r.query_id, r["rank"]): r.id for r in found} == {(q, k): int(np.argsort(-near[q])[k]) for q in range(10) for k in range(1, 6)}


def test_searches_widen_until_they_find_nearly_all(spark):
    x = np.random.default_rng(9).normal(size=(5000, 32)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1)[:, None]
    nodes = stored(spark.createDataFrame([(k, v.tobytes(), v.astype(np.float16).tobytes()) for k, v in enumerate(x)], "node bigint, unit binary, half binary"))
    graph = neighbours.neighbour_graph(nodes)
    far = np.array([4999]).tobytes()  # every search starts from the same vector
    queries = spark.createDataFrame([(k, x[k].tobytes(), far) for k in range(60)], "query bigint, unit binary, ask binary")
    beam, recall = neighbours.sufficient_beam(graph, nodes, queries, 5, beam=5)
    assert beam > 5 and recall >= neighbours.RECALL
    near = x[:60] @ x.T
    near[np.arange(60), np.arange(60)] = -9
    found = {(r.query, r.node) for r in neighbours.search(graph, nodes, queries, beam).collect()}
    assert np.mean([(q, int(i)) in found for q in range(60) for i in np.argsort(-near[q])[:5]]) >= neighbours.RECALL


def test_no_neighbour_takes_two_places(spark):
    x = np.random.default_rng(10).normal(size=(3000, 32)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1)[:, None]
    graph = neighbours.neighbour_graph(stored(spark.createDataFrame([(k, v.tobytes(), v.astype(np.float16).tobytes()) for k, v in enumerate(x)], "node bigint, unit binary, half binary")))
    assert graph.select("node", "other").distinct().count() == graph.count() == len(x) * neighbours.NEIGHBOURS
