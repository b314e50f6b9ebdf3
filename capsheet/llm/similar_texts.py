"""Groups of texts whose word n-grams nearly agree, found exactly.

A text is the set of its distinct shingles (runs of ``width`` words, as 64-bit hashes); two
texts link when their sets' Jaccard similarity reaches a threshold. The sets are joined in
tiles, banded by size: linked sets lie in the same or in adjacent bands, and differ in at
most ``d`` shingles, a number that the band sets. In each band the space of shingles is cut
into more than ``d`` slices, so linked sets agree wholly on some slice, and a tile has the
sets that agree on one. Texts that only share passages hardly ever share a tile.

Within a tile, each set is compared with one of them; hashed bitmaps first bound the overlap
from above by counting bits, and the sorted hashes of the pairs left are intersected. Only
tiles whose sets aren't all connected by then are looked at again, across the groups found.
Copies are one set throughout, so a text repeated any number of times costs as much as one.

Null and wordless texts have no shingles and stay alone, as do rows without an id. A text of
fewer than ``width`` words is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.llm.bytehash import mix
from capsheet.llm.joining import joined_groups
from capsheet.llm.language_model import count_parts
from capsheet.llm.membership import rows_among, rows_not_among
from capsheet.llm.shingles import linked_pairs, set_number, set_profiles, shingle_sets
from capsheet.llm.storage import released, stored


@lru_cache
def bands(percent: int, largest: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """First set size of every band, and by band the most shingles in which linked sets of it
    and the band below differ."""
    first = [1, 2]
    while first[-1] <= largest:
        first.append(max(first[-1] + 1, (first[-1] - 1) * 100 // percent + 1))
    edges = np.array(first)
    return edges[:-1], 2 * (edges[1:] - 1) * (100 - percent) // (100 + percent)


def tile_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tiles that each set belongs to, and the number of the set."""
    first, differ = bands(percent)
    size = np.array([len(s) for s in sets], np.int64)
    shingles, owner = np.concatenate([*sets, np.empty(0, np.uint64)]), np.repeat(np.arange(len(sets)), size)
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for above in (0, 1):
        band = np.maximum(np.searchsorted(first, size, "right") - 1, 0) + above
        d = differ[band]
        slices = d + 3 + d // 10
        part = (shingles >> np.uint64(32)) * slices[owner].astype(np.uint64) >> np.uint64(32)
        begin = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])) if len(part) else np.empty(0, np.int64)
        of, count = owner[begin], np.diff(np.append(begin, len(part)))
        total = np.add.reduceat(mix(shingles), begin) if len(begin) else np.empty(0, np.uint64)
        key = mix(total + mix(band[of].astype(np.uint64) << np.uint64(40) | part[begin]))
        # Of at least ``slices - d`` slices that linked sets agree on, one has two shingles or more, unless a
        # set has too few such slices. Then its others count too, and at last having none at all.
        full = np.bincount(of[count > 1], minlength=len(sets)) > d
        keep = (d[of] > 0) & ((count > 1) | ~full[of])
        keys.append(key[keep])
        owners.append(of[keep])
        sparse = np.flatnonzero((np.bincount(of, minlength=len(sets)) <= d) & (d > 0) & (size > 0))
        keys.append(mix(band[sparse].astype(np.uint64) + np.uint64(1 << 62)))
        owners.append(sparse)
    return np.concatenate(keys), np.concatenate(owners)


def _portions(sets: Iterator[np.ndarray], size: int = 1 << 17) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Different sets with their names, about ``size`` shingles at a time."""
    seen: set[int] = set()
    names, portion, n = [], [], 0
    for shingles in sets:
        if (name := set_number(shingles)) not in seen:
            seen.add(name)
            names.append(name)
            portion.append(shingles)
            n += len(shingles)
        if n >= size:
            yield np.array(names), portion
            names, portion, n = [], [], 0
    if portion:
        yield np.array(names), portion


def _tiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``(a, b, tile)``: in every tile, its first set with each of the others. ``tile`` is null where there are only two."""
    parts = count_parts(texts.sparkSession)

    def dealt(keys: list[np.ndarray], names: list[np.ndarray]) -> pa.RecordBatch:
        key, name = np.concatenate(keys), np.concatenate(names)
        part = (key % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        edge = np.searchsorted(part[order], np.arange(parts + 1))
        key, name = (key[order] >> np.uint64(32)).astype(np.uint32), name[order]
        return pa.RecordBatch.from_pydict({
            "part": pa.array(np.arange(parts, dtype=np.int32)),
            "keys": pa.array([key[a:b].tobytes() for a, b in zip(edge, edge[1:])], pa.binary()),
            "sets": pa.array([name[a:b].tobytes() for a, b in zip(edge, edge[1:])], pa.binary())})

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Enough keys at a time that every part gets many of them at once.
        keys, names, n, enough = [], [], 0, max(1 << 18, 100 * parts)
        for batch in released(batches):
            for name, sets in _portions(shingle_sets(batch.column(0), width)):
                key, owner = tile_keys(sets, percent)
                keys.append(key)
                names.append(name[owner])
                n += len(key)
                if n >= enough:
                    yield dealt(keys, names)
                    keys, names, n = [], [], 0
        if n:
            yield dealt(keys, names)

    def meet(part: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        key = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint32)
        name = np.frombuffer(b"".join(table["sets"].to_pylist()), np.int64)
        order = np.lexsort((name, key))
        key, name = key[order], name[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (name[1:] != name[:-1])
        key, name = key[new], name[new]
        begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
        count = np.diff(np.append(begin, len(key)))
        first, size = np.repeat(begin, count), np.repeat(count, count)
        other = np.flatnonzero(np.arange(len(key)) != first)
        return pa.table({"a": name[first[other]], "b": name[other],
                         "tile": pa.array(key[other].astype(np.int64) << 24 | part[0].as_py(), mask=size[other] < 3)})

    return texts.mapInArrow(scatter, "part int, keys binary, sets binary").groupBy("part").applyInArrow(meet, "a bigint, b bigint, tile bigint")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """For every row its id, ``n_shingles`` and ``component``: the smallest id reachable over links of
    ``percent`` similarity or more, its own included. Ids are integers and should be unique."""
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    profiles = stored(docs.select("doc", set_profiles(width)("text").alias("p")).select("doc", "p.n", "p.set", "p.bits"))
    classes = stored(profiles.where("n > 0 AND doc IS NOT NULL").groupBy("set", "n").agg(F.min("doc").alias("doc"), F.first("bits").alias("bits")))
    tiles = stored(_tiles(docs.where("doc IS NOT NULL").select("text"), width, percent))
    compared = tiles.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    links = stored(linked_pairs(compared, classes, docs, width, percent))
    # Tiles of three sets and more may hold links that the comparisons with their first set missed.
    nodes = tiles.where("tile IS NOT NULL").selectExpr("tile", "b AS node").union(tiles.where("tile IS NOT NULL").selectExpr("tile", "a").distinct())
    groups = joined_groups(nodes, links, compared, classes, docs, width, percent)

    of_set = classes.select("set", "doc").join(groups.withColumnRenamed("node", "set"), "set")
    names = of_set.groupBy("component").agg(F.min("doc").alias("name"))
    named = classes.select("set", "doc").join(of_set.join(names, "component").select("set", "name"), "set", "left").selectExpr("set", "coalesce(name, doc) AS name")
    return profiles.join(named, "set", "left").selectExpr(f"doc AS `{doc_id}`", "n AS n_shingles", "IF(n > 0 AND doc IS NOT NULL, name, doc) AS component")


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group: that of smallest id, or one of them if several rows have
    it. Rows without an id come last. Null and wordless texts stay."""
    # Ids may repeat or be missing, so a row is named by its id and text.
    named = docs.withColumn("__row", F.xxhash64(F.col(doc_id).cast("bigint"), text))
    groups = stored(similar_groups(named, "__row", text, width, percent).where("n_shingles > 0"))
    rows = groups.join(named.select("__row", F.col(doc_id).cast("bigint").alias("id")).distinct(), "__row")
    best = rows.groupBy("component").agg(F.expr("min(struct(id IS NULL, id, __row)).__row AS best"))
    kept = rows_not_among(named, stored(rows.join(best, "component").where("__row != best").select("__row").distinct()))
    # What is left of a group is one row, or rows with the same id and text.
    same = stored(groups.groupBy("__row").count().where("count > 1").select("__row"))
    if not same.isEmpty():
        kept = rows_not_among(kept, same).union(rows_among(kept, same).select(kept.columns).dropDuplicates(["__row"]))
    return kept.select(docs.columns)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among the documents: four-word shingles, 85 % alike or more."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), width=4, percent=85).withColumnRenamed("component", "component_id")
