"""Links that remain to be found between groups of sets, once each set was compared with some others.

Sets that share a tile may link. Where a tile's sets aren't all in one group yet, pairs across its
groups are looked at: first those whose bitmaps differ least, over which nearly all such groups
meet, then all that the bitmaps allow to link. The bitmaps have room for 16 bits a shingle and more
(less for very large sets), so few pairs pass that don't link.

A large tile is cut into cells, each with two of its parts, so that no task has all its sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsheet.llm.components import connected_components
from capsheet.llm.language_model import count_parts
from capsheet.llm.membership import made_among
from capsheet.llm.shingles import bitmap, linked_pairs, shingle_sets
from capsheet.llm.storage import stored

#: Pairs first compared for each set that isn't in its tile's largest group.
CLOSEST = 4
#: Sets in one part of a tile.
PART = 2048


def across(members: pa.Table, percent: int, closest: int | None = None) -> pa.Table:
    """Pairs of each tile's sets that aren't in one component, if sizes and bitmaps allow a link;
    with ``closest``, only so many for a set, those whose bitmaps differ least. Sets of one ``side``
    meet elsewhere, unless it is -1. Further rows name every ``whole`` tile that has more such pairs."""
    order = np.lexsort((members["component"].to_numpy(), members["tile"].to_numpy()))
    tile, node, component, size, side = (members[c].to_numpy()[order] for c in ("tile", "node", "component", "n", "side"))
    bits = members["bits"].take(pa.array(order)).to_pylist()
    edge = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1], [True]])) if len(tile) else [0]
    whole, more = members["whole"].to_numpy()[order], set()
    found = [np.empty((2, 0), np.int64)]
    for i, j in zip(edge, edge[1:]):
        words = min(map(len, bits[i:j])) // 8
        maps = np.stack([np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, words), 0) for b in bits[i:j]])
        own, n, name, part = component[i:j], size[i:j], node[i:j], side[i:j]
        # Every pair has a set outside the largest component.
        kinds, count = np.unique(own, return_counts=True)
        largest = kinds[count.argmax()]
        for k in np.flatnonzero(own != largest):
            other = np.flatnonzero(((own > own[k]) | (own == largest)) & ((part != part[k]) | (part == -1)))
            least = -(-percent * (n[other] + n[k]) // (100 + percent))
            other, least = (v[least <= np.minimum(n[other], n[k])] for v in (other, least))
            fits = (np.bitwise_count(maps[k] & ~maps[other]).sum(1) <= n[k] - least) & (np.bitwise_count(maps[other] & ~maps[k]).sum(1) <= n[other] - least)
            other = other[fits]
            if closest and len(other) > closest:
                other = other[np.argpartition(np.bitwise_count(maps[k] ^ maps[other]).sum(1), closest)[:closest]]
                more.add(int(whole[i]))
            found.append(np.sort(np.stack([np.full(len(other), name[k]), name[other]]), axis=0))
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    a, b = (pa.concat_arrays([pa.array(p), pa.nulls(len(more), pa.int64())]) for p in pairs)
    return pa.table({"a": a, "b": b, "whole": pa.concat_arrays([pa.nulls(pairs.shape[1], pa.int64()), pa.array(list(more), pa.int64())])})


def joined_groups(tiles: DataFrame, links: DataFrame, compared: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(node, component)`` of all sets with links, those found here included.

    ``tiles`` has the sets (``node``) of every ``tile``; ``links`` and ``compared`` have pairs ``(a, b)`` with a < b;
    ``classes`` and ``docs`` are as for ``linked_pairs``."""
    groups = stored(connected_components(links))
    maps = None
    part = F.expr(f"pmod(xxhash64(tile), {count_parts(docs.sparkSession)})").alias("part")
    for closest in (CLOSEST, None):
        members = tiles.join(groups, "node", "left").selectExpr("tile", "node", "coalesce(component, node) AS component")
        # Sets that are alike in much share many tiles. Of tiles with the same sets, one will do.
        still_open = members.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.expr("bit_xor(xxhash64(node)) AS sets"), F.count("*").alias("n")) \
            .where("low != high").groupBy("sets", "n").agg(F.min("tile").alias("tile")).selectExpr("tile", f"ceil(n / {PART}) AS parts")
        members = stored(members.join(still_open, "tile"))
        if members.isEmpty():
            break
        if maps is None:
            wanted = members.select("node").distinct().join(classes.selectExpr("set AS node", "n", "doc"), "node")
            maps = stored(made_among(docs, wanted.select("doc", "node", "n"), "text", lambda texts: (bitmap(s, 16) for s in shingle_sets(texts, width)))
                          .select("node", "n", F.col("made").alias("bits")))
        cells = members.selectExpr("*", "pmod(xxhash64(node), parts) AS own", "explode(sequence(0L, parts - 1)) AS other").selectExpr(
            "tile AS whole", "IF(parts = 1, tile, xxhash64(tile, least(own, other), greatest(own, other))) AS tile", "node", "component", "IF(own = other, -1, CAST(own > other AS INT)) AS side")
        met = stored(cells.join(maps, "node").groupBy(part).applyInArrow(_with(percent, closest), "a bigint, b bigint, whole bigint"))
        pairs = stored(met.where("whole IS NULL").select("a", "b").distinct().join(compared, ["a", "b"], "left_anti"))
        # The other tiles have no pairs left to compare.
        tiles = tiles.join(met.where("whole IS NOT NULL").selectExpr("whole AS tile").distinct(), "tile", "left_semi")
        compared = compared.union(pairs)
        found = stored(linked_pairs(pairs, classes, docs, width, percent))
        if not found.isEmpty():
            links = links.union(found)
            groups = stored(connected_components(links))
    return groups


def _with(percent: int, closest: int | None):
    return lambda table: across(table, percent, closest)
