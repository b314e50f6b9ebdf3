"""Near copies by MinHash against all pairs, on random texts made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from capsheet.llm import joining, minhash
from capsheet.llm.bytehash import mix
from capsheet.llm.shingles import bitmap


def test_signatures_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(1)
    for size, shared in ((5, 4), (40, 30), (3000, 2000)):
        agree = []
        for _ in range(60):
            items = mix(rng.integers(0, 2**62, 2 * size - shared).astype(np.uint64))
            a, b = np.sort(items[:size]), np.sort(items[size - shared:])
            agree.append((minhash.signature(a) == minhash.signature(b)).mean())
        assert abs(np.mean(agree) - shared / (2 * size - shared)) < 0.05


@pytest.mark.parametrize("part", [6, 2048])
def test_near_copies_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(joining, "PART", part)  # sets in one part of a bucket
    rng = random.Random(7)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    plain = [[word() for _ in range(rng.randrange(5, 90))] for _ in range(50)]
    # Made-up copies with words changed, so that many lie close to the threshold.
    near = [" ".join(w if rng.random() > 0.03 else "Changed" for w in plain[k % 5]) for k in range(120)]
    texts = [" ".join(t) for t in plain] + near + [None, "", " \n ", "one", "One", "one two", near[0], near[0]]
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in range(8):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, set int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component) for r in minhash.near_copies(docs, width=4).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_only_tiles_with_pairs_left_are_looked_at_again():
    # Made-up sets that all may link: six in tile 1, of which each meets four others at first, and three in tile 2.
    bits, tile = bitmap(mix(np.arange(40, dtype=np.uint64)), 16), np.repeat([1, 2], [6, 3])
    members = pa.table({"whole": tile, "tile": tile, "node": np.arange(9), "component": np.arange(9), "n": np.full(9, 40), "side": np.full(9, -1), "bits": [bits] * 9})
    found = joining.across(members, 80, 4).to_pylist()
    assert [r["whole"] for r in found if r["a"] is None] == [1]
    assert {(r["a"], r["b"]) for r in found if (r["a"] or 0) > 5} == {(6, 7), (6, 8), (7, 8)}
    assert len(joining.across(members, 80)) == 15 + 3


def test_tables_without_near_copies(spark):
    schema = "doc_id bigint, text string"
    assert minhash.near_copies(spark.createDataFrame([], schema)).isEmpty()
    found = minhash.near_copies(spark.createDataFrame([(1, "a b"), (2, None), (None, "a b"), (3, "c")], schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 1, 1), (2, 0, 2), (None, 1, None), (3, 1, 3)], key=str)
