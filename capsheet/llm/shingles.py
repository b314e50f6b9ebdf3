"""Texts as sets of word n-grams (shingles), and the exact comparison of such sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsheet.llm.bytehash import SPACED_WORDS, blocks, mix, utf8, word_hashes
from capsheet.llm.membership import made_among
from capsheet.llm.storage import released, stored


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order."""
    data, starts = utf8(column)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for i, j in blocks(starts):
        words, rows = word_hashes(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i], SPACED_WORDS)
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        whole = sum(padded[k:k + len(words)] * factors[k] for k in range(width)) if len(words) else words
        whole = mix(whole)
        for a, b in zip(rows, rows[1:]):
            if b - a >= width:
                yield np.unique(whole[a:b - width + 1])
            elif b > a:
                yield mix(np.array([(words[a:b] * factors[:b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def bitmap(shingles: np.ndarray, room: int = 2, most: int = 1 << 16) -> bytes:
    """A bit for each shingle, in ``room`` to twice as many bits as there are shingles. Room for more than two is
    given up to ``most`` bits."""
    power = 1 << int(len(shingles)).bit_length()
    bits = np.zeros(max(64, 2 * power, min(room * power, most)), bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def least_overlap(a: int, b: int, percent: int) -> int:
    """The fewest common shingles with which sets of these sizes link."""
    return -(-percent * (a + b) // (100 + percent))


def may_link(a: int, a_bits: bytes, b: int, b_bits: bytes, percent: int) -> bool:
    """False if the bitmaps show that the sets have too little in common."""
    x, y = np.frombuffer(a_bits, np.uint64), np.frombuffer(b_bits, np.uint64)
    size = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(v.reshape(-1, size), 0) for v in (x, y))
    least = least_overlap(a, b, percent)
    return int(np.bitwise_count(x & ~y).sum()) <= a - least and int(np.bitwise_count(y & ~x).sum()) <= b - least


PROFILE = "struct<n: bigint, set: bigint, bits: binary, keys: array<bigint>>"


def set_profiles(width: int, keys: Callable[[np.ndarray], np.ndarray] = lambda shingles: None):
    """For a column of texts: the size, name and bitmap of each set, and the ``keys`` made of it (null for an empty one)."""
    @F.arrow_udf(PROFILE)
    def profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in released(batches):
            rows = [(len(s), set_number(s), bitmap(s), keys(s) if len(s) else None) for s in shingle_sets(batch, width)]
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["n", "set", "bits", "keys"])
    return profile


def linked_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set names that link."""
    @F.arrow_udf("boolean")
    def possible(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in released(batches):
            yield pa.array([may_link(*row, percent) for row in zip(*(c.to_pylist() for c in columns))], pa.bool_())

    @F.arrow_udf("boolean")
    def linked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in released(batches):
            out = []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")  # merges two sorted runs
                out.append(int((both[1:] == both[:-1]).sum()) >= least_overlap(len(x), len(y), percent))
            yield pa.array(out, pa.bool_())

    side = lambda k: classes.select(F.col("set").alias(k), F.col("n").alias(f"n_{k}"), F.col("bits").alias(f"bits_{k}"), F.col("doc").alias(f"doc_{k}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    near = stored(near.where(possible("n_a", "bits_a", "n_b", "bits_b")).select("a", "b", "doc_a", "doc_b"))
    wanted = near.selectExpr("stack(2, a, doc_a, b, doc_b) AS (set, doc)").distinct()
    sets = stored(made_among(docs, wanted.select("doc", "set"), "text", lambda texts: (s.tobytes() for s in shingle_sets(texts, width))).select("set", "made"))
    left, right = sets.toDF("a", "x"), sets.toDF("b", "y")
    return near.select("a", "b").join(left, "a").join(right, "b").where(linked("x", "y")).select("a", "b")
