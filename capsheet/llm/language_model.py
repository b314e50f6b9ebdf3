"""Stupid-backoff scores of every document under counts from the whole corpus.

Every word and every pair of words has a count of its own, in a table keyed by 64-bit hashes
and dealt over Spark's partitions, so it grows with the corpus. Texts are read in portions. A
portion sends each of its different words and pairs once, with its own count, to the part of
the table that holds it, and gets the corpus count back. A pair scores its count over that of
its first word if other documents have it too; otherwise the score backs off to a fraction
of the second word's share of the corpus. First words score their share.

Words are runs of ASCII letters, digits and non-ASCII characters, A-Z read as a-z. Null and
wordless texts score 0 over 0 words. Every row is a document of its own, also where ids repeat.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.llm.bytehash import PLAIN_WORDS, blocks, mix, utf8, word_hashes
from capsheet.llm.storage import released, stored

BACKOFF = 0.4
#: Bytes of text whose words and pairs are looked up together.
PORTION = 1 << 21


def count_parts(spark: SparkSession) -> int:
    """Parts of a count table: several for each shuffle partition, so that they grow with it."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _grouped(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts keys of a part together, ascending, and each part's first place in it."""
    part = (keys % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((keys, part))
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers with all their lowest bytes first, then the next ones: the upper bytes are mostly zero and compress away."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _packed_keys(keys: np.ndarray, parts: int) -> bytes:
    """Ascending keys of one part, as the steps between them. What is left tells them apart within the part."""
    return _packed(np.diff(keys // np.uint64(parts), prepend=np.uint64(0)))


def _pairs(sequence: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that follow another one in their text, and both words' numbers in 64 bits."""
    follows = np.ones(len(sequence), bool)
    follows[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    second = np.flatnonzero(follows)
    return second, sequence[second - 1].astype(np.uint64) << np.uint64(32) | sequence[second]


def _pair_hashes(words: np.ndarray, pair: np.ndarray) -> np.ndarray:
    first, second = words[pair >> np.uint64(32)], words[pair & np.uint64(0xFFFFFFFF)]
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + mix(second))


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: its id, ``n_words`` and ``log_score``, the sum of its words' log scores."""
    parts = count_parts(docs.sparkSession)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for batch in released(batches):
            data, starts = utf8(batch.column(1))
            for i, j in blocks(starts, PORTION):
                found, sizes = [np.empty(0, np.uint64)], []
                for a, b in blocks(starts[i:j + 1]):
                    a, b = a + i, b + i
                    word, rows = word_hashes(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], PLAIN_WORDS)
                    found.append(word)
                    sizes.append(np.diff(rows))
                sizes = np.concatenate(sizes).astype(np.int64)
                words, sequence, n = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
                # Frequent words get small numbers, whose upper bytes compress away.
                order = np.argsort(-n, kind="stable")
                number = np.empty(len(words), np.uint32)
                number[order] = np.arange(len(words))
                words, n, sequence = words[order], n[order], number[sequence]
                pair, n_pair = np.unique(_pairs(sequence, sizes)[1], return_counts=True)
                key, n = np.concatenate([words, _pair_hashes(words, pair)]), np.concatenate([n, n_pair]).astype(np.int64)
                order, first = _grouped(key, parts)
                # The texts as numbers of words travel with one of the parts, another one for each portion.
                once = [None] * parts
                at = hash((portion, 1)) % parts
                with_texts = lambda value: [*once[:at], value, *once[at + 1:]]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.arange(parts, dtype=np.int32)), "portion": pa.array(np.full(parts, portion)),
                    "keys": pa.array([_packed_keys(key[order[a:b]], parts) for a, b in zip(first, first[1:])], pa.binary()),
                    "counts": pa.array([_packed(n[order[a:b]]) for a, b in zip(first, first[1:])], pa.binary()),
                    "ids": pa.array(with_texts(batch.column(0)[i:j].to_pylist()), pa.list_(pa.int64())),
                    "sizes": pa.array(with_texts(sizes.tobytes()), pa.binary()),
                    "words": pa.array(with_texts(words.tobytes()), pa.binary()),
                    "sequence": pa.array(with_texts(sequence.view(np.uint8).reshape(-1, 4).T.tobytes()), pa.binary())})
                portion += 1

    def count(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(x.as_buffer()), dtype=np.uint64) for x in table["keys"]]
        edge = np.cumsum([0] + [len(k) for k in keys])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        # Sums of whole numbers are exact in doubles.
        n = np.bincount(place, np.concatenate([_unpacked(x.as_buffer()) for x in table["counts"]]).astype(np.int64)).astype(np.int64)[place]
        return table.drop_columns(["keys", "counts"]).append_column("counts", pa.array([_packed(n[a:b]) for a, b in zip(edge, edge[1:])], pa.binary()))

    def score(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        at = next(i for i, ids in enumerate(table["ids"]) if ids.is_valid)
        sizes, words, planes = (np.frombuffer(table[c][at].as_py(), t) for c, t in (("sizes", np.int64), ("words", np.uint64), ("sequence", np.uint8)))
        sequence = np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()
        second, code = _pairs(sequence, sizes)
        pair, place = np.unique(code, return_inverse=True)
        order, _ = _grouped(np.concatenate([words, _pair_hashes(words, pair)]), parts)
        n = np.empty(len(order), np.int64)
        n[order] = np.concatenate([_unpacked(x.as_buffer()) for x in table["counts"]])
        single, n_pair = n[:len(words)], n[len(words):][place]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        _, own_place, own = np.unique(owner[second] << 32 | place, return_inverse=True, return_counts=True)
        known = n_pair > own[own_place]
        # Words that score a share of the corpus are still to be divided by its size.
        scores, shares = np.log(single)[sequence], np.ones(len(sequence))
        scores[second] = np.where(known, np.log(n_pair) - scores[second - 1], math.log(BACKOFF) + scores[second])
        shares[second[known]] = 0
        return pa.table({"doc_id": table["ids"][at].values, "n_words": sizes, "score": np.bincount(owner, scores, minlength=len(sizes)),
                         "shares": np.bincount(owner, shares, minlength=len(sizes))})

    once = "ids array<bigint>, sizes binary, words binary, sequence binary"
    packed = docs.select(F.col(doc_id).cast("bigint"), text).mapInArrow(explode, f"part int, portion bigint, keys binary, counts binary, {once}")
    counted = packed.groupBy("part").applyInArrow(count, f"part int, portion bigint, {once}, counts binary")
    scored = stored(counted.groupBy("portion").applyInArrow(score, "doc_id bigint, n_words bigint, score double, shares double"))
    total = scored.agg(F.sum("n_words")).first()[0] or 1
    return scored.selectExpr(f"doc_id AS `{doc_id}`", "n_words", f"score - shares * {math.log(total)!r}D AS log_score")


def document_fluency(spark: SparkSession, root: str) -> DataFrame:
    """How well each document's words follow one another by the corpus's own counts."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return score_documents(docs).selectExpr("doc_id", "n_words", "log_score", "IF(n_words > 0, log_score / n_words, 0D) AS log_score_per_word")
