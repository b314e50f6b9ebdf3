"""Remove passages that stand more than once in a corpus, down to the byte.

Every byte covered by a string of ``length`` bytes that also starts anywhere else is removed,
all occurrences alike. The suffixes of the texts are kept in logarithmic families of sorted
arrays, ordered by fingerprints of what follows: each new batch of suffixes is sorted, scanned
against the levels there are, and becomes a level; levels of about equal size are merged.

Few suffixes need to be indexed. Every string of ``length`` bytes has a lowest k-mer (by hash),
and equal strings have the same one in the same place, so neighbouring strings fall into runs
with one lowest k-mer. A run that stands elsewhere as a whole repeats in all its strings. Only
where the k-mer is shared and the run isn't, around the ends of a repeat, is each string looked
up on its own. Texts travel in compressed units of a few megabytes, whole, with all their columns.

Null texts are empty. Texts shorter than ``length`` have no such strings and stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capsheet.llm.bytehash import blocks, mix, prefix_sums, range_hash, utf8
from capsheet.llm.language_model import count_parts
from capsheet.llm.storage import released, stored

LENGTH = 200
UNIT_BYTES = 2 << 20


class Levels:
    """Which of the keys added so far occur more than once."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, bool)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Add a batch; true where a key is seen for the first time."""
        start = len(self.repeated)
        self.repeated = np.append(self.repeated, np.zeros(len(keys), bool))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        again = ~new | np.append(~new[1:], False)
        place = order + start
        for level, places in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            found = level[at] == keys
            self.repeated[places[at[found]]] = True
            again |= found
            new &= ~found
        self.repeated[place[again]] = True
        if new.any():
            self.levels.append((keys[new], place[new]))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) >= len(self.levels[-2][0]):
            both = [np.concatenate(x) for x in zip(self.levels.pop(), self.levels.pop())]
            order = np.argsort(both[0], kind="stable")
            self.levels.append((both[0][order], both[1][order]))
        first = np.zeros(len(keys), bool)
        first[place - start] = new
        return first


def runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same lowest k-mer: first and last start, hashes of the k-mer and
    of all that the run covers; and the prefix sums of the hashes."""
    sums, none = prefix_sums(data), np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none.view(np.uint64), none.view(np.uint64), sums
    k = max(1, length // 3)
    width = length - k + 1
    at = np.arange(len(data) - k + 1)
    kmers = range_hash(sums, at, at + k)
    ranked = (kmers >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    # Sliding minimum: within chunks of the window's width, from the left and from the right.
    padded = np.full(-(-len(ranked) // width) * width, np.uint64(2**64 - 1))
    padded[:len(ranked)] = ranked
    chunks = padded.reshape(-1, width)
    left = np.minimum.accumulate(chunks, axis=1).ravel()
    right = np.minimum.accumulate(chunks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    lowest = (np.minimum(right[:n], left[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int64)  # strings that don't cross the end of their text
    size = np.diff(starts)
    long = size >= length
    np.add.at(inside, starts[:-1][long], 1)
    np.add.at(inside, starts[1:][long] - length + 1, -1)
    string = np.flatnonzero(np.cumsum(inside)[:n] > 0)
    if not len(string):
        return none, none, none.view(np.uint64), none.view(np.uint64), sums
    owner = lowest[string]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (string[1:] != string[:-1] + 1)]))
    first, last = string[new], string[np.append(new[1:], len(string)) - 1]
    return first, last, kmers[owner[new]], range_hash(sums, first, last + length), sums


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, ends included."""
    size = last - first + 1
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


def _read(unit: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(unit).read_next_batch()


def _pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, number = TaskContext.get().partitionId(), 0
    for batch in released(batches):
        _, starts = utf8(batch.column(0))
        for i, j in blocks(starts, UNIT_BYTES):
            yield pa.RecordBatch.from_pydict({"unit": pa.array([task << 32 | number]), "texts": pa.array([_pack(batch.slice(i, j - i))], pa.binary())})
            number += 1


def _dealt(unit: int, keys: dict[str, np.ndarray], by: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each part, with the keys that belong to it."""
    order, edge = _order(by, parts)
    return pa.RecordBatch.from_pydict({
        "part": pa.array(np.arange(parts, dtype=np.int32)), "unit": pa.array(np.full(parts, unit)),
        **{name: pa.array([key[order[a:b]].tobytes() for a, b in zip(edge, edge[1:])], pa.binary()) for name, key in keys.items()}})


def _order(by: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    part = (by % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _gathered(flags: pa.Table, by: np.ndarray, parts: int) -> np.ndarray:
    """Flags that came back by part, in the order of the keys they were found for."""
    order, edge = _order(by, parts)
    out = np.zeros(len(by), np.uint8)
    for part, flag in zip(flags["part"].to_pylist(), flags["flags"].to_pylist()):
        out[order[edge[part]:edge[part + 1]]] = np.frombuffer(flag, np.uint8)
    return out


def _flags(part: int, units: pa.ChunkedArray, sizes: list[int], flags: np.ndarray) -> pa.Table:
    edge = np.cumsum([0, *sizes])
    return pa.table({"part": pa.array(np.full(len(sizes), part, np.int32)), "unit": units,
                     "flags": pa.array([flags[a:b].tobytes() for a, b in zip(edge, edge[1:])], pa.binary())})


WHOLE, OPEN = 1, 2


def _judge_runs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """WHOLE: the run stands elsewhere as a whole. OPEN: other runs share its k-mer, so its strings are
    to be looked up; of equal runs, one stands for all."""
    whole, kmers, opened, sizes = Levels(), Levels(), [], []
    for k, r in zip(table["kmers"].to_pylist(), table["runs"].to_pylist()):
        k, r = np.frombuffer(k, np.uint64), np.frombuffer(r, np.uint64)
        first = whole.add(mix(k) ^ r)
        kmers.add(k[first])
        opened.append(np.flatnonzero(first) + sum(sizes))
        sizes.append(len(k))
    flags = whole.repeated.astype(np.uint8) * WHOLE
    flags[np.concatenate([*opened, np.empty(0, np.int64)])[kmers.repeated]] |= OPEN
    return _flags(key[0].as_py(), table["unit"], sizes, flags)


def _judge_strings(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    strings, sizes = Levels(), []
    for s in table["strings"].to_pylist():
        sizes.append(len(s) // 8)
        strings.add(np.frombuffer(s, np.uint64))
    return _flags(key[0].as_py(), table["unit"], sizes, strings.repeated.astype(np.uint8))


def _unit_runs(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, tuple[np.ndarray, ...]]]:
    data, starts = utf8(texts)
    for i, j in blocks(starts):
        own = starts[i:j + 1] - starts[i]
        yield i, j, own, runs(data[starts[i]:starts[j]], own, length)


def _quoted(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def find_repeats(df: DataFrame, text: str = "text", length: int = LENGTH, readable: bool = False) -> DataFrame:
    """One row ``(row, kept, n_bytes, n_removed, n_spans)`` for each of ``df``: ``row`` is a struct of its
    other columns, ``kept`` the bytes left of its text (null for a null), and a span a run of removed bytes.
    With ``readable``, ``kept`` is a string, without characters of which only some bytes are left."""
    parts = count_parts(df.sparkSession)
    others = [c for c in df.columns if c != text]
    rows = df.select(F.col(_quoted(text)).alias("text"), F.struct(*[_quoted(c) for c in others] or [F.lit(None).cast("int").alias("none")]).alias("row"))
    schema = T.StructType([rows.schema["row"], *(T.StructField(n, t) for n, t in (("kept", T.StringType() if readable else T.BinaryType()), ("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType())))])

    def deal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for unit, packed in zip(batch["unit"].to_pylist(), batch["texts"]):
                found = [r for *_, r in _unit_runs(_read(packed.as_buffer()).column(0), length)]
                kmers, whole = (np.concatenate([np.empty(0, np.uint64), *(r[k] for r in found)]) for k in (2, 3))
                yield _dealt(unit, {"kmers": kmers, "runs": whole}, kmers, parts)

    def open_strings(found: list, flags: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Starts of strings known to repeat, and of those to look up with their hashes."""
        at = 0
        for i, j, own, (first, last, _, _, sums) in found:
            flag = flags[at:at + len(first)]
            at += len(first)
            whole, unsure = (flag & WHOLE) > 0, (flag & OPEN) > 0
            string = _spread(first[unsure], last[unsure])
            yield i, j, own, _spread(first[whole], last[whole]), string, range_hash(sums, string, string + length)

    def deal_strings(units: pa.Table, flags: pa.Table) -> pa.Table:
        unit, packed = units["unit"][0].as_py(), units["texts"][0]
        found = list(_unit_runs(_read(packed.as_buffer()).column(0), length))
        flag = _gathered(flags, np.concatenate([np.empty(0, np.uint64), *(r[2] for *_, r in found)]), parts)
        strings = np.concatenate([np.empty(0, np.uint64), *(h for *_, h in open_strings(found, flag))])
        return pa.Table.from_batches([_dealt(unit, {"strings": strings}, strings, parts)])

    def cut(units: pa.Table, flags: pa.Table) -> pa.Table:
        batch = _read(units["texts"][0].as_buffer())
        found = list(_unit_runs(batch.column(0), length))
        of_runs, of_strings = flags.filter(pa.compute.equal(flags["step"], 1)), flags.filter(pa.compute.equal(flags["step"], 2))
        flag = _gathered(of_runs, np.concatenate([np.empty(0, np.uint64), *(r[2] for *_, r in found)]), parts)
        opened = list(open_strings(found, flag))
        again = _gathered(of_strings, np.concatenate([np.empty(0, np.uint64), *(h for *_, h in opened)]), parts)
        data, starts = utf8(batch.column(0))
        kept, removed, spans, at = [], [], [], 0
        for i, j, own, whole, string, _ in opened:
            edge = np.zeros(own[-1] + 1, np.int32)
            for s in (whole, string[again[at:at + len(string)] > 0]):
                np.add.at(edge, s, 1)
                np.add.at(edge, s + length, -1)
            at += len(string)
            gone = np.cumsum(edge[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = own[1:-1][own[1:-1] < len(gone)]
            begins[inner] = gone[inner]
            block = data[starts[i]:starts[j]]
            for a, b in zip(own, own[1:]):
                mask = gone[a:b]
                left = block[a:b][~mask].tobytes()
                kept.append(left.decode("utf-8", "ignore") if readable else left)
                removed.append(int(mask.sum()))
                spans.append(int(begins[a:b].sum()))
        return pa.table({"row": batch.column(1), "kept": pa.array(kept, pa.string() if readable else pa.binary(), mask=batch.column(0).is_null().to_numpy(zero_copy_only=False)), "n_bytes": np.diff(starts), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())})

    units = stored(rows.mapInArrow(_units, "unit bigint, texts binary"))
    flags = "part int, unit bigint, flags binary"
    of_runs = stored(units.mapInArrow(deal_runs, "part int, unit bigint, kmers binary, runs binary").groupBy("part").applyInArrow(_judge_runs, flags))
    by_unit = units.groupBy("unit")
    strings = by_unit.cogroup(of_runs.groupBy("unit")).applyInArrow(deal_strings, "part int, unit bigint, strings binary")
    of_strings = stored(strings.groupBy("part").applyInArrow(_judge_strings, flags))
    both = of_runs.selectExpr("*", "1 AS step").union(of_strings.selectExpr("*", "2 AS step"))
    return by_unit.cogroup(both.groupBy("unit")).applyInArrow(cut, schema)


def remove_repeats(df: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``df`` with its texts cut. Characters of which only some bytes are left go as well; nulls stay null."""
    found = find_repeats(df, text, length, readable=True)
    return found.select(*[F.col("kept").alias(c) if c == text else F.col(f"row.{_quoted(c)}") for c in df.columns])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that stand elsewhere too."""
    return find_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).selectExpr(
        "row.doc_id AS doc_id", "n_bytes", "n_removed", "n_spans", "sha2(coalesce(kept, X''), 256) AS kept_sha256")
