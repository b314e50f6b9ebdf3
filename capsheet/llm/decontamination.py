"""Find benchmark text in a training corpus with positional inverted indexes.

Each block of documents is indexed where it is read: every term (word) has the
sorted list of positions at which it stands. A phrase is looked up from its rarest
term in the block: that term's positions, shifted by its place in the phrase, are
the possible starts, and each further term, rarest first, keeps those starts at
which its own shifted list agrees. Postings never leave their task, so nothing is
shuffled; the benchmark is sent out in parts of bounded size.

Words are runs of ASCII letters, digits and non-ASCII characters, A-Z read as a-z.
Texts that are null or hold no words match nothing; items with a null or wordless
text are skipped; items with equal ids are looked up separately and reported under that id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.llm.bytehash import PLAIN_WORDS, blocks, utf8, word_hashes
from capsheet.llm.storage import released

WINDOW_WORDS = 13
#: Bytes of benchmark text sent to the executors at once.
PART_BYTES = 16 << 20
#: Possible starts looked at together.
STARTS = 1 << 20

FOUND = "struct<n_words: bigint, spans: array<struct<item_id: string, first: bigint, last: bigint>>, near: array<string>>"


class Index:
    """Positions of every term in a run of words; ``rows`` has the first word of each text."""

    def __init__(self, words: np.ndarray, rows: np.ndarray):
        self.rows = rows
        self.positions = np.argsort(words, kind="stable")
        terms = words[self.positions]
        first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.empty(0, np.int64)
        self.terms, self.bounds = terms[first], np.append(first, len(terms))
        number = np.repeat(np.arange(len(first)), np.diff(self.bounds))
        self.postings = number << 32 | self.positions  # ascending: one look-up tells whether a term stands at a position

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's term number, -1 if it isn't in the index."""
        if not len(self.terms):
            return np.full(words.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def row_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.rows, position, "right") - 1

    def _starts(self, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For phrases given as rows of term numbers: phrase, position of its rarest term, and
        the order of its terms from the rarest on; in portions of bounded size."""
        count = np.diff(self.bounds)[numbers]
        order = np.argsort(count, axis=1, kind="stable")
        rare = np.take_along_axis(numbers, order[:, :1], 1)[:, 0]
        n = np.diff(self.bounds)[rare]
        for i, j in blocks(np.concatenate([[0], np.cumsum(n)]), STARTS):
            phrase = np.repeat(np.arange(i, j), n[i:j])
            within = np.arange(len(phrase)) - np.repeat(np.cumsum(n[i:j]) - n[i:j], n[i:j])
            yield phrase, self.positions[self.bounds[rare[phrase]] + within], order

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and start of every exact occurrence. ``phrases`` has one phrase of word hashes a row."""
        numbers = self.numbers(phrases)
        here = np.flatnonzero((numbers >= 0).all(axis=1))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for phrase, position, order in self._starts(numbers[here]) if len(here) else ():
            start = position - order[phrase, 0]
            keep = (start >= 0) & (self.row_of(start) == self.row_of(start + phrases.shape[1] - 1))
            phrase, start = phrase[keep], start[keep]
            for k in range(1, phrases.shape[1]):
                place = order[phrase, k]
                wanted = numbers[here[phrase], place] << 32 | (start + place)
                at = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
                keep = self.postings[at] == wanted
                phrase, start = phrase[keep], start[keep]
            found.append((here[phrase], start))
        return np.concatenate([p for p, _ in found]), np.concatenate([s for _, s in found])

    def find_near(self, phrases: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and row of every place where all terms of a phrase, in any order, stand
        within ``reach`` words of an occurrence of its rarest term, in the same text."""
        numbers = self.numbers(phrases)
        here = np.flatnonzero((numbers >= 0).all(axis=1))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for phrase, position, order in self._starts(numbers[here]) if len(here) else ():
            row = self.row_of(position)
            low, high = np.maximum(position - reach, self.rows[row]), np.minimum(position + reach, self.rows[row + 1] - 1)
            for k in range(1, phrases.shape[1]):
                term = numbers[here[phrase], order[phrase, k]] << 32
                keep = np.searchsorted(self.postings, term | low) < np.searchsorted(self.postings, term | high, "right")
                phrase, row, low, high = phrase[keep], row[keep], low[keep], high[keep]
            found.append((here[phrase], row))
        return np.concatenate([p for p, _ in found]), np.concatenate([r for _, r in found])


class Phrases:
    """Windows of a part of the benchmark: by length, a row of word hashes each, and the item it is from."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int):
        words, rows = word_hashes(*utf8(texts), PLAIN_WORDS)
        size = np.diff(rows)
        self.ids, self.by_length = ids, {}
        for length in np.unique(np.minimum(size[size > 0], window)).tolist():
            items = np.flatnonzero(np.minimum(size, window) == length)
            n = size[items] - length + 1
            item = np.repeat(items, n)
            start = rows[item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
            self.by_length[length] = words[start[:, None] + np.arange(length)], item


def _merged(row: np.ndarray, item: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping or touching spans of the same row and item as one."""
    order = np.lexsort((first, item, row))
    row, item, first, last = row[order], item[order], first[order], last[order]
    # Windows of one item have one length, so ends ascend with starts.
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1])
    begin = np.flatnonzero(new)
    return row[begin], item[begin], first[begin], last[np.append(begin[1:], len(row)) - 1] if len(row) else last


def _search(texts: pa.Array, phrases: Phrases, reach: int | None) -> pa.Array:
    data, starts = utf8(texts)
    n_words, found, near = [], [], []
    for i, j in blocks(starts, 1 << 20):
        words, rows = word_hashes(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i], PLAIN_WORDS)
        index = Index(words, rows)
        n_words.append(np.diff(rows))
        for length, (windows, items) in phrases.by_length.items():
            which, start = index.find(windows)
            row = index.row_of(start)
            first = start - rows[row]
            found.append(_merged(row + i, items[which], first, first + length))
            if reach is not None:
                which, row = index.find_near(windows, reach)
                near.append(np.unique(np.stack([row + i, items[which]]), axis=1))
    row, item, first, last = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in range(4))
    order = np.argsort(row, kind="stable")
    ids = pa.array(phrases.ids, pa.string())
    edges = pa.array(np.searchsorted(row[order], np.arange(len(texts) + 1)), pa.int32())
    spans = pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(
        [ids.take(pa.array(item[order])), pa.array(first[order]), pa.array(last[order])], ["item_id", "first", "last"]))
    row, item = np.unique(np.concatenate(near, axis=1), axis=1) if near else np.empty((2, 0), np.int64)
    close = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), ids.take(pa.array(item)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), spans, close], ["n_words", "spans", "near"])


def _finder(spark: SparkSession, part: list, window: int, reach: int | None):
    phrases = spark.sparkContext.broadcast(Phrases([r[0] for r in part], pa.array([r[1] for r in part], pa.string()), window))

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in released(batches):
            yield _search(batch, phrases.value, reach)

    return found


def matches(text: Column, items: DataFrame, item_id: str = "item_id", item_text: str = "text",
            window: int = WINDOW_WORDS, reach: int | None = None) -> Column:
    """Where windows of the items' words occur in ``text``.

    A window is ``window`` consecutive words of an item (all its words, if it has fewer).
    The struct has ``n_words``; ``spans``, the word ranges ``[first, last)`` covered by each
    item's windows; and, if ``reach`` is given, ``near``: items of which all words of a window
    stand within ``reach`` words of its rarest one, in any order.
    """
    items = items.where(items[item_text].isNotNull()).select(items[item_id].cast("string"), items[item_text])
    size = items.select(F.sum(F.octet_length(items[item_text]) + 100)).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    numbered = items.toDF("id", "item").withColumn("part", F.expr(f"pmod(xxhash64(id, item), {parts})"))
    found = [_finder(items.sparkSession, numbered.where(F.col("part") == p).select("id", "item").collect(), window, reach)(text) for p in range(parts)]
    if parts == 1:
        return found[0]
    return F.struct(found[0]["n_words"].alias("n_words"), F.concat(*[f["spans"] for f in found]).alias("spans"),
                    F.concat(*[f["near"] for f in found]).alias("near"))


# Words covered by any span: walk the spans by their starts, counting what lies beyond the furthest end so far.
COVERED_WORDS = """aggregate(array_sort(transform({spans}, s -> struct(s.first, s.last))), struct(0L AS n, 0L AS reached),
    (a, s) -> struct(a.n + greatest(s.last - greatest(s.first, a.reached), 0L) AS n, greatest(a.reached, s.last) AS reached), a -> a.n)"""


def contamination(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one more column, ``found``: its words, the hit words among them, the items
    that occur, and whether it counts as contaminated (a twentieth of its words at least is hit)."""
    with_matches = docs.withColumn("found", matches(docs[text], items))
    counted = with_matches.withColumn("found", F.expr(
        f"named_struct('n_words', found.n_words, 'n_hit', {COVERED_WORDS.format(spans='found.spans')}, 'items', array_sort(array_distinct(found.spans.item_id)))"))
    return counted.withColumn("found", F.expr(
        "named_struct('n_words', found.n_words, 'n_hit', found.n_hit, 'items', found.items, "
        "'contaminated', found.n_hit > 0 AND 20 * found.n_hit >= found.n_words)"))


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones."""
    return contamination(docs.select(docs[text].alias("checked"), F.struct("*").alias("row")), items, "checked") \
        .where("NOT found.contaminated").select("row.*")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet")).selectExpr(
        "doc_id", "found.n_words AS n_words", "found.n_hit AS n_hit", "CAST(size(found.items) AS BIGINT) AS n_items",
        "sha2(array_join(found.items, ','), 256) AS items_sha256", "found.contaminated AS contaminated")
