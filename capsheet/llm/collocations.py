"""Phrases whose words stand together far more often than apart, by language.

Texts are cut into pieces at punctuation and line ends, and pieces into words. Every word leads
one window: itself and the words after it in its piece, as columns padded to the longest phrase.
Only these longest windows are counted. A phrase starts as many windows as it has occurrences,
so a rollup over the columns, which sums ever shorter prefixes, gives the counts of all shorter
phrases too.

A phrase can't be frequent unless the shorter ones in it are, so windows end where a word, pair or
triple isn't. Bitmaps of fixed size tell which ones may be frequent; what they let pass wrongly
only costs time. Words and phrases are told apart by 64-bit hashes, and spelled out at the end.

Null texts are empty, null languages are ``und``. Repeated rows count as often as they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.llm.bytehash import blocks, mix, prefix_sums, range_hash, utf8, word_ranges
from capsheet.llm.membership import BITS, bitmap, is_set
from capsheet.llm.storage import stored
from capsheet.operators.ranking import top_k

#: Bytes that end a piece, and bytes of words.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
WORD_BYTES = ~BREAKS & ~np.isin(np.arange(256), list(b" \t"))

#: Bytes of text whose words are counted together before they are sent.
PORTION = 1 << 20

LONGEST = 4
COLUMNS = [f"w{k}" for k in range(1, LONGEST + 1)]
SCALE = 2_000_000


def _portions(batch: pa.RecordBatch) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of some rows at a time, the languages, the lower-cased bytes and of every word the start, end, id (a hash of word
    and language), language's number and whether it starts a piece."""
    codes = batch.column(0).dictionary_encode()
    langs, code = codes.dictionary.to_pylist(), codes.indices.to_numpy()
    # Mixed once more, as a word may be the name of another language.
    salts = mix(np.array([hash_of_text(lang) for lang in langs], np.uint64))
    data, starts = utf8(batch.column(1))
    for i, j in blocks(starts, PORTION):
        part = data[starts[i]:starts[j]]
        part = np.where((part >= 65) & (part <= 90), part | 32, part).astype(np.uint8)
        first, last, rows = word_ranges(part, starts[i:j + 1] - starts[i], WORD_BYTES)
        if not len(first):
            continue
        lang = np.repeat(code[i:j], np.diff(rows))
        ids = mix(range_hash(prefix_sums(part), first, last) ^ salts[lang])
        breaks = np.concatenate([[0], np.cumsum(BREAKS[part])])[first]
        opens = np.ones(len(first), bool)
        opens[1:] = breaks[1:] != breaks[:-1]
        opens[rows[:-1][np.diff(rows) > 0]] = True
        yield langs, part, first, last, ids, lang, opens


def hash_of_text(text: str) -> np.uint64:
    data = np.frombuffer(text.encode(), np.uint8)
    return range_hash(prefix_sums(data), np.array([0]), np.array([len(data)]))[0]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for langs, part, first, last, ids, lang, _ in _portions(batch):
            found, at, n = np.unique(ids, return_index=True, return_counts=True)
            text = part.tobytes()
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(found.view(np.int64)), "lang": pa.array([langs[k] for k in lang[at]], pa.string()),
                "word": pa.array([text[a:b] for a, b in zip(first[at], last[at])], pa.binary()).cast(pa.string()), "n": pa.array(n)})


def phrase_starts(ids: np.ndarray, opens: np.ndarray, frequent: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """For phrases of one word, two and so on, whether one that may be frequent starts at each word. ``frequent`` has a
    bitmap for each of the first lengths; the next length is the last one, and its phrases' hashes are given too."""
    starts, hashes = [np.ones(len(ids), bool)], ids
    for k in range(min(len(frequent) + 1, LONGEST, len(ids))):
        if k:
            hashes = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ ids[k:])
            starts.append(starts[-1][:-1] & starts[-1][1:])
            if k == 1:
                starts[1] &= ~opens[1:]
        if k < len(frequent):
            starts[k] &= is_set(frequent[k], hashes.view(np.int64) % BITS)
    return starts, hashes


def windows(ids: np.ndarray, starts: list[np.ndarray]) -> np.ndarray:
    """For every word, the longest phrase that starts there, padded with 0."""
    columns = np.zeros((LONGEST, len(ids)), np.int64)
    for k, start in enumerate(starts):
        columns[k, :len(start)][start] = ids[k:].view(np.int64)[start]
    return columns


def _counted(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different columns, where each stands first and how often it stands."""
    key = np.zeros(columns.shape[1], np.uint64)
    for row in columns:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row.view(np.uint64))
    _, at, n = np.unique(key, return_index=True, return_counts=True)
    return columns[:, at], at, n


def _frequent(counts: DataFrame, least: int) -> Broadcast:
    return bitmap(counts.where(f"n >= {int(least)}").selectExpr(f"pmod(id, {BITS}) AS place"))


def phrase_counts(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``(lang, ids, n)`` of every phrase with ``least`` occurrences or more. ``texts`` has language and text."""
    shared = [_frequent(words, least)]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = [b.value for b in shared]
        for batch in batches:
            for _, _, _, _, ids, _, opens in _portions(batch):
                starts, hashes = phrase_starts(ids, opens, frequent)
                if len(starts) > len(frequent):
                    found, n = np.unique(hashes[starts[-1]], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"id": pa.array(found.view(np.int64)), "n": pa.array(n)})

    while len(shared) < LONGEST - 1:
        shared.append(_frequent(texts.mapInArrow(candidates, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")), least))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = [b.value for b in shared]
        for batch in batches:
            for langs, _, _, _, ids, lang, opens in _portions(batch):
                starts, _ = phrase_starts(ids, opens, frequent)
                found, at, n = _counted(windows(ids, starts)[:, starts[0]])
                yield pa.RecordBatch.from_pydict({"lang": pa.array([langs[k] for k in lang[starts[0]][at]], pa.string()),
                                                  **{c: pa.array(v) for c, v in zip(COLUMNS, found)}, "n": pa.array(n)})

    longest = texts.mapInArrow(lead, f"lang string, {', '.join(f'{c} bigint' for c in COLUMNS)}, n bigint")
    longest = longest.groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n"))
    # A null column was summed over; a phrase that ends in padding is a shorter one's.
    return longest.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n")) \
        .selectExpr("lang", f"filter(array({', '.join(COLUMNS)}), w -> w IS NOT NULL) AS ids", "n") \
        .where(f"n >= {int(least)} AND size(ids) > 0 AND get(ids, size(ids) - 1) != 0")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its two
    parts where they hold together least), ``n`` (all words of the language) and ``score``.

    Phrases have two to four words and ``least`` occurrences or more. Those of which ``inside`` percent or more stand
    in one longer phrase are left out."""
    texts = docs.selectExpr(f"coalesce(`{lang}`, 'und') AS lang", f"`{text}` AS text")
    words = stored(texts.mapInArrow(_words, "id bigint, lang string, word string, n bigint")
                   .groupBy("id", "lang", "word").agg(F.sum("n").alias("n")))
    counts = stored(phrase_counts(texts, words, least))
    candidates = counts.where("size(ids) > 1").withColumnRenamed("n", "a")

    cuts = candidates.selectExpr("*", "explode(sequence(1, size(ids) - 1)) AS k").selectExpr(
        "lang", "ids", "a", "k", "slice(ids, 1, k) AS first", "slice(ids, k + 1, size(ids)) AS rest")
    cuts = cuts.join(counts.selectExpr("ids AS first", "n AS l"), "first").join(counts.selectExpr("ids AS rest", "n AS r"), "rest")
    score = f"CAST(CAST({SCALE} AS DECIMAL(20, 0)) * a DIV (CAST(l AS DECIMAL(20, 0)) + r) AS BIGINT)"
    scored = cuts.groupBy("lang", "ids", "a").agg(F.expr(f"min(struct({score} AS score, k, l, r))").alias("cut"))

    parts = candidates.where("size(ids) > 2").selectExpr(
        "a", "explode(flatten(transform(sequence(2, size(ids) - 1), n -> transform(sequence(1, size(ids) - n + 1), s -> slice(ids, s, n))))) AS ids")
    longer = parts.groupBy("ids").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, "ids", "left").where(f"longer IS NULL OR CAST(100 AS DECIMAL(20, 0)) * longer < CAST({int(inside)} AS DECIMAL(20, 0)) * a")

    # Phrases that may be among the first, with all that tie with the last of them, are spelled out.
    leading = kept.selectExpr("lang", "ids", "a", "cut.*", "rank() OVER (PARTITION BY lang ORDER BY cut.score DESC, a DESC) AS place").where(f"place <= {int(top)}")
    spelled = leading.selectExpr("*", "posexplode(ids) AS (at, id)").join(words.select("id", "word"), "id").groupBy("lang", "ids", "a", "l", "r", "score") \
        .agg(F.expr("array_join(transform(array_sort(collect_list(struct(at, word))), w -> w.word), ' ')").alias("phrase"))
    best = top_k(spelled, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").selectExpr(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet")).withColumn("rank", F.col("rank").cast("bigint"))
