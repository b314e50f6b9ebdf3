"""Byte-pair encoding and decoding of whole texts with a stored vocabulary.

A text is split at the vocabulary's special tokens, then into pieces by the
byte-level pattern. Each distinct piece is merged once: its symbols form a doubly
linked list, a priority queue hands out the adjacent pair of lowest rank (the
leftmost on ties), and queue entries whose symbols have changed since are skipped.
Decoding concatenates vocabulary strings.

A null text encodes to no ids. Characters assigned after Unicode 15.1 count as
symbols, neither letters nor digits.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.llm.storage import released, small_batches

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces, and as many words, kept with their ids in each Python worker (about 110 MB); longer ones are not kept.
KEPT_PIECES = 250_000
KEPT_LENGTH = 40


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    Latin-1 bytes stand for themselves, the others take letters from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary, from the text of its ``tokenizer.json``."""

    def __init__(self, text: str):
        self.text = text

    def __getstate__(self):
        return {"text": self.text}

    @cached_property
    def _model(self) -> dict:
        spec = json.loads(self.text)
        if spec["model"]["type"] != "BPE" or any(t[k] for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word")):
            raise ValueError("only byte-level BPE vocabularies with plain added tokens are supported")
        return spec

    @cached_property
    def strings(self) -> list[bytes]:
        """The bytes of every id."""
        letters = byte_letters()
        vocab = self._model["model"]["vocab"]
        out = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in self._model["added_tokens"])]))
        for piece, i in vocab.items():
            out[i] = bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
        for t in self._model["added_tokens"]:
            out[t["id"]] = t["content"].encode()
        return out

    @cached_property
    def merges(self) -> tuple[dict[int, int], list[int]]:
        """Rank of each pair of ids that merges (keyed ``left << 32 | right``), and the id made at each rank."""
        vocab = self._model["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in self._model["model"]["merges"]]
        return {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}, [vocab[a + b] for a, b in pairs]

    @cached_property
    def byte_ids(self) -> list[int]:
        vocab = self._model["model"]["vocab"]
        return [vocab[letter] for letter, _ in sorted(byte_letters().items(), key=lambda x: x[1])]

    @cached_property
    def special(self) -> dict[str, bytes]:
        return {t["content"]: struct.pack("<I", t["id"]) for t in self._model["added_tokens"]}

    @cached_property
    def encoder(self) -> Encoder:
        """One encoder for each Python worker, so that what it keeps serves all its tasks."""
        return Encoder(self)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece. A queue entry is ``rank * n + position`` of a pair's left symbol."""
        ids = [*map(self.byte_ids.__getitem__, piece)]
        n, (ranks, made) = len(ids), self.merges
        rank_of, queue, left = ranks.get, [], -1
        for i, right in enumerate(ids):
            if (rank := rank_of(left << 32 | right)) is not None:
                queue.append(rank * n + i - 1)
            left = right
        if not queue:
            return ids
        before, after = [*range(-1, n - 1)], [*range(1, n), -1]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), n)
            j, left = after[i], ids[i]
            if left < 0 or j < 0 or rank_of(left << 32 | ids[j]) != rank:
                continue  # stale: one of the two has merged with another symbol
            ids[i] = left = made[rank]
            ids[j] = -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (rank := rank_of(left << 32 | ids[k])) is not None:
                    heappush(queue, rank * n + i)
            if (h := before[i]) >= 0 and (rank := rank_of(ids[h] << 32 | left)) is not None:
                heappush(queue, rank * n + h)
        return [i for i in ids if i >= 0]


def _ranges(codes: Iterable[int]) -> str:
    """Ascending code points as the inside of a character class."""
    spans: list[list[int]] = []
    for c in codes:
        if spans and spans[-1][1] == c - 1:
            spans[-1][1] = c
        else:
            spans.append([c, c])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans)


class Encoder:
    """Encodes texts to packed ids, keeping those of frequent pieces and words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None
        self.pieces = regex.compile(PIECES).findall
        every = ("".join(map(chr, range(first, first + 4096))) for first in range(0, 0x110000, 4096))
        recent = _ranges(ord(c) for some in every for c in regex.findall(r"[\p{L}\p{N}]", some) if unicodedata.category(c) == "Cn")
        self.recent = regex.compile(f"[{recent}]").search if recent else lambda text: None
        older = PIECES.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{recent}])")
        for kind in "LN":
            older = older.replace(rf" ?\p{{{kind}}}+", rf" ?(?:(?![{recent}])\p{{{kind}}})+")
        self.older_pieces = regex.compile(older).findall if recent else self.pieces
        self.ids_of_piece = _Kept(self._merge)
        # A space between two other characters always starts a piece, so what stands
        # between spaces can be encoded, and kept, on its own.
        self.ids_after_space = _Kept(lambda word: self._merge(" " + word) if word.isalpha() else self.encode_pieces(" " + word))
        self.pieces_after_space = _Kept(lambda word: (" " + word,) if word.isalpha() and not self.recent(word) else tuple(self.find_pieces(" " + word)))
        self.run_of_spaces = re.compile(r" \s| $").search

    def _merge(self, piece: str) -> bytes:
        ids = self.vocabulary.merge(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def find_pieces(self, text: str) -> list[str]:
        return self.pieces(text) if text.isascii() or not self.recent(text) else self.older_pieces(text)

    def split_words(self, text: str) -> list[str]:
        """The same pieces as :meth:`find_pieces`, sooner for long texts: words seen before aren't searched again."""
        if self.run_of_spaces(text):
            return self.find_pieces(text)
        first, *words = text.split(" ")
        return [*self.find_pieces(first), *chain.from_iterable(map(self.pieces_after_space.__getitem__, words))]

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.ids_of_piece.__getitem__, self.find_pieces(text)))

    def encode(self, text: str) -> bytes:
        special = self.vocabulary.special
        if self.split and any(s in text for s in special):
            return b"".join(special[part] if part in special else self.encode_plain(part) for part in self.split.split(text))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        if self.run_of_spaces(text):
            return self.encode_pieces(text)
        first, *words = text.split(" ")
        return self.encode_pieces(first) + b"".join(map(self.ids_after_space.__getitem__, words))


class _Kept(dict):
    """Results of ``make`` by text; long texts are not kept, and all are dropped when there are too many."""

    def __init__(self, make: Callable[[str], bytes | tuple[str, ...]]):
        super().__init__()
        self.make = make

    def __missing__(self, text: str) -> bytes | tuple[str, ...]:
        made = self.make(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[text] = made
        return made


def decode(strings: list[bytes], packed: bytes) -> str:
    return b"".join(map(strings.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read ``path`` on the driver (default: ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``);
    tasks get its text, so executors need no copy of the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return Vocabulary(f.read())


def encode_texts(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the ids of every whole text as packed little-endian unsigned 32-bit integers."""
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value.encoder
        for batch in released(batches):
            yield pa.array([encoder.encode(t.as_py() or "") for t in batch], pa.binary())

    return df.withColumn(ids, encoded(df[text]))


def decode_texts(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """Add the text that packed ids stand for. Bytes that are not UTF-8 become U+FFFD; null gives an empty text."""
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = shared.value.strings
        for batch in released(batches):
            yield pa.array([decode(strings, x.as_py() or b"") for x in batch], pa.string())

    return df.withColumn(text, decoded(df[ids]))


def encode_and_decode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """Add both the packed ids of every whole text and the text that they stand for, in one step, so that a worker
    holds one vocabulary."""
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids: binary, text: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, strings = shared.value.encoder, shared.value.strings
        for batch in released(batches):
            packed = [encoder.encode(t.as_py() or "") for t in batch]
            yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array([decode(strings, x) for x in packed], pa.string())], ["ids", "text"])

    return df.withColumn("__both", both(df[text])).withColumns({ids: F.col("__both.ids"), decoded: F.col("__both.text")}).drop("__both")


def token_digests(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document: its token count, and digests of its ids and of the text decoded from them."""
    vocabulary = load_vocabulary(vocabulary_path)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, vocabulary).selectExpr(
        "doc_id", "CAST(octet_length(token_ids) / 4 AS BIGINT) AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256", "sha2(decoded_text, 256) AS decoded_sha256")
