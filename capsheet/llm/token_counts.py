"""Token counts that follow edits without encoding whole texts again.

A text's pieces (the units that byte-pair encoding never merges across) stand in the
leaves of a segment tree whose inner nodes sum characters and tokens. An edit finds its
leaf by character position, splits and counts the pieces it touches together with two
before it and as many after it as it takes until the old boundaries hold again, and
updates the sums above. Strings of special tokens count as ordinary text.

Edits are ``(start, end, replacement)`` in characters of the original text. Ends beyond
the text are cut to it; an edit that overlaps one starting earlier (or the same edit
again) is left out, as is one with a null or negative start or an end before it. A null
text counts as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.llm.bpe import Encoder, Vocabulary, load_vocabulary

LEAF_PIECES = 32
EDITS = "array<struct<start: int, end: int, replacement: string>>"


class TokenTree:
    def __init__(self, text: str, encoder: Encoder):
        self.encoder, self.encoded_chars = encoder, 0
        pieces = encoder.split_words(text)
        self.leaves = [pieces[i:i + LEAF_PIECES] for i in range(0, len(pieces), LEAF_PIECES)] or [[]]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i in range(len(self.leaves)):
            self._sum_leaf(i)
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _count(self, pieces: list[str]) -> int:
        return sum(map(len, map(self.encoder.ids_of_piece.__getitem__, pieces))) // 4

    def _sum_leaf(self, i: int) -> None:
        self.chars[self.width + i], self.tokens[self.width + i] = sum(map(len, self.leaves[i])), self._count(self.leaves[i])

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf with the piece that ends at or after ``position``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if start + self.chars[node] < position:
                start += self.chars[node]
                node += 1
        return min(node - self.width, len(self.leaves) - 1), start

    def _back(self, leaf: int, piece: int, n: int) -> tuple[int, int, int]:
        """``n`` pieces before the given one, and the characters between."""
        chars = 0
        while n and (piece or leaf):
            if not piece:
                leaf -= 1
                piece = len(self.leaves[leaf])
                continue
            piece -= 1
            n -= 1
            chars += len(self.leaves[leaf][piece])
        return leaf, piece, chars

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from ``start`` to ``end`` of the text as it is now."""
        leaf, at = self.find(start)
        piece = 0
        while piece < len(self.leaves[leaf]) and at + len(self.leaves[leaf][piece]) < start:
            at += len(self.leaves[leaf][piece])
            piece += 1
        leaf, piece, chars = self._back(leaf, piece, 2)
        first, begin = (leaf, piece), at - chars
        # Pieces up to well beyond the edit; more of them, while the boundaries after it still differ.
        old: list[str] = []
        position, beyond, wanted = begin, 0, 8
        while True:
            while leaf < len(self.leaves) and beyond < wanted:
                if piece == len(self.leaves[leaf]):
                    leaf, piece = leaf + 1, 0
                    continue
                old.append(self.leaves[leaf][piece])
                beyond += position >= end
                position += len(old[-1])
                piece += 1
            over = leaf >= len(self.leaves) or all(not x for x in [self.leaves[leaf][piece:], *self.leaves[leaf + 1:]])
            text = "".join(old)
            new = self.encoder.find_pieces(text[:start - begin] + replacement + text[end - begin:])
            keep = self._agreeing(old, new, end - begin, over)
            if keep is not None or over:
                break
            wanted *= 2
        new, replaced = new[:len(new) - (keep or 0)], len(old) - (keep or 0)
        self.encoded_chars += sum(map(len, new))
        self._replace(first, replaced, new)

    @staticmethod
    def _agreeing(old: list[str], new: list[str], end: int, over: bool) -> int | None:
        """How many last pieces of ``old`` hold: those after the first boundary past the edit that both share.
        The last two of a text that goes on don't count, as what follows can change them."""
        ends, total = {}, 0
        for k, piece in enumerate(reversed(new)):
            ends[total] = k
            total += len(piece)
        best, back, size = None, 0, sum(map(len, old))
        for k, piece in enumerate(reversed(old)):
            if size - back < end:
                break
            if ends.get(back) is not None and new[len(new) - ends[back]:] == old[len(old) - k:] and k >= (0 if over else 3):
                best = k
            back += len(piece)
        return best

    def _replace(self, first: tuple[int, int], n: int, new: list[str]) -> None:
        leaf, piece = first
        changed = {leaf}
        taken = min(n, len(self.leaves[leaf]) - piece)
        self.leaves[leaf][piece:piece + taken] = new
        while (n := n - taken) > 0:
            leaf += 1
            taken = min(n, len(self.leaves[leaf]))
            del self.leaves[leaf][:taken]
            changed.add(leaf)
        for i in changed:
            self._sum_leaf(i)
        nodes = {self.width + i for i in changed}
        while nodes := {node // 2 for node in nodes if node > 1}:
            for node in nodes:
                self._sum(node)


def valid_edits(edits: list[dict], length: int) -> list[tuple[int, int, str]]:
    """The edits that apply, last first, so that positions of the ones still to come stay right."""
    out, reached, last = [], 0, None
    for e in sorted((e for e in edits if e and e["start"] is not None and e["end"] is not None and 0 <= e["start"] <= e["end"]), key=lambda e: (e["start"], e["end"], e["replacement"] or "")):
        start, end = min(e["start"], length), min(e["end"], length)
        if start >= reached and (start, end) != last:
            out.append((start, end, e["replacement"] or ""))
            reached, last = end, (start, end)
    return out[::-1]


def count_after_edits(df: DataFrame, vocabulary: Vocabulary, text: str = "text", edits: str = "edits", into: str = "tokens") -> DataFrame:
    """``df`` with the token counts of every whole text before and after its edits, how many edits
    applied, and how many characters had to be encoded again for them."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<before: bigint, after: bigint, n_edits: int, encoded_again: bigint>")
    def counted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = shared.value.encoder
        for texts, changes in batches:
            rows = []
            for t, e in zip(texts, changes):
                tree = TokenTree(t := t.as_py() or "", encoder)
                before, wanted = tree.n_tokens, valid_edits(e.as_py() or [], len(t))
                for edit in wanted:
                    tree.edit(*edit)
                rows.append((before, tree.n_tokens, len(wanted), tree.encoded_chars))
            yield pa.array([dict(zip(("before", "after", "n_edits", "encoded_again"), r)) for r in rows],
                           pa.struct([("before", pa.int64()), ("after", pa.int64()), ("n_edits", pa.int32()), ("encoded_again", pa.int64())]))

    return df.withColumn(into, counted(df[text], df[edits]))


# Mail addresses, network addresses, long numbers (cards, phones) and long hexadecimal secrets.
PRIVATE = re.compile(r"(?P<MAIL>[\w.+-]+@[\w-]+\.[\w.-]*\w)|(?P<ADDRESS>\b\d{1,3}(?:\.\d{1,3}){3}\b)|(?P<SECRET>\b[0-9a-fA-F]{32,}\b)|(?P<NUMBER>\+?\d(?:[ -]?\d){8,})")

# Every match but a mail address has one of these inside; they are much quicker to look for.
FIGURES = re.compile(r"\d[\d .-]{5,}\d")
HEXADECIMAL = re.compile(r"[0-9a-fA-F][0-9a-fA-F]{31}")


def private_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all private data in ``text``."""
    if "@" not in text and not FIGURES.search(text) and not HEXADECIMAL.search(text):
        return []
    return [(*m.span(), m.lastgroup) for m in PRIVATE.finditer(text)]


def masking_edits(df: DataFrame, text: str = "text", into: str = "edits") -> DataFrame:
    """``df`` with the edits that replace private data in each text by the name of its kind."""
    @F.arrow_udf(EDITS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("replacement", pa.string())]))
        for batch in batches:
            yield pa.array([[{"start": a, "end": b, "replacement": f"[{name}]"} for a, b, name in private_spans(t.as_py() or "")] for t in batch], kind)

    return df.withColumn(into, found(df[text]))


def masked_token_counts(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """What masking private data does to each document's token count, for the training budget."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return count_after_edits(masking_edits(docs), load_vocabulary(vocabulary_path)).selectExpr(
        "doc_id", "tokens.before AS n_tokens", "tokens.n_edits AS n_edits", "tokens.after AS n_tokens_masked", "tokens.encoded_again AS chars_encoded_again")
