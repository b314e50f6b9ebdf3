"""Main text of web pages, without the site's templates.

What belongs to a site rather than to a page comes again on its other pages. Every
element subtree that may be such a template is hashed, Spark counts on how many pages
of each host each hash occurs, and subtrees that recur on several of them are deleted.
Elements whose tag, role or class says what they are (menus, footers, adverts, forms,
comments and so on) go on any page, however small its host.

Prose of an ``article`` or ``main`` element is never taken for a template, nor is a
subtree with more than half of the page's text, so copied articles stay. A null or
empty page has an empty text; a page with a null or odd address is read on its own.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capsheet.llm.storage import stored

#: A template stands on so many pages of a host at least, however many the host has.
TEMPLATE_PAGES = 5

# Elements that never hold a page's main text.
NOT_CONTENT = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "audio", "video", "nav", "footer",
               "aside", "form", "button", "select", "textarea", "dialog", "menu", "title"}
# Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
PROSE = INLINE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dt", "dd", "td", "th", "tr", "figcaption"}
HEAD_ONLY = {"meta", "link", "title", "base", "script", "style", "noscript", "template"}
# Opening the first closes an open one of the others, unless one of the last stands between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}

# Words in a class, id or role that name page furniture.
FURNITURE = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice
    newsletter subscribe subscription signup popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination
    pager masthead footer comment comments disqus respond replies share sharing social related recommended complementary contentinfo
    search alert dialog""".split())

# Words that say how furniture is built, and nothing about text.
FITTINGS = set("""area article articles bar block box button buttons container content form group icons inline inner item items links list page post posts reader row
    section site slot thread top bottom left right unit user widget wrap wrapper""".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


_PRIME, _BASE = 2**89 - 1, 0x9E3779B97F4A7C15


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


@lru_cache(1024)
def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NOT_CONTENT or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes:
        return False
    values = {name.lower(): value.strip("\"'") for name, value in reversed(_ATTRIBUTE.findall(attributes))}  # of equal names, the first counts
    if "hidden" in values or values.get("aria-hidden", "").strip().lower() == "true" or _NOT_SHOWN.search(values.get("style", "")):
        return True
    if in_article:
        # An article's own words may name its elements too, so all of a name must speak of furniture, and only blocks have such names.
        keys = ("class", "role") if tag in PROSE else ("class", "id", "role")  # ids of headings and paragraphs are often made from their text
        names = [{w.lower() for w in _WORD.findall(name)} for key in keys for name in values.get(key, "").split()]
        return tag not in INLINE and any(words & FURNITURE and words <= FURNITURE | FITTINGS for words in names)
    words = {w.lower() for name in ("class", "id", "role") for w in _WORD.findall(values.get(name, ""))}
    return bool(words & FURNITURE) or "header" in words


class Page:
    """The blocks of text of a page that aren't furniture, and its subtrees that may be templates."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.in_article: list[bool] = []
        self.subtrees: list[tuple[int, int, int]] = []  # hash, first block, end block
        self._open: list[tuple[str, bool, int, str, bool]] = []  # tag, in article, first block, attributes, is furniture
        self._run: list[str] = []
        self._skipping = 0  # open elements that are furniture
        self._count: Counter[str] = Counter()  # open elements by tag
        self._sums, self._powers = [0], [1]  # of the blocks' hashes, for the hash of any run of blocks
        at, n = 0, len(html)
        while at < n:
            tag = _TAG.search(html, at)
            self._text(html[at:tag.start() if tag else n])
            if not tag:
                break
            at = tag.end()
            if name := (tag[2] or "").lower():
                if tag[1]:
                    self._close(name)
                elif name in RAW:
                    end = re.compile(f"</{name}", re.I).search(html, at)
                    at = end.start() if end else n
                    self._start(name, tag[3])
                else:
                    self._start(name, tag[3])
        while self._open:
            self._pop()
        self._flush()

    def _text(self, text: str) -> None:
        if text and not self._skipping:
            self._run.append(text)

    def _flush(self) -> None:
        if self._run:
            if text := " ".join(entities.unescape("".join(self._run)).split()):
                self.blocks.append(text)
                self._sums.append((self._sums[-1] * _BASE + _hash(text)) % _PRIME)
                self._powers.append(self._powers[-1] * _BASE % _PRIME)
                self.in_article.append(bool(self._open) and self._open[-1][1])
            self._run = []

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag not in INLINE:
                self._text(" ")
            return
        if self._count["head"] and tag not in HEAD_ONLY:
            self._close("head")
        if tag not in INLINE:
            self._flush()
            if self._count["p"]:
                self._close("p")
            same, between = CLOSES.get(tag, ((), ()))
            if any(self._count[name] for name in same):
                for name, *_ in reversed(self._open):
                    if name in between:
                        break
                    if name in same:
                        self._close(name)
                        break
        inside = bool(self._open) and self._open[-1][1]
        furniture = _is_furniture(tag, attributes, inside)
        self._skipping += furniture
        self._count[tag] += 1
        self._open.append((tag, inside or tag in ("article", "main"), len(self.blocks), attributes, furniture))

    def _close(self, tag: str) -> None:
        if self._count[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag, inside, first, attributes, furniture = self._open[-1]
        if tag not in INLINE:
            self._flush()
        self._open.pop()
        self._count[tag] -= 1
        self._skipping -= furniture
        if not self._skipping and len(self.blocks) > first and tag not in ("html", "body", "article", "main") and not (tag in INLINE or inside and tag in PROSE):
            end = len(self.blocks)
            text = (self._sums[end] - self._sums[first] * self._powers[end - first]) % _PRIME
            self.subtrees.append((_hash(f"{tag}\n{attributes.strip()}\n{end - first}\n{text}"), first, end))
        return tag

    def candidates(self) -> set[int]:
        """Hashes of the subtrees with half of the page's text at most."""
        size = [0]
        for block in self.blocks:
            size.append(size[-1] + len(block))
        return {h for h, i, j in self.subtrees if 2 * (size[j] - size[i]) <= size[-1]}

    def main_text(self, templates: set[int]) -> str:
        drop = templates & self.candidates() if templates else set()
        gone = {k for h, i, j in self.subtrees if h in drop for k in range(i, j)}
        article = any(self.in_article)
        return "\n".join(b for k, b in enumerate(self.blocks) if k not in gone and (self.in_article[k] or not article))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _candidates(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in pages:
        yield pa.array([list(Page(h.as_py() or "").candidates()) for h in batch], pa.list_(pa.int64()))


@F.arrow_udf(T.StringType())
def _main_text(pages: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for html, templates in pages:
        yield pa.array([Page(h.as_py() or "").main_text(set(t.as_py() or ())) for h, t in zip(html, templates)], pa.string())


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def site_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(host, page, templates)``: for each different page, named by a hash of its source, the hashes
    of its subtrees that recur on its host."""
    found = pages.select(host_of(pages[url]).alias("host"), F.xxhash64(html).alias("page"), F.explode(_candidates(pages[html])).alias("subtree"))
    on_pages = stored(found.where("host != ''").groupBy("host", "page", "subtree").count())
    recurring = stored(on_pages.groupBy("host", "subtree").agg(F.sum("count").alias("pages")).where(f"pages >= {TEMPLATE_PAGES}").select("host", "subtree"))
    return on_pages.join(recurring, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_list("subtree").alias("templates"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each in column ``into``, its blocks joined by line breaks."""
    templates = stored(site_templates(pages, url, html)).toDF("__host", "__source", "__templates")
    joined = pages.select(F.struct("*").alias("__page"), pages[html].alias("__html"), host_of(pages[url]).alias("__of"), F.xxhash64(html).alias("__hash"))
    joined = joined.join(templates, F.expr("__of = __host AND __hash = __source"), "left")
    with_text = joined.select("__page", _main_text("__html", "__templates").alias("__text"))
    return with_text.select(*[F.col("__page")[c].alias(c) for c in pages.columns if c != into], F.col("__text").alias(into))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).selectExpr("page_id", "url", "text", "CAST(char_length(text) AS BIGINT) AS n_chars")
