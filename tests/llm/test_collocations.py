"""Collocations against counts of every phrase, on random texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from capsheet.llm import collocations


def every_phrase(rows, least, inside, top):
    f, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(w)
            f.update((lang, *w[i:i + n]) for i in range(len(w)) for n in range(1, 5) if i + n <= len(w))
    found = []
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    for (lang, *w), a in candidates.items():
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k in range(1, len(w)) for l, r in [(f[lang, *w[:k]], f[lang, *w[k:]])])
        longer = max((b for (g, *v), b in candidates.items() if g == lang and len(v) > len(w) and any(v[i:i + len(w)] == w for i in range(len(v)))), default=0)
        if 100 * longer < inside * a:
            found.append((lang, -score, -a, " ".join(w).encode(), l, r, total[lang]))
    ranks = Counter()
    for lang, score, a, phrase, l, r, n in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, l, r, n, -score


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_equal_counts_of_every_phrase(spark, top):
    rng = random.Random(2)
    words = ["en", "fr", "sun", "İ", "é", "of", "the", "x y", "b|c", *map(str, range(40))]
    text = lambda: "".join(rng.choices(words, [30] * 9 + [1] * 40)[0] + rng.choice([" ", " ", " ", "\t", ", ", "\r\n", " . "]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "fr", None, "und"]), text()) for _ in range(400)] + [("en", None), ("fr", ""), (None, " ,\n"), ("de", "one. two")]
    rows += [("en", "the sun of red. Red Sun")] * 40
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(4), least=12, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(every_phrase(rows, 12, 80, top))


def test_an_empty_table_has_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string, n int")).isEmpty()
