"""Each corpus operator against a brute-force version, on small texts made up for the tests."""

import math
import random
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from capsheet.llm import (bpe, decontamination, language_model, neighbours, page_text, repeats, sharding, similar_texts, token_counts,
                          toxicity)

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORDS = "sun moon star sky sea land tree leaf root stone river hill wind rain snow cloud".split()


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    word = lambda: rng.choice(WORDS) + str(rng.randrange(300))
    plain = [" ".join(word() for _ in range(rng.randrange(20, 120))) for _ in range(60)]
    near = [" ".join(w if rng.random() > 0.02 else "Changed" for w in plain[k % 6].split(" ")) for k in range(40)]
    passage = " ".join(word() for _ in range(50))
    shared = [f"{word()} {word()} {passage} é{word()}" for _ in range(6)]
    odd = [None, "", " \n ", "one", "one two", "One\ttwo", plain[7], plain[7], plain[7], "日本 " * 90, "x" * 5000, "a b c d"]
    return dict(enumerate(plain + near + shared + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in texts.items()], "doc_id bigint, text string, component string").repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def test_ids_equal_those_of_the_tokenizers_library(vocabulary, texts):
    tokenizers = pytest.importorskip("tokenizers")
    theirs = tokenizers.Tokenizer.from_str(vocabulary.text)
    encoder = bpe.Encoder(vocabulary)
    rng = random.Random(1)
    odd = [" ", "  ", "\n", "\t", "'s", "the", "é", "日本", "1", "<|endoftext|>", "　", "\x1c", "\U000323b0", "x" * 60]
    for text in [*filter(None, texts.values()), *("".join(rng.choices(odd, k=9)) for _ in range(500))]:
        packed = encoder.encode(text)
        assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == theirs.encode(text, add_special_tokens=False).ids
        assert bpe.decode(vocabulary.strings, packed) == text


def test_texts_decode_to_themselves_in_spark(docs, vocabulary):
    decoded = bpe.decode_texts(bpe.encode_texts(docs, vocabulary), vocabulary)
    assert decoded.where("decoded_text != coalesce(text, '')").isEmpty()
    assert decoded.columns == [*docs.columns, "token_ids", "decoded_text"]


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_groups_equal_all_pairs(docs, texts, width, percent):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(t))
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in range(8):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component) for r in similar_texts.similar_groups(docs, width=width, percent=percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    if width == 5:
        kept = similar_texts.keep_one_of_each_group(docs)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in group if group[i] == i}


def test_repeats_equal_every_window(docs, texts):
    length = 60
    seen = Counter(t[i:i + length] for t in ((x or "").encode() for x in texts.values()) for i in range(len(t) - length + 1))
    found = {r.row.doc_id: r for r in repeats.find_repeats(docs, length=length).collect()}
    for i, t in texts.items():
        t = (t or "").encode()
        gone = {k for s in range(len(t) - length + 1) if seen[t[s:s + length]] > 1 for k in range(s, s + length)}
        assert bytes(found[i].kept or b"") == bytes(b for k, b in enumerate(t) if k not in gone)
        assert (found[i].n_removed, found[i].n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))
    cut = repeats.remove_repeats(docs, length=length)
    assert cut.columns == docs.columns and cut.where("text IS NULL").count() == 1


def test_levels_merge_and_mark_repeats():
    rng, levels, keys = np.random.default_rng(2), repeats.Levels(), []
    for _ in range(40):
        keys.append(rng.integers(0, 3000, 50).astype(np.uint64))
        levels.add(keys[-1])
    every = np.concatenate(keys)
    assert (levels.repeated == (np.bincount(every.astype(int))[every.astype(int)] > 1)).all()
    assert len(levels.levels) <= 12


def test_contamination_equals_a_scan(spark, docs, texts):
    items = [(1, " ".join(texts[3].split(" ")[5:30])), (2, "ONE two"), (3, None), (4, "..."), (10, texts[100].upper()), (10, "nowhere to be found")]
    windows = {}
    for i, t in items:
        w = PLAIN.findall(lowered(t))
        for k in range(max(len(w) - 12, min(len(w), 1))):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id int, text string"))
    for r in found.collect():
        w = PLAIN.findall(lowered(r.text))
        at = [(k, x) for x in windows for k in range(len(w) - len(x) + 1) if tuple(w[k:k + len(x)]) == x]
        hit = {p for k, x in at for p in range(k, k + len(x))}
        assert tuple(r.found) == (len(w), len(hit), sorted({i for _, x in at for i in windows[x]}), bool(hit) and 20 * len(hit) >= len(w))


def test_words_near_one_another_in_any_order(spark):
    docs = spark.createDataFrame([(1, "blue x y green red"), (2, "red " + "x " * 30 + "green blue"), (3, "red green")], "doc_id int, text string")
    items = spark.createDataFrame([("a", "red green blue")], "item_id string, text string")
    near = docs.select("doc_id", decontamination.matches(docs.text, items, reach=5).near.alias("near"))
    assert {r.doc_id: r.near for r in near.collect()} == {1: ["a"], 2: [], 3: []}


def backoff_scores(texts):
    """Number of words and log score of each text, by hand."""
    words = {i: PLAIN.findall(lowered(t)) for i, t in texts.items()}
    n = Counter(w for t in words.values() for w in t)
    total, pairs = n.total(), Counter(p for t in words.values() for p in zip(t, t[1:]))
    for i, t in words.items():
        own = Counter(zip(t, t[1:]))
        score = sum(math.log(pairs[p] / n[p[0]]) if pairs[p] > own[p] else math.log(0.4 * n[p[1]] / total) for p in zip(t, t[1:]))
        yield i, len(t), score + (math.log(n[t[0]] / total) if t else 0)


@pytest.mark.parametrize("portion", [1 << 24, 3000])
def test_scores_equal_backoff_by_hand(docs, texts, portion, monkeypatch):
    monkeypatch.setattr(language_model, "PORTION", portion)
    found = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    assert len(found) == len(texts)
    for i, n, score in backoff_scores(texts):
        assert found[i].n_words == n and math.isclose(found[i].log_score, score, rel_tol=1e-9, abs_tol=1e-9)


def test_rare_words_keep_counts_of_their_own(spark):
    many = {k: " ".join(f"w{i}" for i in range(k * 10_000, k * 10_000 + 12_000)) for k in range(9)}
    texts = many | {20: "zebra quagga okapi", 21: "zebra quagga", 22: "okapi zebra"}
    found = {r.doc_id: r.log_score for r in language_model.score_documents(spark.createDataFrame(list(texts.items()), "doc_id int, text string")).collect()}
    assert found == {i: pytest.approx(score, rel=1e-9) for i, _, score in backoff_scores(texts)}


def test_counts_after_edits_equal_a_fresh_count(vocabulary):
    encoder, rng = bpe.Encoder(vocabulary), random.Random(3)
    letters = [" ", "  ", "\n", "'s", "a", "the", "é", "日本", "1", "!!", " b", "　"]
    for _ in range(400):
        text = "".join(rng.choices(letters, k=rng.randrange(200)))
        tree = token_counts.TokenTree(text, encoder)
        for _ in range(3):
            a = rng.randint(0, len(text))
            b, new = min(len(text), a + rng.choice([0, 1, 3, 40])), "".join(rng.choices(letters, k=rng.randrange(4)))
            tree.edit(a, b, new)
            text = text[:a] + new + text[b:]
            assert tree.n_tokens == len(encoder.encode_pieces(text)) // 4
    assert token_counts.valid_edits([{"start": 2, "end": 5, "replacement": None}, {"start": 4, "end": 9, "replacement": "x"}, {"start": 7, "end": 99, "replacement": "y"}, None], 10) == [(7, 10, "y"), (2, 5, "")]


def test_shards_are_level_gapless_and_mostly_stay(spark):
    rows = spark.range(1000).selectExpr("id AS doc_id", "'same' AS t").union(spark.range(400).selectExpr("7L", "'copy'")).union(spark.range(3).selectExpr("CAST(NULL AS BIGINT)", "'none'"))
    found = sharding.assign_shards(rows, "doc_id", 8).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 1403 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    only = spark.range(4000)
    both = sharding.assign_shards(only, "id", 8).alias("a").join(sharding.assign_shards(only, "id", 9).alias("b"), "id")
    assert both.where("a.shard != b.shard").count() < 0.5 * 4000


def test_page_text_leaves_out_templates_and_furniture(spark):
    page = lambda k, main: f"""<html><head><title>t</title><script>var a="</p>";</script></head><body><div id="x{'' if k else 9}">Our <b>site</b></div>
        <header>Top</header><{main}><h1>Title {k}</h1><p>Fish &amp;&nbsp; chips {k}<br>and <i>pe</i>as<p>Same words<div class="post-comments"><p>me too</p></div></{main}><footer>End"""
    pages = [(k, f"http://a.example/{k}", page(k, "div")) for k in range(8)] + [(20, "http://b.example/", page(20, "article")), (21, None, None), (22, "", "plain <"), (23, "http://a.example/", "")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert found[20] == "Title 20\nFish & chips 20 and peas\nSame words"
    assert found[3] == "Title 3\nFish & chips 3 and peas"  # outside an article, what recurs on the site goes
    assert (found[21], found[22], found[23]) == ("", "plain <", "")


def test_counts_travel_in_little_space(spark):
    docs = spark.range(0, 3000, 1, 4).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 60), k -> concat('w', pmod(xxhash64(id, k), 5000)))) AS text")
    keys = np.sort(np.random.default_rng(2).integers(0, 1 << 63, 200).astype(np.uint64) // np.uint64(800) * np.uint64(800))
    packed = language_model._packed_keys(keys, 800)
    assert (np.cumsum(language_model._unpacked(packed), dtype=np.uint64) * np.uint64(800) == keys).all()
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 0.85 * len(pa.compress(keys.tobytes(), "lz4", asbytes=True))
    assert language_model.score_documents(docs).where("n_words = 60").count() == 3000


def test_classifier_learns_stems_and_copes_with_odd_texts():
    rng = random.Random(4)
    toxic = np.array([k % 5 == 0 for k in range(1500)]).astype(int)
    texts = [" ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(rng.randrange(20, 60))) for _ in toxic]
    # "grumph" with any ending stands for an insult here.
    texts = [t + f" grumph{rng.choice(WORDS)} " + rng.choice(WORDS) if y else t for t, y in zip(texts, toxic)]
    model = toxicity.fit(pa.array(texts[:1000]), toxic[:1000], np.zeros(1000, np.int64))
    assert ((model.scores(pa.array(texts[1000:])) >= toxicity.THRESHOLD) == toxic[1000:]).mean() > 0.97
    odd = model.scores(pa.array([None, "", "...", "sun " * 100_000], pa.string()))
    assert ((odd >= 0) & (odd < toxicity.THRESHOLD)).all() and len(model.scores(pa.array([], pa.string()))) == 0


def test_common_words_tell_little_however_many_texts():
    # Made-up counts of texts: a common word, slightly more common in toxic ones; an insult; and a word met once. By clean and toxic texts.
    shares = np.array([[0.60, 0, 0], [0.65, 0.3, 0]])
    for n in (np.array([9_000, 1_000]), np.array([9_000_000, 1_000_000])):
        common, insult, once = toxicity._tellingness(shares * n[:, None] + [[0, 0, 0], [0, 0, 1]], n)
        assert insult > 4 and 0 <= common < insult / 10 and 0 <= once < insult / 2


def test_classifier_learns_from_every_labelled_row(spark, monkeypatch):
    # Made-up texts; "grumph" stands for an insult, and only the last of 8,800 ids in the order of their hashes have it.
    monkeypatch.setattr(toxicity, "TASK_ROWS", 1500)
    docs = spark.range(8800).selectExpr("id AS doc_id", "row_number() OVER (ORDER BY xxhash64(id), id) > 8000 AS bad").selectExpr(
        "doc_id", "CAST(bad AS INT) AS toxic", "concat('sun w', doc_id % 97, ' moon v', doc_id % 89, IF(bad, ' grumph', ' cloud'), ' rain') AS text", "'en' AS lang").localCheckpoint()
    model = toxicity.fit_from_tables(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(docs, model)
    assert scored.where(f"(toxicity >= {toxicity.THRESHOLD}) != (toxic = 1)").count() == 0


def test_neighbours_found_for_nearly_all(spark):
    x = np.random.default_rng(6).normal(size=(600, 12))
    rows = [(k, v) for k, v in enumerate(x.tolist())] + [(600 + k, x[3].tolist()) for k in range(9)] + [(700, None), (750, [0.0] * 12), (800, [float("nan")] * 12), (850, [1.0]), (900, [None] * 12)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), "id % 50 = 0 OR id = 3").collect()
    every = np.concatenate([x, np.repeat(x[3:4], 9, 0)])
    every /= np.linalg.norm(every, axis=1)[:, None]
    got = {}
    for r in found:
        got.setdefault(r.query_id, {})[r["rank"]] = r.id
    assert set(got) == {3, *range(0, 601, 50)} and all(sorted(g) == [1, 2, 3, 4, 5] for g in got.values())
    assert [got[3][k] for k in range(1, 6)] == [600, 601, 602, 603, 604]
    hits = sum(len(set(g.values()) & set([i for i in np.argsort(-(every @ every[q]).round(12), kind="stable") if i != q][:5])) for q, g in got.items())
    assert hits >= 0.9 * 5 * len(got)


def test_empty_tables(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    for empty in (bpe.encode_texts(docs, vocabulary), similar_texts.similar_groups(docs), repeats.remove_repeats(docs), decontamination.remove_contaminated(docs, items),
                  language_model.score_documents(docs), sharding.assign_shards(docs, "doc_id", 4), page_text.extract_text(docs.toDF("url", "html")),
                  neighbours.nearest(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), "true"),
                  token_counts.count_after_edits(token_counts.masking_edits(docs), vocabulary), toxicity.with_toxicity(docs, toxicity.fit_from_tables(docs.selectExpr("*", "'' AS lang"), docs.selectExpr("doc_id", "1 AS toxic")))):
        assert empty.count() == 0
