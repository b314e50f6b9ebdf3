"""Toxicity scores from a convolutional text classifier.

A word's vector is the sum of hashed embeddings of the word, its beginnings and its
end, so inflected and compounded forms share what is learnt. Filters of several widths
run over the words of the whole text, each keeps its largest response, and a logistic
layer adds them up. One half of the labelled rows sets how telling each hashed part is
to begin with; embeddings and filters are then trained on the other half. Every labelled
row counts: Spark's tasks train on their own rows, and after each pass their models are
averaged.

The threshold is calibrated for each language, which is guessed from the text alone, and
scores are scaled so that every language's threshold lies at 0.7. Null and wordless
texts get the score of a text without any response. Without labelled rows of both kinds
every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.llm.bytehash import PLAIN_WORDS, blocks, mix, prefix_sums, range_hash, utf8, word_ranges
from capsheet.llm.membership import rows_among
from capsheet.llm.storage import released, small_batches, stored

#: Labelled rows that each task trains on, about.
TASK_ROWS = 4000
#: Passes over the rows; after each, what the tasks have learnt is averaged.
EPOCHS = 4
#: Averaged numbers are added up in steps of one over this.
FINE = 1 << 30
THRESHOLD = 0.7

BUCKETS = 1 << 17
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PARTS = 4


def word_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every word, the buckets of the whole word, its first 4 and 6 bytes and its last 4;
    and the first word of each text."""
    data, starts = utf8(column)
    parts, sizes = [np.empty((0, PARTS), np.int32)], [np.zeros(1, np.int64)]
    for i, j in blocks(starts):
        block = data[starts[i]:starts[j]]
        first, last, rows = word_ranges(block, starts[i:j + 1] - starts[i], PLAIN_WORDS)
        sums = prefix_sums(block, lower=True)
        ranges = ((first, last), (first, np.minimum(first + 4, last)), (first, np.minimum(first + 6, last)), (np.maximum(last - 4, first), last))
        parts.append(np.stack([(mix(range_hash(sums, a, b) + np.uint64(k)) % np.uint64(BUCKETS)).astype(np.int32) for k, (a, b) in enumerate(ranges)], 1))
        sizes.append(np.diff(rows))
    return np.concatenate(parts), np.cumsum(np.concatenate(sizes))


def _padded(parts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same with blank words (bucket ``BUCKETS``) after each text, so that no window spans two texts."""
    gap = max(WIDTHS)
    size = np.diff(rows)
    starts = np.concatenate([[0], np.cumsum(size + gap)])
    out = np.full((starts[-1], PARTS), BUCKETS, np.int32)
    out[np.arange(len(parts)) + np.repeat(np.arange(len(size)) * gap, size)] = parts
    return out, starts


@dataclass
class Model:
    vectors: np.ndarray
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float
    languages: np.ndarray  # log likelihood of each whole-word bucket by language
    thresholds: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))

    def responses(self, parts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each text's largest response of every filter, and the responses at every word."""
        x = self.vectors[parts].sum(1)
        every = []
        for width, filters in self.filters.items():
            y = x @ filters[0]
            for k in range(1, width):
                y[:-k] += x[k:] @ filters[k]
            every.append(y)
        return np.concatenate([np.maximum.reduceat(y, starts[:-1], axis=0) for y in every], 1), every

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.maximum(pooled, 0) @ self.weights + self.bias, -30, 30)))

    def language_of(self, parts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.languages[parts[:, 0]], starts[:-1], axis=0).argmax(1)

    def raw_scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores, languages = [np.empty(0)], [np.empty(0, np.int64)]
        _, sizes = utf8(column)
        for i, j in blocks(sizes):
            parts, starts = _padded(*word_parts(column.slice(i, j - i)))
            scores.append(self.probabilities(self.responses(parts, starts)[0]))
            languages.append(self.language_of(parts, starts))
        return np.concatenate(scores), np.concatenate(languages)

    def scores(self, column: pa.Array) -> np.ndarray:
        p, language = self.raw_scores(column)
        t = self.thresholds[language]
        return np.where(p < t, THRESHOLD * p / t, THRESHOLD + (1 - THRESHOLD) * (p - t) / (1 - t))


def _documents_by_bucket(parts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The buckets of each text, each once, for all texts one after another."""
    text = np.repeat(np.arange(len(rows) - 1), np.diff(rows) * PARTS)
    return np.unique(text * BUCKETS + parts.ravel()) % BUCKETS


def _tellingness(counts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """By bucket: log odds of standing in a toxic text, less what may be chance among so many buckets (three standard
    errors). ``counts`` has the clean and the toxic texts with each bucket, ``n`` all of them. Certainty alone tells
    nothing: among many texts, that of common words with nearly even odds is the highest."""
    n = n[:, None]
    odds = np.log((counts + 0.5) / (n - counts + 0.5))
    ratio = odds[1] - odds[0]
    chance = 3 * np.sqrt((1 / (counts + 0.5) + 1 / (n - counts + 0.5)).sum(0))
    return np.sign(ratio) * np.maximum(np.abs(ratio) - chance, 0)


def _initial(counts: np.ndarray, n: np.ndarray, words: np.ndarray, rng: np.random.Generator) -> Model:
    """The model before training. ``words`` has every language's words by bucket."""
    vectors = rng.normal(0, 0.02, (BUCKETS + 1, SIZE)).astype(np.float32)
    vectors[:-1, 0] = np.clip(_tellingness(counts, n) / 4, -1, 2)
    vectors[-1] = 0
    filters = {w: rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, 0, ::2] += 1 / w
    table = np.full((BUCKETS + 1, len(words)), 0.1)
    table[:-1] += words.T
    table = np.log(table / table.sum(0))
    table[BUCKETS] = 0
    return Model(vectors, filters, np.full(FILTERS * len(WIDTHS), 0.1, np.float32), -1.0, table.astype(np.float32))


def fit(texts: pa.Array, toxic: np.ndarray, languages: np.ndarray, epochs: int = EPOCHS, seed: int = 1) -> Model:
    """Fit on a few texts with labels 0 and 1, without Spark. ``languages`` has a number for each text's language."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(toxic))
    texts, toxic, languages = texts.take(pa.array(order)), toxic[order], languages[order]
    half = len(toxic) // 2
    parts, rows = word_parts(texts)
    counts = np.stack([np.bincount(_documents_by_bucket(*word_parts(texts.slice(0, half).filter(pa.array(toxic[:half] == kind)))), minlength=BUCKETS) for kind in (0, 1)])
    words = np.stack([np.bincount(parts[np.repeat(languages, np.diff(rows)) == k, 0], minlength=BUCKETS) for k in range(languages.max() + 1)])
    model = _initial(counts, np.bincount(toxic[:half], minlength=2), words, rng)
    padded, starts = _padded(parts[rows[half]:], rows[half:] - rows[half])
    _train(model, _squares(model), padded, starts, toxic[half:], epochs, rng)
    p, language = model.raw_scores(texts.slice(half))
    model.thresholds = _calibrated(p, np.stack([1 - toxic[half:], toxic[half:]]), language, len(words))
    return model


def _squares(model: Model) -> dict:
    """AdaGrad's sums of squared steps, before the first one."""
    return {"v": np.full(len(model.vectors), 1e-2, np.float32), "w": np.full(len(model.weights), 1e-2), "b": 1e-2, **{w: np.full_like(f, 1e-2) for w, f in model.filters.items()}}


def _train(model: Model, squares: dict, parts: np.ndarray, starts: np.ndarray, toxic: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
    """AdaGrad on the logistic loss; through the maximum, only the winning windows learn."""
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(toxic)), -(-len(toxic) // 32)):
            size = starts[batch + 1] - starts[batch]
            own = np.concatenate([[0], np.cumsum(size)])
            words = parts[np.repeat(starts[batch] - own[:-1], size) + np.arange(own[-1])]
            pooled, every = model.responses(words, own)
            error = (model.probabilities(pooled) - toxic[batch]) / len(batch)
            back = error[:, None] * model.weights * (pooled > 0)
            step = error @ np.maximum(pooled, 0)
            squares["w"] += step ** 2
            model.weights -= (0.1 * step / np.sqrt(squares["w"])).astype(np.float32)
            squares["b"] += error.sum() ** 2
            model.bias -= 0.1 * error.sum() / np.sqrt(squares["b"])
            for k, (width, filters) in enumerate(model.filters.items()):
                y, g = every[k], back[:, k * FILTERS:(k + 1) * FILTERS]
                won = np.stack([y[a:b].argmax(0) + a for a, b in zip(own[:-1], own[1:])])
                change = np.zeros_like(filters)
                for j in range(width):
                    at = np.minimum(won + j, len(words) - 1)
                    x = model.vectors[words[at]].sum(2)
                    change[j] = np.einsum("nfd,nf->df", x, g)
                    push = (g[:, :, None] * filters[j].T[None]).astype(np.float32)
                    for part in range(PARTS):
                        bucket = words[at, part].ravel()
                        flat = push.reshape(-1, SIZE)
                        np.add.at(squares["v"], bucket, (flat ** 2).mean(1))
                        np.subtract.at(model.vectors, bucket, 0.05 * flat / np.sqrt(squares["v"][bucket])[:, None])
                squares[width] += change ** 2
                filters -= 0.05 * change / np.sqrt(squares[width])
            model.vectors[-1] = 0


def _calibrated(p: np.ndarray, n: np.ndarray, language: np.ndarray, languages: int) -> np.ndarray:
    """Per language, the threshold with the fewest errors (midway between the scores on either side);
    languages with few rows of either kind take that of all rows. ``n`` has the clean and the toxic rows of each score."""
    def best(p, n):
        order = np.argsort(p, kind="stable")
        p, (clean, toxic) = p[order], n[:, order]
        if not len(p):
            return 0.5
        errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
        ties = np.flatnonzero(errors == errors.min())
        k = ties[len(ties) // 2]
        return float(np.clip((p[max(k - 1, 0)] + p[min(k, len(p) - 1)]) / 2, 0.05, 0.95))

    overall = best(p, n)
    return np.array([best(p[own], n[:, own]) if n[:, own := language == k].sum(1).min() >= 20 else overall for k in range(languages)])


def _packed(model: Model, squares: dict) -> np.ndarray:
    """All that training changes, :data:`SIZE` + 1 numbers to a row: first each bucket's vector with its square, then the rest."""
    rest = np.concatenate([np.ravel(x) for x in (model.weights, model.bias, squares["w"], squares["b"], *model.filters.values(), *(squares[w] for w in WIDTHS))])
    rest = np.append(rest, np.zeros(-len(rest) % (SIZE + 1))).reshape(-1, SIZE + 1)
    return np.concatenate([np.column_stack([model.vectors, squares["v"]]), rest])


def _unpacked(model: Model, rows: np.ndarray) -> tuple[Model, dict]:
    """The model and squares that :func:`_packed` gave ``rows`` for."""
    rest, at = rows[BUCKETS + 1:].ravel(), 0

    def take(like: np.ndarray | float) -> np.ndarray:
        nonlocal at
        at += np.size(like)
        return rest[at - np.size(like):at].reshape(np.shape(like))

    weights, bias = take(model.weights).astype(np.float32), float(take(0.0))
    squares = {"v": rows[:BUCKETS + 1, SIZE].astype(np.float32), "w": take(weights).copy(), "b": float(take(0.0))}
    filters = {w: take(f).astype(np.float32) for w, f in model.filters.items()}
    squares |= {w: take(f).astype(np.float32) for w, f in filters.items()}
    return replace(model, vectors=rows[:BUCKETS + 1, :SIZE].astype(np.float32), filters=filters, weights=weights, bias=bias), squares


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in pieces whose words take little memory."""
    for batch in released(batches):
        for i, j in blocks(utf8(batch["text"])[1]):
            yield batch.slice(i, j - i)


def _bucket_counts(rows: DataFrame, number: dict[str | None, int]) -> np.ndarray:
    """By bucket: the clean and the toxic texts of the first half with it, then every language's words in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_blocks(batches):
            texts, toxic = batch["text"], batch["toxic"].to_numpy()
            first = batch["half"].to_numpy() == 0
            found = [np.empty(0, np.int64)]
            for kind in (0, 1):
                found.append(_documents_by_bucket(*word_parts(texts.filter(pa.array(first & (toxic == kind))))) + kind * BUCKETS)
            parts, starts = word_parts(texts)
            language = np.array([number[x] for x in batch["lang"].to_pylist()], np.int64)
            found.append(parts[:, 0] + (2 + np.repeat(language, np.diff(starts))) * BUCKETS)
            place, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"place": place, "n": n})

    total = rows.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2 + len(number)) * BUCKETS)
    counts[total["place"].to_numpy()] = total["n"].to_numpy()
    return counts.reshape(-1, BUCKETS)


def _learnt(rows: DataFrame, state: np.ndarray, model: Model, epoch: int) -> np.ndarray:
    """One pass over all ``rows``: each task trains on its own, and what the tasks have changed is averaged."""
    shared = rows.sparkSession.sparkContext.broadcast((state.astype(np.float32), replace(model, vectors=None, languages=None)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, own = shared.value
        own, squares = _unpacked(own, before)
        rng, met = np.random.default_rng(epoch), np.zeros(len(before), bool)
        for batch in _in_blocks(batches):
            parts, starts = _padded(*word_parts(batch["text"]))
            _train(own, squares, parts, starts, batch["toxic"].to_numpy().astype(np.int64), 1, rng)
            met[parts], met[BUCKETS + 1:] = True, True
        place = np.flatnonzero(met)
        # As whole numbers, so that their sums don't depend on the order of tasks.
        values = np.round(_packed(own, squares)[place] * FINE).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"place": place, **{f"v{k}": values[:, k] for k in range(SIZE + 1)}})

    columns = [f"v{k}" for k in range(SIZE + 1)]
    found = rows.select("text", "toxic").mapInArrow(learn, "place bigint, " + ", ".join(f"{c} bigint" for c in columns)) \
        .groupBy("place").agg(*(F.expr(f"CAST(sum({c}) / count(1) / {FINE} AS FLOAT) AS {c}") for c in columns)).toArrow()
    shared.destroy()
    state = state.copy()
    state[found["place"].to_numpy()] = np.column_stack([found[c].to_numpy() for c in columns])
    return state


def _thresholds(rows: DataFrame, model: Model) -> np.ndarray:
    """Calibrated on all ``rows``, whose scores are counted in steps of a ten-thousandth."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            p, language = shared.value.raw_scores(batch["text"])
            yield pa.RecordBatch.from_pydict({"step": np.round(p * 10_000).astype(np.int64), "language": language.astype(np.int64), "toxic": batch["toxic"].to_numpy().astype(np.int64)})

    found = rows.select("text", "toxic").mapInArrow(score, "step bigint, language bigint, toxic bigint").groupBy("language", "step") \
        .agg(F.expr("count_if(toxic = 0) AS clean"), F.expr("count_if(toxic = 1) AS toxic")).orderBy("language", "step").toArrow()
    shared.destroy()
    return _calibrated(found["step"].to_numpy() / 10_000, np.stack([found["clean"].to_numpy(), found["toxic"].to_numpy()]), found["language"].to_numpy(), model.languages.shape[1])


def fit_from_tables(docs: DataFrame, labels: DataFrame, usable: str = "true") -> Model | None:
    """Fit on all labelled documents that satisfy ``usable``, a condition on ``doc_id``. Spark's tasks train on
    :data:`TASK_ROWS` of them each, about; the driver holds only the model and counts of a fixed size."""
    chosen = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(usable) \
        .selectExpr(f"CAST(doc_id AS {dict(docs.dtypes)['doc_id']}) AS doc_id", "CAST(toxic AS INT) AS toxic")
    half = F.expr("CAST(pmod(xxhash64(doc_id, 1), 2) AS INT)").alias("half")
    sizes = docs.select("doc_id", "lang").join(chosen, "doc_id").groupBy("lang", "toxic", half).count().collect()
    n = np.zeros((2, 2), np.int64)
    for r in sizes:
        n[r["half"], r["toxic"]] += r["count"]
    if n.sum(0).min() == 0 or n.sum() < 4:
        return None
    number = {name: k for k, name in enumerate(sorted({r["lang"] for r in sizes}, key=str))}
    # Texts without a label stay where they are. The others are shuffled once, as they are joined by the hash that deals them
    # out to tasks; it differs for different ids.
    order = F.xxhash64("doc_id").alias("order")
    texts = docs.where("doc_id IS NOT NULL").select(order, F.expr("coalesce(text, '') AS text"), "lang")
    rows = rows_among(texts, chosen.select(order, "toxic", half), int(n[1].sum()) // TASK_ROWS + 1)
    rows = stored(rows.sortWithinPartitions("order", "toxic").select("text", "lang", "toxic", "half"))
    counts = _bucket_counts(rows, number)
    model = _initial(counts[:2], n[0], counts[2:], np.random.default_rng(1))
    second, state = rows.where("half = 1"), _packed(model, _squares(model))
    for epoch in range(EPOCHS):
        state = _learnt(second, state, model, epoch)
    model, _ = _unpacked(model, state)
    model.thresholds = _thresholds(second, model)
    return model


def with_toxicity(df: DataFrame, model: Model | None, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``df`` with a score from 0 to 1 for each whole text; 0.7 and more count as toxic."""
    if model is None:
        return df.withColumn(score, F.lit(0.0))
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in released(batches):
            yield pa.array(shared.value.scores(batch), pa.float64())

    return df.withColumn(score, scored(df[text]))


# Two thirds of the documents may be learnt from; the others measure the model.
HELD_OUT = "pmod(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)), 3) = 1"


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_from_tables(docs, spark.read.parquet(f"{root}/labels.parquet"), f"NOT ({HELD_OUT})")
    return with_toxicity(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id", f"coalesce({HELD_OUT}, false) AS held_out", "toxicity AS score", f"CAST(toxicity >= {THRESHOLD} AS INT) AS predicted")
