"""Whitened embeddings from an exact covariance.

Entries become whole numbers, ``floor(SCALE * entry) + OFFSET``. Their cross-products are
counted by bits: in a block of vectors, each dimension is shifted to start at 0 and cut into
bit planes, every plane packed into 64-bit words across the vectors. The bits that two planes
have in common, weighted by the planes' powers of two, add up to the exact product. Spark sums
the blocks' products; only these sums, as many as pairs of dimensions, reach the driver, which
centres them as whole numbers before it finds the components.

Vectors that are null, empty or hold null or non-finite entries are left out. Copies of a vector
count once in the covariance, and each gets its own result. Directions without spread can't be
whitened and are left out, so a table of fewer than two different vectors gives no rows.
Vectors of different lengths are an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE, OFFSET = 64, 1_000_000
#: Vectors whose bits are packed together.
BLOCK = 1 << 12
#: Components with a smaller share of all variance are rounding errors.
LEAST_SHARE = 1e-10


def whole_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``(id, x)``: each usable vector in whole numbers."""
    usable = f"size(`{vector}`) > 0 AND NOT exists(`{vector}`, c -> c IS NULL OR isnan(c) OR abs(c) = double('infinity'))"
    return df.where(usable).selectExpr(f"`{vec_id}` AS id", f"transform(`{vector}`, c -> floor({SCALE}D * c) + {OFFSET}L) AS x")


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = np.unique(np.diff(column.offsets.to_numpy()))
    if len(sizes) > 1:
        raise ValueError(f"vectors of different lengths: {sizes[:2]}")
    return values.reshape(len(column), -1)


def bit_planes(shifted: np.ndarray) -> np.ndarray:
    """By dimension and bit, that bit of all rows, packed into 64-bit words."""
    depth = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((-(-len(shifted) // 64) * 64, shifted.shape[1]), np.uint64)
    padded[:len(shifted)] = shifted
    bits = np.stack([padded.T >> np.uint64(p) & np.uint64(1) for p in range(depth)], 1).astype(np.uint8)
    return np.ascontiguousarray(np.packbits(bits, axis=2, bitorder="little")).view(np.uint64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x``, exactly, as Python integers."""
    least = x.min(0)
    shifted = (x - least).astype(np.uint64)
    planes = bit_planes(shifted)
    dims, depth, _ = planes.shape
    # Sums that may pass 64 bits are kept as Python integers.
    whole = np.int64 if 2 * depth + BLOCK.bit_length() < 63 else object
    weights = np.array([[1 << p + q for q in range(depth)] for p in range(depth)], whole)
    products = np.zeros((dims, dims), object)
    for i in range(dims):
        shared = np.stack([np.bitwise_count(planes[i, p] & planes[i:]).sum(2, np.int64) for p in range(depth)], 1)
        products[i, i:] = products[i:, i] = (shared.astype(whole) * weights).sum((1, 2)).astype(object)
    least, sums = least.astype(object), shifted.astype(whole).sum(0).astype(object)
    return products + np.outer(least, sums) + np.outer(sums, least) + len(x) * np.outer(least, least)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a task's vectors: ``i`` and ``j`` name dimensions from 1, and 0 stands for a constant 1."""
    total = 0
    for batch in batches:
        x = _rows(batch.column(0))
        for k in range(0, len(x), BLOCK):
            part = x[k:k + BLOCK]
            sums = np.append(len(part), part.astype(object).sum(0))
            total = total + np.block([[sums[:1, None], sums[None, 1:]], [sums[1:, None], cross_products(part)]])
    if np.ndim(total):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_pydict({"dims": pa.array(np.full(len(i), len(total) - 1, np.int32)), "i": pa.array(i.astype(np.int32)),
                                          "j": pa.array(j.astype(np.int32)), "total": pa.array(total[i, j].tolist(), pa.decimal128(38, 0))})


@dataclass(frozen=True)
class Whitening:
    """Components of the different vectors of a table, largest variance first."""

    n: int
    sums: np.ndarray  # by dimension, Python integers
    axes: np.ndarray  # one column for each component, scaled to unit variance
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Components of the different ``x`` of ``vectors``; none for an empty table."""
    moments = vectors.select("x").distinct().mapInArrow(_moments, "dims int, i int, j int, total decimal(38, 0)") \
        .groupBy("dims", "i", "j").agg(F.sum("total").alias("total")).collect()
    if not moments:
        return None
    dims = {r.dims for r in moments}
    if len(dims) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(dims)[:2]}")
    total = np.zeros((dims.pop() + 1,) * 2, object)
    for r in moments:
        total[r.i, r.j] = total[r.j, r.i] = int(r.total)
    n, sums = total[0, 0], total[0, 1:]
    covariance = ((n * total[1:, 1:] - np.outer(sums, sums)) / n**2).astype(float)  # whole numbers until they are divided
    values, axes = np.linalg.eigh(covariance)
    trace = covariance.trace()
    chosen = [k for k in np.argsort(-values)[:components] if values[k] > LEAST_SHARE * trace]
    axes = axes[:, chosen] / np.sqrt(values[chosen])
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(chosen))).max(initial=0.0)
    return Whitening(n, sums, axes, values[chosen] / trace if trace else values[chosen], float(error))


def whiten(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """For every usable vector and component: the id, ``component`` (from 1), ``n`` (different vectors), ``deviation``
    (the squared distance to the mean times ``n`` squared, exact), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the whitened covariance is from the identity at most)."""
    vectors = whole_vectors(df, vec_id, vector)
    id_type = vectors.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, component int, n bigint, deviation decimal(38, 0), whitened double, explained double, identity_error double"
    model = fit(vectors, components)
    if model is None:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("id", vec_id)

    # Near the mean, whole numbers stay small.
    middle = (model.sums // model.n).astype(np.int64)
    offset = (model.sums - model.n * middle.astype(object)).astype(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = model.axes.shape[1]
        for batch in batches:
            if not len(batch) or not k:
                continue
            x = _rows(batch.column(1))
            far = model.n * (x - middle) - offset
            if len(offset) * int(np.abs(far).max())**2 >= 2**63:
                far = far.astype(object)
            deviation = (far * far).sum(1)
            whitened = (far / model.n).astype(float) @ model.axes
            each = lambda values: np.tile(values, len(x))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(each(np.arange(1, k + 1, dtype=np.int32))),
                pa.array(each(np.array([model.n]).repeat(k))), pa.array(deviation.tolist(), pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(whitened.ravel()), pa.array(each(model.explained)), pa.array(each(np.full(k, model.identity_error)))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema).withColumnRenamed("id", vec_id)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The stored embeddings on their 16 strongest components, each of unit variance. A deviation past 64 bits is null."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet")).withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
