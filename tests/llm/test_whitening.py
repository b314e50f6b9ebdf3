"""Whitened vectors against exact sums and numpy, on random vectors with odd rows."""

import math
from fractions import Fraction

import numpy as np
import pytest

from capsheet.llm import whitening


def test_cross_products_are_exact():
    rng = np.random.default_rng(3)
    for top in (1, 90, 2**40):
        x = rng.integers(-top, top, (200, 5))
        assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_vectors_equal_exact_covariance(spark):
    rng = np.random.default_rng(4)
    rows = [(k, v, "n") for k, v in enumerate((rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist())]
    rows += [(300 + k, rows[0][1], None) for k in range(90)]  # copies
    odd = [(900, None, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (902, [math.nan] * 6, ""), (903, [math.inf] + [0.0] * 5, ""), (904, [], "")]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, n string").repartition(5)
    found = whitening.whiten(df, components=4).collect()

    x = {k: tuple(math.floor(64 * c) + 1_000_000 for c in v) for k, v, _ in rows}
    fitted = sorted(set(x.values()))
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    covariance = np.array([[float(sum(Fraction((n * v[i] - sums[i]) * (n * v[j] - sums[j]), n**3) for v in fitted)) for j in range(6)] for i in range(6)])
    values, axes = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(x) and {r.n for r in found} == {n}
    assert all(r.deviation == sum((n * c - s)**2 for c, s in zip(x[r.vec_id], sums)) for r in found)
    assert all(r.identity_error < 1e-9 for r in found)
    for k in range(1, 5):
        mine = {r.vec_id: r for r in found if r.component == k}
        theirs = {i: float(np.array([float(Fraction(n * c - s, n)) for c, s in zip(v, sums)]) @ axes[:, -k] / math.sqrt(values[-k])) for i, v in x.items()}
        sign = np.sign(mine[0].whitened * theirs[0])
        assert all(math.isclose(r.whitened, sign * theirs[i], abs_tol=1e-9) for i, r in mine.items())
        assert mine[0].explained == pytest.approx(values[-k] / values.sum())


def test_tables_without_spread(spark):
    schema = "vec_id string, embedding array<float>"
    for rows in ([], [("a", None)], [("a", [1.0, 2.0]), ("b", [1.0, 2.0])]):
        found = whitening.whiten(spark.createDataFrame(rows, schema))
        assert found.columns[0] == "vec_id" and found.isEmpty()
    one = whitening.whiten(spark.createDataFrame([("a", [1.0, 2.0]), ("b", [2.0, 2.0])], schema)).collect()
    assert sorted(r.whitened for r in one) == [-1, 1] and {r.component for r in one} == {1}


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(Exception, match="different lengths"):
        whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0])], "vec_id int, embedding array<double>")).collect()
