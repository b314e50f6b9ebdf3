"""Nearest rows against all pairs, on random points made up for the tests, and alike lines on the tables."""

import numpy as np

from capsheet.operators.nearest import Cells, nearest_in_cell, nearest_rows
from capsheet.plans import callers, similar
from capsheet.sources.tables import Tables
from tests.conftest import data_dir


def all_pairs(ids, owners, x, k):
    for i, own in enumerate(owners):
        others = np.flatnonzero(owners != own)
        yield ids[i], np.sort(np.sqrt(((x[others] - x[i])**2).sum(1)))[:k]


def test_nearest_rows_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(size=(700, 3)), np.zeros((300, 3)), np.ones((12, 3))])  # many rows at one point
    owners = np.concatenate([rng.integers(0, 90, 1000), np.full(12, 500)]).astype(str)
    rows = spark.createDataFrame([(i, o, v) for i, (o, v) in enumerate(zip(owners.tolist(), x.tolist()))], "id bigint, owner string, x array<double>").repartition(3).checkpoint()
    found = nearest_rows(rows, 4).collect()
    for i, expected in all_pairs(range(len(x)), owners, x, 4):
        mine = sorted((r["rank"], r.distance, r.other) for r in found if r.id == i)
        assert np.allclose([d for _, d, _ in mine], expected) and [r for r, _, _ in mine] == [1, 2, 3, 4]
        assert len({o for *_, o in mine}) == 4 and all(owners[o] != owners[i] for *_, o in mine)


def test_cells_stay_small_and_are_searched_in_part():
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=(6000, 3)), np.zeros((3000, 3))])  # a third at one point
    cells = Cells(x, 200)
    home = cells.home(x)
    assert np.bincount(home[:6000]).max() <= 200
    row, cell = cells.within(x[:500], np.full(500, 0.2))
    assert len(row) < 500 * cells.count / 4
    near = ((x[:500, None] - x)**2).sum(2) < 0.04
    assert {(i, home[j]) for i, j in np.argwhere(near)} <= set(zip(row.tolist(), cell.tolist()))
    owner = np.arange(len(x))
    rows, _, far = nearest_in_cell(x[:500], owner[:500], np.full(500, np.inf), x, owner, 3)
    assert np.array_equal(rows, np.repeat(np.arange(500), 3))
    assert np.allclose(far.reshape(-1, 3), np.sqrt(np.sort(((x[:500, None] - x)**2).sum(2), axis=1)[:, 1:4]))


def test_few_rows_have_few_neighbours(spark):
    schema = "id bigint, owner string, x array<double>"
    assert nearest_rows(spark.createDataFrame([], schema), 5).isEmpty()
    rows = spark.createDataFrame([(1, "a", [0.0]), (2, "a", [1.0]), (3, "b", [3.0])], schema)
    assert sorted(map(tuple, nearest_rows(rows, 5).collect())) == [(1, 1, 3, 3.0), (2, 1, 3, 2.0), (3, 1, 2, 2.0), (3, 2, 1, 3.0)]


def test_alike_lines_are_nearly_the_nearest(spark):
    root = str(data_dir() / "sf0.001")
    lines = similar.described_lines(Tables(spark, root).per_game_stats).collect()
    x = np.array([r.x for r in lines])
    place = {(r.year, r.player_id): k for k, r in enumerate(lines)}
    true = dict(all_pairs([(r.year, r.player_id) for r in lines], np.array([r.player_id for r in lines]), x, 5))
    found = similar.similar_stat_lines(spark, root).collect()
    assert len(found) == 5 * len(lines)
    for r in found:
        a, b = (r.year, r.player_id), (r.other_year, r.other_player_id)
        assert r.player_id != r.other_player_id and np.isclose(r.distance, np.linalg.norm(x[place[a]] - x[place[b]]))
        assert r.distance <= 1.1 * true[a][r["rank"] - 1] + 1e-9


def test_callers_of_any_span_from_stored_days(spark):
    root = str(data_dir() / "sf0.01")
    seen = {}
    for day, caller in Tables(spark, root).request_log.selectExpr("date_from_unix_date(CAST(floor(unix_micros(received_at) / 86400000000) AS INT))", "client_key").distinct().collect():
        seen.setdefault(day, set()).add(caller)
    found = callers.approx_active_callers(spark, root).collect()
    assert len(found) == (max(seen) - min(seen)).days + 1
    for r in found:
        for span, estimate in ((7, r.callers_7_days), (30, r.callers_30_days)):
            exact = len(set().union(*(c for d, c in seen.items() if 0 <= (r.day - d).days < span)))
            assert abs(estimate - exact) <= max(1, 0.05 * exact)
    daily = callers.daily_callers(Tables(spark, root).request_log)
    exact = len(set().union(*seen.values()))
    assert abs(callers.callers_between(daily, min(seen), max(seen)) - exact) <= 0.05 * exact
