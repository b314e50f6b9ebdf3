"""Laws the jobs keep on the ordinary tables and on the small odd copy."""

import pytest

from capsheet.plans import contracts, reports, requests, salaries
from capsheet.plans.contracts import scored_contracts
from capsheet.sources.tables import Tables
from tests.conftest import data_dir

ROOTS = ["sf0.001", "odd"]


@pytest.mark.parametrize("root", ROOTS)
def test_scored_and_unscorable_partition_the_candidates(spark, root):
    folder = str(data_dir() / root)
    scored = {(r[0], r[1]) for r in contracts.score_contracts(spark, folder).select("year", "player_id").collect()}
    rejected = {(r[0], r[1]) for r in contracts.unscorable_contracts(spark, folder).select("year", "player_id").collect()}
    assert not scored & rejected
    t = Tables(spark, folder)
    cand = t.player_salaries.select("year", "player_id").unionByName(
        t.per_game_stats.where("phase = 'reg_season'").select("year", "player_id")).unionByName(
        t.advanced_stats.where("phase = 'reg_season'").select("year", "player_id")).distinct()
    assert {(r[0], r[1]) for r in cand.collect()} == scored | rejected


@pytest.mark.parametrize("root", ROOTS)
def test_one_row_per_key_and_ratings_in_range(spark, root):
    sc = contracts.score_contracts(spark, str(data_dir() / root))
    rows = sc.collect()
    assert len(rows) == len({(r["year"], r["player_id"]) for r in rows})
    assert all(0.0 <= r["contract_value_rating"] <= 5.0 for r in rows)


def test_rating_never_rises_with_a_positive_index(spark):
    sc = contracts.score_contracts(spark, str(data_dir() / "sf0.001")).where("overpay_index > 0")
    rows = sorted((r["overpay_index"], r["contract_value_rating"]) for r in sc.collect())
    assert all(b[1] <= a[1] for a, b in zip(rows, rows[1:]))


def test_scores_survive_repartitioning(spark):
    folder = str(data_dir() / "sf0.001")
    plain = sorted(map(tuple, scored_contracts(Tables(spark, folder)).collect()))
    t = Tables(spark, folder)
    for name in ("player_salaries", "per_game_stats", "advanced_stats"):
        t._cache[name] = getattr(t, name).repartition(17)
    shuffled = sorted(map(tuple, scored_contracts(t).collect()))
    assert plain == shuffled


def test_every_request_is_answered_once(spark):
    folder = str(data_dir() / "odd")
    answered = requests.score_requests(spark, folder).collect()
    ids = [r["request_id"] for r in answered]
    assert len(ids) == len(set(ids))
    log = Tables(spark, folder).request_log.where("route = '/analyze'").select("request_id").distinct().count()
    assert len(ids) == log
    for r in answered:
        assert (r["reason"] is None) == (r["overpay_index"] is not None)


def test_coverage_law(spark):
    for r in contracts.season_coverage_report(spark, str(data_dir() / "odd")).collect():
        assert r["candidates"] == r["scored"] + r["no_salary"] + r["no_per_game"] + r["no_advanced"] + r["no_league_data"]


def test_rating_shares_add_up(spark):
    totals = {}
    for r in reports.rating_distribution(spark, str(data_dir() / "sf0.001")).collect():
        totals[r["year"]] = totals.get(r["year"], 0.0) + r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in totals.values())


def test_percentiles_are_positions(spark):
    folder = str(data_dir() / "odd")
    exact = {r["year"]: r for r in salaries.salary_percentiles_by_season(spark, folder).collect()}
    assert all(r["min_salary"] <= r["p10"] <= r["p50"] <= r["p90"] <= r["max_salary"] for r in exact.values())


def test_analysis_record_agrees_with_scores(spark):
    folder = str(data_dir() / "odd")
    scores = {(r["year"], r["player_id"]): r for r in contracts.score_contracts(spark, folder).collect()}
    records = contracts.analyze_contracts(spark, folder).collect()
    assert len(records) == len(scores)
    for r in records:
        s = scores[(r["year"], r["player_id"])]
        assert r["overpay_index"] == s["overpay_index"]
        assert r["contract_value_rating"] == s["contract_value_rating"]
        assert r["team"] == s["team"] == r["pergame_stats"]["team"]
        assert r["season"] == f"{r['year'] - 1}-{r['year'] % 100:02d}"
