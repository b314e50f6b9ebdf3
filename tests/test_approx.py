"""Sketch-based answers stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from capsheet.plans import requests, salaries
from capsheet.sources.tables import Tables
from tests.conftest import data_dir


def test_daily_clients_within_five_percent(spark):
    folder = str(data_dir() / "sf0.01")
    est = {r["day"]: r["clients_estimate"] for r in requests.approx_daily_clients(spark, folder).collect()}
    exact = Tables(spark, folder).request_log.selectExpr(
        "date_from_unix_date(CAST(floor(unix_micros(received_at) / 86400000000) AS INT)) AS day", "client_key") \
        .groupBy("day").agg(F.expr("count(DISTINCT client_key)")).collect()
    assert len(exact) == len(est)
    for day, n in exact:
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    folder = str(data_dir() / "odd")
    approx = {r["year"]: r for r in salaries.approx_salary_quantiles(spark, folder).collect()}
    values = {}
    for r in salaries.first_salary(spark, folder).collect():
        values.setdefault(r["year"], []).append(r["salary_amount"])
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = approx[year][col]
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_top_players_meet_the_bounds(spark):
    folder = str(data_dir() / "sf0.01")
    got = {r["player_id"]: r["requests_estimate"] for r in requests.approx_top_players(spark, folder).collect()}
    reqs = Tables(spark, folder).request_log.where(requests.NAMED_PLAYER_SQL).dropDuplicates(["request_id"])
    counts = {r[0]: r[1] for r in reqs.groupBy("player_id").count().collect()}
    n = sum(counts.values())
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert p not in got


def test_latency_percentiles_within_rank_error(spark):
    folder = str(data_dir() / "sf0.001")
    got = {(r["route"], r["day"]): r for r in requests.request_latency_by_route(spark, folder).collect()}
    reqs = requests.distinct_requests(Tables(spark, folder).request_log).selectExpr(
        "route", "date_from_unix_date(CAST(floor(unix_micros(received_at) / 86400000000) AS INT)) AS day",
        "(unix_micros(logged_at) - unix_micros(received_at)) / 1e6D AS d").collect()
    groups = {}
    for r in reqs:
        groups.setdefault((r["route"], r["day"]), []).append(r["d"])
    assert set(groups) == set(got)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row["requests"] == n and row["max_delay_seconds"] == vals[-1]
        for q, col in ((0.5, "p50_delay_seconds"), (0.95, "p95_delay_seconds"), (0.99, "p99_delay_seconds")):
            positions = [i + 1 for i, x in enumerate(vals) if x == row[col]]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= max(1, 0.01 * n)
