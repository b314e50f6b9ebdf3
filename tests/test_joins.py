"""Salting spreads a hot key without changing the join's answer."""

from capsheet.operators.joins import salted_join
from capsheet.plans import contracts, more_scores, requests, roster
from tests.conftest import data_dir


def broadcast_joins(df, column):
    """Joins on ``column`` that gather one side in the driver and send it to every task."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("Join" in line and column in line for line in plan)
    return [line for line in plan if "BroadcastHashJoin" in line and column in line]


def test_salted_left_join_equals_plain_join(spark):
    # Made-up rows: one key holds most of the big side; null keys and unmatched keys included.
    big = [(i, "hot" if i % 3 else f"k{i % 5}") for i in range(300)] + [(1000, None), (1001, "none")]
    small = [("hot", 1.5), ("k0", 2.0), ("k1", None), ("k2", 3.0)]
    b = spark.createDataFrame(big, "id BIGINT, key STRING")
    s = spark.createDataFrame(small, "key STRING, v DOUBLE")
    plain = sorted(map(tuple, b.join(s, ["key"], "left").select("id", "key", "v").collect()), key=str)
    salted = salted_join(b, s, ["key"], "left", buckets=8, spread_by=b["id"])
    got = sorted(map(tuple, salted.select("id", "key", "v").collect()), key=str)
    assert got == plain


def test_repeated_side_is_never_broadcast(spark):
    """Made-up small tables: whatever their size, the copies for each salt stay out of the driver."""
    big = spark.range(100).selectExpr("id", "id % 7 AS key")
    small = spark.range(7).selectExpr("id AS key", "id * 2 AS v")
    for how in ("left", "inner"):
        assert not broadcast_joins(salted_join(big, small, ["key"], how), "_salt")
    assert not broadcast_joins(requests.score_requests(spark, str(data_dir() / "sf0.001")), "_salt")


def test_repaired_requests_broadcast_no_repeated_scores(spark):
    assert not broadcast_joins(more_scores.repaired_requests(spark, str(data_dir() / "sf0.001")), "_salt")


def test_repaired_requests_broadcast_no_player_table(spark):
    assert not broadcast_joins(more_scores.repaired_requests(spark, str(data_dir() / "sf0.001")), "player_id")


def test_published_scores_broadcast_no_player_table(spark):
    """The scores that arriving requests are answered with, and the full analysis."""
    for query in (contracts.score_contracts, contracts.analyze_contracts):
        assert not broadcast_joins(query(spark, str(data_dir() / "sf0.001")), "player_id")


def test_arriving_requests_broadcast_no_repeated_scores(spark, tmp_path):
    # Made-up requests and stored scores, as a micro-batch meets them.
    spark.createDataFrame([(2020, "a", 1.5, 4.7)], "year INT, player_id STRING, overpay_index DOUBLE, contract_value_rating DOUBLE") \
        .write.parquet(f"{tmp_path}/scores")
    batch = spark.createDataFrame([(1, None, "2019-20", "a"), (2, None, "2019-20", "b")], "request_id BIGINT, received_at TIMESTAMP, season STRING, player_id STRING")
    answers = requests.answer_requests(batch, spark.read.parquet(f"{tmp_path}/scores"))
    assert not broadcast_joins(answers, "_salt")
    assert {r.request_id: (r.overpay_index, r.reason) for r in answers.collect()} == {1: (1.5, None), 2: (None, "not_scored")}


def test_name_substrings_are_never_broadcast(spark):
    assert not broadcast_joins(roster.suggest_players(spark, str(data_dir() / "sf0.001")), "needle")


def test_match_rate_broadcasts_no_substrings(spark):
    assert not broadcast_joins(roster.search_match_rate(spark, str(data_dir() / "sf0.001")), "needle")


def test_roster_names_are_never_broadcast(spark):
    for query in (roster.suggest_players, roster.search_match_rate):
        assert not broadcast_joins(query(spark, str(data_dir() / "sf0.001")), "line_no")


def test_match_rate_broadcasts_no_searches(spark):
    rates = roster.search_match_rate(spark, str(data_dir() / "sf0.001"))
    rates.collect()  # only while it runs does Spark learn how small the searches are here, and may change its plan
    assert not broadcast_joins(rates, "query_text")
