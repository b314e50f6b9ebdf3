"""First rows and the collapse of traded players' rows, on made-up rows."""

import pytest

from capsheet.operators.rows import collapse_traded, first_rows


def collapse(spark, teams):
    rows = [(2020, "p1", i, t) for i, t in enumerate(teams)]
    df = spark.createDataFrame(rows, "year INT, player_id STRING, row_ord BIGINT, team STRING")
    return collapse_traded(df, ["year", "player_id"]).collect()[0]["team"]


@pytest.mark.parametrize("teams,expected", [
    (["2TM", "AAA", "BBB"], "BBB"),
    (["3TM", "AAA", "BBB", "CCC"], "CCC"),
    (["AAA", "BBB"], "AAA"),
    (["AAA", "2TM"], "AAA"),
    (["2TM"], "2TM"),
    (["TOT", "AAA", "BBB"], "TOT"),
    (["10TM", "AAA", "BBB"], "10TM"),
])
def test_team_in_row_order(spark, teams, expected):
    assert collapse(spark, teams) == expected


def test_copies_count_as_rows(spark):
    rows = [(2020, "p1", 0, "2TM"), (2020, "p1", 0, "2TM")]
    df = spark.createDataFrame(rows, "year INT, player_id STRING, row_ord BIGINT, team STRING")
    got = collapse_traded(df, ["year", "player_id"]).collect()[0]
    assert got["team"] == "2TM" and got["n_rows"] == 2


def test_first_salary_line_wins(spark):
    rows = [(2020, "p1", 5, "$900"), (2020, "p1", 3, "$100"), (2020, "p2", 1, None)]
    df = spark.createDataFrame(rows, "year INT, player_id STRING, row_ord BIGINT, salary STRING")
    got = {r["player_id"]: r["salary"] for r in first_rows(df, ["year", "player_id"]).collect()}
    assert got == {"p1": "$100", "p2": None}


def test_first_rows_survive_repartitioning(spark):
    rows = [(y, f"p{i % 7}", i, str(i)) for i in range(200) for y in (2019, 2020)]
    df = spark.createDataFrame(rows, "year INT, player_id STRING, row_ord BIGINT, salary STRING")
    a = sorted(first_rows(df, ["year", "player_id"]).collect())
    b = sorted(first_rows(df.repartition(13), ["year", "player_id"]).collect())
    assert a == b
