"""Edge cases of the column expressions, evaluated by Spark on small made-up rows."""

import pytest

from capsheet.functions import (
    fixed_sql, money_long_sql, money_short_sql, money_value_sql, round2_sql, season_label_sql,
    season_to_year_sql, strict_season_year_sql,
)
from capsheet.functions.text import highlight_first_sql, sql_string, trim_ws_sql
from capsheet.plans.contracts import adjusted_salary_sql, contract_rating_sql, pay_change_sql


def evaluate(spark, expr, values, schema):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.selectExpr(expr).collect()]


def test_round2_rounds_the_exact_binary_value(spark):
    got = evaluate(spark, round2_sql("x"), [2.675, 0.125, 1.005, 1.015, 0.005, 0.025], "x DOUBLE")
    assert got == [2.67, 0.12, 1.0, 1.01, 0.01, 0.03]


def test_money_value(spark):
    texts = ["$3,600,000", "$-5.50", " $1,000.00 ", "-1,234", "", None, "$2.21M", "1d", "N/A", "nan", "inf",
             "1_000", ".5", "1e3", "\t$7\r"]
    got = evaluate(spark, money_value_sql("s"), texts, "s STRING")
    assert got == [3600000.0, -5.5, 1000.0, -1234.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.5, 1000.0, 7.0]


def test_season_to_year(spark):
    labels = ["2023-24", "1999-00", "2000-01", "2023-2024", "2023-99", "2023-23", "2023-22", "1999-01",
              "2023-5", " 2023-24", "2023", "ab-cd", "2023-24-25", "", None]
    got = evaluate(spark, season_to_year_sql("s"), labels, "s STRING")
    assert got == [2024, 2000, 2001, 2024, 2024, 2024, 2022, 1901, 205, 2024, None, None, None, None, None]


def test_strict_season_year(spark):
    labels = ["2019-20", "1999-00", "2019-2020", " 2019-20", "2019-21", "2020", None]
    got = evaluate(spark, strict_season_year_sql("s"), labels, "s STRING")
    assert got == [2020, 2000, None, None, None, None, None]


def test_season_label(spark):
    assert evaluate(spark, season_label_sql("y"), [2024, 2000, 1985], "y INT") == ["2023-24", "1999-00", "1984-85"]


def test_rating_from_index(spark):
    idx = [0.0, -0.5, 0.01, 1.0, 1.01, 1.9, 5.5, 9.99, 10.0, 25.0]
    got = evaluate(spark, contract_rating_sql("overpay_index"), idx, "overpay_index DOUBLE")
    assert got == [0.0, 5.0, 5.0, 5.0, 4.99, 4.5, 2.5, 0.01, 0.0, 0.0]


def test_rating_with_other_ceilings(spark):
    assert evaluate(spark, contract_rating_sql("i", 5.0), [3.0], "i DOUBLE") == [2.5]
    assert evaluate(spark, contract_rating_sql("i", 1.0), [1.05], "i DOUBLE") == [2.5]


def test_scaled_rating_truncates(spark):
    got = evaluate(spark, "format_string('%d/10', CAST(r * 2 AS INT))", [5.0, 4.99, 4.5, 4.49, 0.01], "r DOUBLE")
    assert got == ["10/10", "9/10", "9/10", "8/10", "0/10"]


def test_pay_change_text(spark):
    pairs = [(100.0, 150.0), (100.0, 100.0), (100.0, 0.0), (0.0, 5.0), (-100.0, -50.0),
             (1000000.0, 999999.99), (2000000.0, 33333333.33)]
    df = spark.createDataFrame(pairs, "old DOUBLE, new DOUBLE")
    got = [r[0] for r in df.selectExpr(pay_change_sql("old", "new")).collect()]
    assert got == ["+50.00%", "+0.00%", "-100.00%", "0%", "+50.00%", "-0.00%", "+1566.67%"]


def test_adjusted_salary(spark):
    df = spark.createDataFrame([(100.0, 0.0), (100.0, 2.0)], "salary DOUBLE, overpay_index DOUBLE")
    assert [r[0] for r in df.selectExpr(adjusted_salary_sql()).collect()] == [0.0, 50.0]


def test_long_money(spark):
    got = evaluate(spark, money_long_sql("x"), [0.0, 999.999, -5000000.0], "x DOUBLE")
    assert got == ["$0.00", "$1,000.00", "$-5,000,000.00"]


def test_short_money(spark):
    vals = [999.999, 1000.0, 2500.0, 3500.0, 999999.0, 1000000.0, 999999999.0, 4080630000.0, -5000000.0, None]
    got = evaluate(spark, money_short_sql("x"), vals, "x DOUBLE")
    assert got == ["$1000.00", "$1K", "$2K", "$4K", "$1000K", "$1.00M", "$1000.00M", "$4.08B", "$-5000000.00", None]


def test_fixed_has_no_separators(spark):
    assert evaluate(spark, fixed_sql("x", 2), [1234567.891], "x DOUBLE") == ["1234567.89"]


def test_trim_white_space(spark):
    assert evaluate(spark, trim_ws_sql("s"), ["  a b \t\r\n", " x"], "s STRING") == ["a b", " x"]


@pytest.mark.parametrize("name,q,expected", [
    ("Dana Hansen", "AN", "D<strong>an</strong>a Hansen"),
    ("O'Neal", "'n", "O<strong>'N</strong>eal"),
    ("A.J. Price", ".", "A<strong>.</strong>J. Price"),
])
def test_highlight_first(spark, name, q, expected):
    got = evaluate(spark, highlight_first_sql("s", sql_string(q)), [name], "s STRING")
    assert got == [expected]


def test_highlight_keeps_places_where_lower_case_is_longer(spark):
    rows = [("Ersan İlyasova", "so"), ("Dana Hansen", "AN"), ("a\\Eb", "\\E"), ("x.y", "."), ("É é", "é")]
    found = spark.createDataFrame(rows, "name STRING, q STRING").selectExpr(f"{highlight_first_sql('name', 'q')} AS h").collect()
    assert [r.h for r in found] == ["Ersan İlya<strong>so</strong>va", "D<strong>an</strong>a Hansen", "a<strong>\\E</strong>b", "x<strong>.</strong>y", "<strong>É</strong> é"]
