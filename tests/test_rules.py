"""Randomized checks of the parsing rules against plain-Python statements of them."""

import random
import re

from capsheet.functions import money_value_sql, season_to_year_sql
from capsheet.functions.money import PLAIN_DECIMAL
from capsheet.functions.seasons import strict_season_year_sql


def python_money(s):
    if s is None:
        return 0.0
    t = s.replace("$", "").replace(",", "").strip(" \t\r\n\x0b\x0c")
    if re.fullmatch(PLAIN_DECIMAL.strip("^$"), t):
        return float(t)
    return 0.0


def random_texts(alphabet, n, seed, max_len=9):
    rng = random.Random(seed)
    out = ["", None]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, max_len))))
    return out


def test_money_rule(spark):
    texts = random_texts("0123456789$,.-+e E\t", 400, seed=11)
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = [r[0] for r in df.selectExpr(money_value_sql("s")).collect()]
    for t, g in zip(texts, got):
        assert g == python_money(t), t


# Labels and the end years worked out for them by hand.
SEASONS = {
    "2019-20": 2020, "1999-00": 2000, "2009-10": 2010, "1984-85": 1985, " 2019 - 20 ": 2020, "2019-2020": 2020, "2023-24": 2024,
    "1999-01": 1901, "2020": None, "": None, "abc": None, "2019-": None, "-20": None, "2019-20-21": None, "2019-x": None,
}


def test_season_labels(spark):
    df = spark.createDataFrame([*SEASONS.items(), (None, None)], "s STRING, year INT")
    wrong = df.where(f"NOT ({season_to_year_sql('s')} <=> year)")
    assert wrong.collect() == []


def test_strict_season_ends_with_its_label(spark):
    df = spark.createDataFrame([("2019-20",), ("2019-20\n",)], "s STRING")
    assert [r[0] for r in df.selectExpr(strict_season_year_sql("s")).collect()] == [2020, None]
