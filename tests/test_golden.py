"""A published worked example, one player's eight seasons, scored through the whole pipeline."""

import pytest

from capsheet.plans.contracts import score_contracts
from capsheet.plans.reports import contract_history

# (season end year, salary, win shares, cap, total wins, expected cost text,
#  expected index, expected rating); 30 teams every season.
SEASONS = [
    (2017, 26_540_000, 12.0, 94_143_000, 1230, "$2.21M", 0.96, 5.00),
    (2018, 25_000_000, 10.4, 99_093_000, 1230, "$2.40M", 0.99, 5.00),
    (2019, 30_000_000, 11.5, 101_869_000, 1230, "$2.61M", 1.05, 4.97),
    (2020, 37_200_000, 0.0, 109_140_000, 1059, None, 0.0, 0.00),
    (2021, 39_060_000, 5.0, 109_140_000, 1080, "$7.81M", 2.58, 4.12),
    (2022, 40_920_000, 8.4, 112_414_000, 1230, "$4.87M", 1.78, 4.57),
    (2023, 44_120_000, 6.8, 123_655_000, 1230, "$6.49M", 2.15, 4.36),
    (2024, 47_650_000, 8.3, 136_021_000, 1230, "$5.74M", 1.73, 4.59),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    sal, pg, adv, caps, league = [], [], [], [], []
    for i, (y, pay, ws, cap, wins, *_rest) in enumerate(SEASONS):
        sal.append((y, i, "testpl01", f"${pay:,}"))
        pg.append((y, "reg_season", i, "testpl01", "Test Player", 25, "AAA", 70, 30.0, 20.0, 5.0, 6.0,
                   0.5, 1.0, 0.45, 0.35))
        adv.append((y, "reg_season", i, "testpl01", "Test Player", 25, "AAA", 70, 2100, 20.0, 0.6, 10.0,
                    20.0, ws, 3.0, 2.0))
        caps.append((f"{y - 1}-{y % 100:02d}", i, f"${cap:,}", ""))
        league.append((y, i, 30, wins))
    from capsheet.sources.tables import SCHEMAS
    for name, rows in [("player_salaries", sal), ("per_game_stats", pg), ("advanced_stats", adv),
                       ("salary_caps", caps), ("league_totals", league)]:
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_golden_seasons(spark, tables):
    got = {r["year"]: r for r in score_contracts(spark, tables).collect()}
    assert sorted(got) == [s[0] for s in SEASONS]
    for y, _pay, _ws, _cap, _wins, cost, index, rating in SEASONS:
        row = got[y]
        assert row["overpay_index"] == index, y
        assert row["contract_value_rating"] == rating, y
        if cost is None:
            assert row["salary_per_win_share"] == 0.0
        else:
            assert f"${row['salary_per_win_share'] / 1e6:.2f}M" == cost


def test_2024_display_values(spark, tables):
    from capsheet.plans.contracts import analyze_contracts
    row = [r for r in analyze_contracts(spark, tables).collect() if r["year"] == 2024][0]
    assert row["nba_payroll"] == "$4,080,630,000.00"
    assert row["nba_avg_salary_per_ws"] == "$3,317,585.37"
    assert row["player_salary_per_ws"] == "$5,740,963.86"
    assert row["contract_value_rating_scaled"] == "9/10"
    assert row["salary_adjusted"] == "$27,543,352.60"
    assert row["salary_adjusted_pct"] == "-42.20%"
    assert row["salary"] == "$47,650,000"
    assert row["pergame_stats"]["team"] == "AAA"


def test_unplayed_season_in_history_has_no_index(spark, tables):
    rows = {r["year"]: r for r in contract_history(spark, tables).collect()}
    assert rows[2020]["overpay_index"] is None and rows[2020]["contract_value_rating"] == 0.0
    assert rows[2024]["overpay_index"] == 1.73
