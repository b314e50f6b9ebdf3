"""Readers and writers: CSV files, season scans, stored-table replacement."""

import pytest

from capsheet.sources import (
    parse_roster_lines, read_caps_csv, read_league_csv, read_roster_files, read_replaced, replace_table, scan_seasons,
)


def test_roster_files_parse_in_file_order(spark, tmp_path):
    # Made-up roster files in the service's format, with blank names, tabs and a carriage return.
    (tmp_path / "2017_player_data.csv").write_text(
        "Player Name,Player ID\n  Ann Example,exampan01\nBob Sample\t,sampbo01\r\n,emptyid\n   ,blank01\n"
        "Cy Test\nDee O'Test,otestde01\n\n")
    (tmp_path / "2018_player_data.csv").write_text("Player Name,Player ID\nEd Later,latered01\n")
    lines = read_roster_files(spark, str(tmp_path / "*_player_data.csv"))
    got = [tuple(r) for r in parse_roster_lines(lines).orderBy("year", "line_no").collect()]
    assert got == [
        (2017, 1, "Ann Example", "exampan01"),
        (2017, 2, "Bob Sample", "sampbo01"),
        (2017, 5, "Cy Test", None),
        (2017, 6, "Dee O'Test", "otestde01"),
        (2018, 1, "Ed Later", "latered01"),
    ]


def test_season_csv_files(spark, tmp_path):
    # Made-up cap and league files in the shipped formats.
    caps = tmp_path / "caps.csv"
    caps.write_text('Season,Salary Cap,2022 Dollars\n2021-22,"$112,414,000","$112,414,000"\n'
                    '2022-23,"$123,655,000",\n')
    league = tmp_path / "league.csv"
    league.write_text("Season,Total Wins,Total Teams\n2019-20,1059,30\n2020-21,1080,30\n")
    got_caps = [tuple(r) for r in read_caps_csv(spark, str(caps)).orderBy("row_ord").collect()]
    assert got_caps == [("2021-22", 0, "$112,414,000", "$112,414,000"), ("2022-23", 1, "$123,655,000", "")]
    got_league = [tuple(r) for r in read_league_csv(spark, str(league)).orderBy("row_ord").collect()]
    assert got_league == [(2020, 0, 30, 1059), (2021, 1, 30, 1080)]


def test_replace_table_leaves_nothing_of_the_old_one(spark, tmp_path):
    path = str(tmp_path / "stored")
    replace_table(spark.createDataFrame([(2019, "a", 1), (2020, "b", 2)], "year INT, v STRING, old INT"), path, ("year",))
    replace_table(read_replaced(spark, path).where("year = 2020").drop("old"), path, ("year",))
    got = read_replaced(spark, path)
    assert got.columns == ["v", "year"] and list(map(tuple, got.collect())) == [("b", 2020)]


def test_a_stopped_replacement_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "stored")
    with pytest.raises(FileNotFoundError):
        read_replaced(spark, path)
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="made up"):
        replace_table(spark.range(9).selectExpr("id", "IF(id = 8, raise_error('made up'), 0) AS x"), path)
    assert read_replaced(spark, path).count() == 3


def test_scan_seasons_filters_reach_the_scan(spark, tmp_path):
    path = str(tmp_path / "stats")
    rows = [(y, p, 1) for y in (2015, 2016, 2025, 2026) for p in ("reg_season", "playoffs")]
    spark.createDataFrame(rows, "year INT, phase STRING, n INT").write.parquet(path)
    df = scan_seasons(spark.read.parquet(path), 2016, 2025, "playoffs")
    assert sorted(r["year"] for r in df.collect()) == [2016, 2025]
    assert "PushedFilters: [IsNotNull(year), IsNotNull(phase), GreaterThanOrEqual(year,2016)" in \
        df._jdf.queryExecution().executedPlan().toString()
