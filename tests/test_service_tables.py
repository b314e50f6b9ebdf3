"""The service's tables, replaced as a whole, and the league's files."""

from capsheet.plans import service_tables
from capsheet.plans.league import league_context_frame
from capsheet.sources.tables import Tables
from capsheet.sources.versions import current_version


def test_a_second_run_leaves_no_trace_of_the_first(spark, tmp_path):
    root, store = tmp_path / "made_up", str(tmp_path / "store")
    for years, extra in (((2019, 2020), ["1 AS old"]), ((2020,), [])):
        rows = spark.createDataFrame([(y, p, f"a{k}") for y in years for p in ("reg_season", "playoffs")[:len(years)] for k in (1, 1, 2)], "year INT, phase STRING, player_id STRING")
        for name in ("per_game_stats", "advanced_stats", "salary_caps", "league_totals", "player_salaries"):
            (rows if "stats" in name else rows.drop("phase")).selectExpr("*", *extra).write.mode("overwrite").parquet(str(root / f"{name}.parquet"))
        found = sorted(map(tuple, service_tables.publish_service_tables_to(spark, str(root), store).collect()))
    assert found == [("advanced_stats", "2020_reg_season_stats", 3, 2), ("per_game_stats", "2020_reg_season_stats", 3, 2),
                     ("salary", "2020_player_salaries", 3, 2), ("salary", "league_wins_teams", 3, None), ("salary", "salary_caps", 3, None)]
    table = service_tables.read_service_table(spark, store, "per_game_stats", "2020_reg_season_stats")
    assert table.columns == ["year", "phase", "player_id"] and table.count() == 3


def test_scoring_reads_the_loaded_league_files(spark, tmp_path):
    lines = {"salary_caps.csv": ["Season,Salary Cap,2022 Dollars", '2022-23," $123,655,000",', "2021-22,\"$112,414,000\",\"$112,414,000\"", '2022-23,"$1","$2"', " ", ',"$5",'],
             "league_wins_teams.csv": ["Season,Total Wins,Total Teams\r", "2022-23,1230,30\r", "2023-24,many,30\r", "\r"], "other.csv": ["x", "2020-21,1,2"]}
    rows = spark.createDataFrame([(f, k, line) for f, each in lines.items() for k, line in enumerate(each)], "file_name STRING, line_no BIGINT, line STRING")
    found = service_tables.ingest_league_files_to(spark, rows, str(tmp_path / "league"))
    assert sorted(map(tuple, found.collect())) == [("2021-22", 2022, 112414000.0, 112414000.0, None, None), ("2022-23", 2023, 123655000.0, None, 1230, 30),
                                                   ("2023-24", 2024, None, None, None, 30)]
    stored = Tables(spark, current_version(spark, str(tmp_path / "league")))
    context = {r.year: r for r in league_context_frame(stored.salary_caps, stored.league_totals).collect()}
    assert context[2023].win_share_price == 30 * 123655000.0 / 1230
