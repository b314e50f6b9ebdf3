"""Stored tables: the picker's JSON files, season refresh and the published scores."""

import json

import pytest

from capsheet.plans import contracts, roster, storage
from capsheet.sources.tables import SCHEMAS
from tests.conftest import data_dir


def test_picker_json_per_season_in_position_order(spark, tmp_path):
    folder = str(data_dir() / "sf0.001")
    out = str(tmp_path / "picker")
    storage.publish_season_rosters(spark, folder, out)
    expected = {}
    for r in roster.season_roster(spark, folder).collect():
        expected.setdefault(r["year"], []).append((r["position"], r["player_id"], r["player_name"]))
    docs = {r["year"]: json.loads(r["value"]) for r in spark.read.text(out).collect()}
    assert set(docs) == set(expected)
    for year, rows in expected.items():
        want = [{"player_id": pid, "player_name": name} for _, pid, name in sorted(rows)]
        assert docs[year] == want


def test_refresh_is_repeatable_and_quarantines_with_reasons(spark, tmp_path):
    folder = str(data_dir() / "odd")
    out = str(tmp_path / "seasons")
    first = sorted(map(tuple, storage.refresh_season_tables_to(spark, folder, out).collect()), key=str)
    stored_once = sorted(map(tuple, spark.read.parquet(f"{out}/per_game_stats").collect()), key=str)
    second = sorted(map(tuple, storage.refresh_season_tables_to(spark, folder, out).collect()), key=str)
    stored_twice = sorted(map(tuple, spark.read.parquet(f"{out}/per_game_stats").collect()), key=str)
    assert first == second and stored_once == stored_twice
    for r in first:
        assert r[4] <= r[3] - r[5]
    for source in ("player_salaries", "per_game_stats", "advanced_stats"):
        quarantined = spark.read.schema(f"{SCHEMAS[source]}, reason STRING").parquet(f"{out}/quarantine/{source}")
        reasons = {r[0] for r in quarantined.select("reason").distinct().collect()}
        assert reasons <= {"missing_player_id", "bad_year", "missing_row_ord", "bad_phase"}
        failed = sum(r[5] for r in first if r[0] == source)
        assert quarantined.count() == failed


def test_refresh_replaces_a_season_with_all_its_phases(spark, tmp_path):
    root, out = tmp_path / "made_up", str(tmp_path / "out")
    for phases in (["reg_season", "playoffs"], ["reg_season"]):
        stats = spark.createDataFrame([(2020, p, 1, "a") for p in phases], "year INT, phase STRING, row_ord BIGINT, player_id STRING").selectExpr("*", "1 AS games", "'x' AS player_name", "1 AS age", "'T' AS team", "1D AS win_shares")
        for name in ("per_game_stats", "advanced_stats"):
            stats.write.mode("overwrite").parquet(str(root / f"{name}.parquet"))
        stats.selectExpr("year", "row_ord", "player_id", "'$1' AS salary").write.mode("overwrite").parquet(str(root / "player_salaries.parquet"))
        storage.refresh_season_tables_to(spark, str(root), out).collect()
        assert sorted(r[0] for r in spark.read.parquet(f"{out}/per_game_stats").select("phase").collect()) == sorted(phases)


def test_refresh_rejects_missing_columns(spark, tmp_path):
    root = tmp_path / "bad"
    spark.createDataFrame([(2020, 1)], "year INT, row_ord BIGINT").write.parquet(str(root / "player_salaries.parquet"))
    for name in ("per_game_stats", "advanced_stats"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(root / f"{name}.parquet"))
    with pytest.raises(ValueError):
        storage.refresh_season_tables_to(spark, str(root), str(tmp_path / "out"))


def test_publish_replaces_stale_rows_and_seasons(spark, tmp_path):
    folder = str(data_dir() / "sf0.001")
    path = str(tmp_path / "scored")
    expected = sorted(map(tuple, contracts.score_contracts(spark, folder).collect()), key=str)
    # Made-up stale contents: a season that no longer has scores and a changed row.
    stale = contracts.score_contracts(spark, folder).limit(3).selectExpr(
        "2090 AS year", "player_id", "player_name", "age", "team", "salary", "win_shares", "salary_cap",
        "total_teams", "total_wins", "league_payroll", "win_share_price", "salary_per_win_share",
        "overpay_index", "contract_value_rating", "salary_adjusted")
    changed = contracts.score_contracts(spark, folder).limit(1).selectExpr(
        "year", "player_id", "player_name", "age", "team", "salary + 1 AS salary", "win_shares", "salary_cap",
        "total_teams", "total_wins", "league_payroll", "win_share_price", "salary_per_win_share",
        "overpay_index", "contract_value_rating", "salary_adjusted")
    stale.unionByName(changed).write.partitionBy("year").parquet(path)
    got = storage.publish_scored_contracts_to(spark, folder, path)
    assert sorted(map(tuple, got.collect()), key=str) == expected
    again = storage.publish_scored_contracts_to(spark, folder, path)
    assert sorted(map(tuple, again.collect()), key=str) == expected


def test_bulk_extract_counts_every_table(spark):
    folder = str(data_dir() / "odd")
    got = {(r["schema_name"], r["table_name"]): (r["rows"], r["columns"])
           for r in storage.scan_tables_summary(spark, folder).collect()}
    assert set(got) == set(storage.SOURCE_TABLES)
    for (_schema, table), (rows, columns) in got.items():
        raw = spark.read.parquet(f"{folder}/{table}.parquet")
        assert rows == raw.count() and columns == len(raw.columns)


def test_picker_files_keep_seasons_not_written(spark, tmp_path):
    out = str(tmp_path / "picker")
    # Made-up roster rows for two seasons, then a rewrite of one of them.
    both = spark.createDataFrame([(2019, 1, "a1", "Ann"), (2020, 1, "b1", "Bob")],
                                 "year INT, position INT, player_id STRING, player_name STRING")
    roster.write_season_rosters(both, out)
    roster.write_season_rosters(spark.createDataFrame([(2020, 1, "c1", "Cy")], both.schema), out)
    docs = {r["year"]: json.loads(r["value"]) for r in spark.read.text(out).collect()}
    assert docs == {2019: [{"player_id": "a1", "player_name": "Ann"}],
                    2020: [{"player_id": "c1", "player_name": "Cy"}]}
