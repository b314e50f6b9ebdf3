"""The physical plans stay on the JVM, prune columns and push filters to the scan."""

from capsheet.plans import contracts, requests, roster
from tests.conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python(spark):
    text = plan_text(contracts.score_contracts(spark, str(data_dir() / "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_phase_filter_reaches_the_scan(spark):
    text = plan_text(roster.season_roster(spark, str(data_dir() / "sf0.001")))
    assert "PushedFilters: [IsNotNull(phase), EqualTo(phase,reg_season)]" in text


def test_roster_scan_reads_only_needed_columns(spark):
    text = plan_text(roster.season_roster(spark, str(data_dir() / "sf0.001")))
    assert "ReadSchema: struct<year:int,phase:string,player_id:string,player_name:string>" in text


def test_request_join_is_salted(spark):
    text = plan_text(requests.score_requests(spark, str(data_dir() / "sf0.001")))
    assert "_salt" in text


def test_single_contract_lookup_pushes_keys_to_every_scan(spark):
    df = contracts.analyze_contract(spark, str(data_dir() / "sf0.001"), "2009-10", "milouro11")
    text = plan_text(df)
    assert text.count("EqualTo(player_id,milouro11)") >= 3
    rows = df.collect()
    assert len(rows) <= 1 and all(r["season"] == "2009-10" for r in rows)


def test_malformed_season_gives_no_rows(spark):
    assert contracts.analyze_contract(spark, str(data_dir() / "sf0.001"), "2009-2010", "milouro11").count() == 0


def exchanges(df):
    import re
    text = plan_text(df)
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)


def test_scoring_shuffles_each_player_table_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        keys = exchanges(contracts.score_contracts(spark, str(data_dir() / "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    per_player = [k for k in keys if "player_id" in k]
    assert len(per_player) == 3


def test_request_copies_fold_without_a_shuffle_by_request_id(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        keys = exchanges(requests.score_requests(spark, str(data_dir() / "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert not [k for k in keys if "request_id" in k]
    assert [k for k in keys if "_salt" in k]
