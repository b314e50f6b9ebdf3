"""Streaming jobs give the batch answer, and a restart from the checkpoint neither
loses nor repeats rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from capsheet.plans import requests
from capsheet.plans.contracts import scored_contracts
from capsheet.sources.tables import Tables
from capsheet.streaming import requests as sr
from tests.conftest import data_dir


def split_log(tmp_path, parts):
    """Write the small odd log as ``parts`` files in stored (logged_at) order."""
    table = pq.read_table(data_dir() / "odd" / "request_log.parquet").sort_by("logged_at")
    folder = tmp_path / "log"
    folder.mkdir()
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        files.append((path, table.slice(i * size, size)))
    return folder, files


def test_dedup_restart_gives_each_request_once(spark, tmp_path):
    folder, files = split_log(tmp_path, 4)
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    out = str(tmp_path / "clean")
    sr.deduplicate_requests_to(spark, str(folder), out, max_files_per_trigger=1)
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    table = sr.deduplicate_requests_to(spark, str(folder), out, max_files_per_trigger=1)
    sr.deduplicate_requests_to(spark, str(folder), out, max_files_per_trigger=1)
    got = spark.read.parquet(table).drop("batch_id", "logged_date")
    ids = [r[0] for r in got.select("request_id").collect()]
    assert len(ids) == len(set(ids))
    log = Tables(spark, str(data_dir() / "odd")).request_log
    assert sorted(map(tuple, got.select(*log.columns).collect())) == sorted(map(tuple, log.distinct().collect()))


def test_answers_after_restart_match_batch(spark, tmp_path):
    folder, files = split_log(tmp_path, 3)
    out = str(tmp_path / "clean")
    scored = scored_contracts(Tables(spark, str(data_dir() / "odd")))
    answers_dir = str(tmp_path / "answers")
    for path, chunk in files:
        pq.write_table(chunk, path)
        table = sr.deduplicate_requests_to(spark, str(folder), out)
        got = sr.score_request_stream_from(spark, table, scored, answers_dir)
    expected = requests.score_requests(spark, str(data_dir() / "odd"))
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_counts_equal_the_batch_answer_for_files_in_any_order(spark, tmp_path, files_per_batch):
    folder, files = split_log(tmp_path, 4)
    out = str(tmp_path / "clean")
    for some in ([files[2], files[0]], [files[3], files[1]]):  # the job is started again for the later files
        for path, chunk in some:
            pq.write_table(chunk, path)
        table = sr.deduplicate_requests_to(spark, str(folder), out, max_files_per_trigger=files_per_batch)
        windows = sr.request_volume_windows_from(spark, table, str(tmp_path / "windows"))
        sessions = sr.session_stream(spark, table, str(tmp_path / "sessions"))
    log = Tables(spark, str(data_dir() / "odd")).request_log.dropDuplicates(["request_id"])
    expected = log.groupBy(F.window("received_at", "10 minutes").start, "route").agg(F.count("*"), F.countDistinct("client_key"))
    assert sorted(map(tuple, windows.collect())) == sorted(map(tuple, expected.collect()))
    batch = requests.client_sessions(spark, str(data_dir() / "odd"))
    assert sorted(map(tuple, sessions.select(batch.columns).collect())) == sorted(map(tuple, batch.collect()))


def test_rate_limit_state_expires_and_a_restart_counts_nothing_twice(spark, tmp_path, monkeypatch):
    folder, files = split_log(tmp_path, 3)
    progress = []
    monkeypatch.setattr(sr, "run_to_end", lambda query: (query.awaitTermination(), progress.append(query.lastProgress)))
    for path, chunk in files:
        pq.write_table(chunk, path)
        table = sr.deduplicate_requests_to(spark, str(folder), str(tmp_path / "clean"))
        found = sr.rate_limit_audit_from(spark, table, str(tmp_path / "audit"))
    log = Tables(spark, str(data_dir() / "odd")).request_log.dropDuplicates(["request_id"]).where("route != 'autocomplete'")
    minutes = log.groupBy("client_key", F.window("received_at", "1 minute").start.alias("minute")).count()
    over = minutes.where("count > 10").collect()
    assert over and sorted(map(tuple, over)) == sorted((r.client_key, r.minute_start, r.requests) for r in found.collect())
    assert 0 < progress[-1]["stateOperators"][0]["numRowsTotal"] < minutes.count() / 10


def test_streams_over_a_log_without_contract_requests(spark, tmp_path):
    # Made-up log of player-list requests only: the contract streams have nothing to do.
    log = Tables(spark, str(data_dir() / "odd")).request_log.where("route = '/get_players'").limit(50)
    folder = tmp_path / "log"
    log.write.parquet(str(folder))
    table = sr.deduplicate_requests_to(spark, str(folder), str(tmp_path / "clean"))
    assert sr.trending_players_hourly_from(spark, table, str(tmp_path / "trend")).count() == 0
    scored = scored_contracts(Tables(spark, str(data_dir() / "odd")))
    assert sr.score_request_stream_from(spark, table, scored, str(tmp_path / "answers")).count() == 0


def test_first_batch_and_callers_are_shuffled_once(spark, tmp_path):
    """The log crosses the network once to drop copies, and its callers once to be counted."""
    folder, files = split_log(tmp_path, 1)
    pq.write_table(files[0][1], files[0][0])
    table = sr.deduplicate_requests_to(spark, str(folder), str(tmp_path / "clean"))
    windows = sr.request_volume_windows_from(spark, table, str(tmp_path / "windows"))
    stored = spark.read.parquet(f"{tmp_path}/windows/counts")
    log = spark.read.parquet(str(folder)).dropDuplicates(["request_id"])
    assert stored.count() == log.count() and stored.where("requests <> 1").isEmpty()
    assert windows.agg(F.sum("requests")).first()[0] == log.count()
