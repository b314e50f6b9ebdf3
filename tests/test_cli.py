"""The command line runs a job and stores its result."""

from capsheet.__main__ import main
from capsheet.catalog import JOBS
from tests.conftest import data_dir


def test_cli_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "scored")
    assert main(["score_contracts", "--tables", str(data_dir() / "sf0.001"), "--out", out,
                 "--partition-by", "year"]) == 0
    assert spark.read.parquet(out).count() == JOBS["score_contracts"](spark, str(data_dir() / "sf0.001")).count()


def test_cli_refuses_an_existing_output(spark, tmp_path):
    import pytest
    out = str(tmp_path / "scored")
    args = ["league_context", "--tables", str(data_dir() / "sf0.001"), "--out", out]
    assert main(args) == 0
    with pytest.raises(Exception):
        main(args)
    assert main([*args, "--mode", "overwrite"]) == 0


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    assert "score_contracts" in capsys.readouterr().out
