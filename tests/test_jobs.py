from tessera.__main__ import main


def test_cli_lists_jobs(capsys):
    assert main(["list"]) == 0
    assert "pollution_top_state" in capsys.readouterr().out.split()


def test_cli_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "top_state")
    assert main(["pollution_top_state", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["year", "state_name", "score"]
