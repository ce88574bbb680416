import os
import tempfile

from questline.__main__ import main


def test_cli_lists_and_runs_jobs(spark, small_dir, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "player_retention_mart" in listed and "quality_report" in listed
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert main(["--master", "local[2]", "run", "top_spenders", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
