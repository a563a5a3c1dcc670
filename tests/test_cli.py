import os

from sparklens import cli


def test_run_a_job_with_a_parameter(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert cli.main(["top_ages_by_mean_friends", "--data", sf001, "--out", out, "--param", "k=3"]) == 0
    assert spark.read.parquet(out).count() == 3
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
