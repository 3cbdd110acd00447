import os

from contrail import __main__ as cli


def test_job_listing_covers_the_plans():
    names = cli.jobs()
    assert {"climb_summary", "flight_legs", "impute_mean", "sort_ascending"} <= set(names)
    assert cli.main(["list"]) == 0


def test_run_writes_the_result(spark, sf0001, tmp_dir, capsys):
    out = os.path.join(tmp_dir, "track")
    assert cli.main(["flight_track", sf0001, "--prefix", "QXA", "--output", out]) == 0
    written = spark.read.parquet(out).count()
    assert f'"rows": {written}' in capsys.readouterr().out
