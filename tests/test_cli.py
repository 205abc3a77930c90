"""The command line runs jobs and the refresh."""

import uuid

from layerkit import cli
from layerkit.session import storage_root


def test_list_names_every_batch_job(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "gold_arrivals_build" in names and "top_ports_by_month" in names and len(names) == len(cli.jobs())


def test_run_writes_the_job_rows(spark, small_landing):
    out = f"{storage_root(spark)}/cli-{uuid.uuid4().hex}"
    assert cli.main(["run", "table_shapes", small_landing, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_refresh_exits_with_failure_when_a_gate_fails(spark, small_landing):
    root = f"{storage_root(spark)}/cli-refresh-{uuid.uuid4().hex}"
    assert cli.main(["refresh", small_landing, "--root", root]) == 1
