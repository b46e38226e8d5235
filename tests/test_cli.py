"""The command-line runner and the cluster sizing helper."""

from __future__ import annotations

import tempfile

from ledgerlens.__main__ import available, main
from ledgerlens.session import cluster_settings
from tests.conftest import sf_dir


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "monthly_value_stats" in names and "address_pagerank" in names and names == available()


def test_run_writes_parquet(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    assert main(["top_miners_by_size", "--tables", sf_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_cluster_settings_scale_with_input():
    small = cluster_settings(10 << 30, executor_cores=100)
    big = cluster_settings(100 << 40, executor_cores=100)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
