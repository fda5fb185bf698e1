"""The command line runs a job and writes its result."""

from __future__ import annotations

from portlens.__main__ import JOBS, main


def test_every_job_has_a_summary_line():
    assert len(JOBS) >= 60
    assert all((job.__doc__ or "").strip() for job in JOBS.values())


def test_cli_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "busiest")
    assert main(["busiest_ports", "--input", str(data_root / "sf0.001"), "--output", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
