"""The command line runs a job over a folder and writes Parquet."""

from cardscreen.__main__ import available_jobs, main


def test_cli_writes_job_result(spark, sf001, tmp_path):
    assert "sequential_scoring" in available_jobs()
    out = str(tmp_path / "counts")
    main(["verdict_reason_counts", sf001, out])
    rows = spark.read.parquet(out).collect()
    assert sum(r["n"] for r in rows) == spark.read.parquet(f"{sf001}/txn_messages.parquet").count()
