"""The command-line entry runs a plan function by name and writes its result."""

from __future__ import annotations

from pricebook.__main__ import main


def test_cli_writes_result(spark, sf0001, scratch):
    assert main(["ticker_stats", sf0001, "--out", f"{scratch}/stats"]) == 0
    written = spark.read.parquet(f"{scratch}/stats")
    assert written.columns[0] == "ticker" and written.count() > 0
