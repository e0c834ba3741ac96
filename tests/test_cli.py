"""The command-line runner lists the reports and writes a report's result."""

from __future__ import annotations

import os
import tempfile

from tabulon.__main__ import main, reports


def test_list_and_run(spark, small_dir, scratch, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "temperature_deviations" in listed and "trips_per_year" in listed
    assert {"text_line_count", "air_route_revenue", "upsert_hvac_readings"} <= set(reports())
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch), "result")
    assert main(["run", "trips_per_year", "--tables", small_dir, "--output", out]) == 0
    written = spark.read.parquet(os.path.join(out, "trips_per_year"))
    assert written.columns == ["year", "Count"] and written.count() > 0


def test_run_writes_every_table_of_a_multi_table_report(spark, small_dir, scratch):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch), "result")
    assert main(["run", "temperature_deviations", "--tables", small_dir, "--output", out]) == 0
    for table in ("building_schema", "reading_schema", "flagged_readings", "country_deviations"):
        assert spark.read.parquet(os.path.join(out, table)).count() > 0
