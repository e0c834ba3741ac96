"""Source tables rebuilt from small delivered files."""

from __future__ import annotations

import os

from tabulon.plans.refresh import refresh_tables


def test_files_become_tables_and_quarantine(spark, tmp_path):
    # Made-up deliveries: a short line, a blank line, a repeated header, a carriage return inside and at the end of a line.
    files = {
        "students/a.txt": "ann,maths,grade-1,55,12\nbo,art\n\nann,maths,grade-1,55,12\n",
        "students/b.txt": "cy\rdee,art,grade-2,7,11\r\n",
        "buildings_csv/a.csv": 'BuildingID,BuildingMgr,BuildingAge,HVACproduct,Country\n1,"M, one",3,AC,Fin\n'
        "BuildingID,BuildingMgr,BuildingAge,HVACproduct,Country\nx,M2,3,AC,Fin\n",
    }
    for name, content in files.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode())
    out = os.path.join(tmp_path, "out")
    report = refresh_tables(spark, {f: os.path.join(tmp_path, f) for f in ("students", "buildings_csv")}, out)
    assert sorted(map(tuple, report.collect())) == [("buildings_csv", 1, 4, 1), ("students", 2, 5, 3)]
    assert sorted(r["name"] for r in spark.read.parquet(f"{out}/student_marks").collect()) == ["ann", "ann", "cy\rdee"]
    assert [r["BuildingMgr"] for r in spark.read.parquet(f"{out}/buildings").collect()] == ["M, one"]
    rejected = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r["feed"], r["line"]) for r in rejected) == [
        ("buildings_csv", "BuildingID,BuildingMgr,BuildingAge,HVACproduct,Country"),
        ("buildings_csv", "x,M2,3,AC,Fin"),
        ("students", ""),
        ("students", "bo,art"),
    ]
