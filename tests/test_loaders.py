"""Loaders: text files as numbered lines, the headerless and header feeds, and the CSV feeds.

Expected values come from plain-Python parsers of the same raw lines.
"""

from __future__ import annotations

import csv
import os
import re
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tabulon.plans import feeds
from tabulon.sources import read_lines, read_table
from tabulon.sources.csv_feed import BUILDING_COLUMNS, READING_COLUMNS, load_csv_with_header
from tabulon.sources.feeds import load_headerless, load_with_header, parse_fixed_width

BOM = "\ufeff"


def jvm_split(line: str, sep: str = ",") -> list[str]:
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def clean(line: str, bom: bool = True) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if bom and line.startswith(BOM):
        line = line[1:]
    return line


def test_read_lines_numbers_lines_across_file_blocks(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    files = {
        "a.txt": ["first line", "", "   ", "fourth -- line-", "x" * 300] + [f"row {i}" for i in range(200)],
        "b.txt": ["only one"],
        "c.txt": ["", "", "after two blank"],
    }
    for name, rows in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = read_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expect = [
        (f"file:{os.path.join(folder, name)}", i + 1, line)
        for name, rows in files.items() for i, line in enumerate(rows)
    ]
    assert_same_rows([tuple(r) for r in got], expect)


def test_headerless_loader_edge_cases(spark):
    # Made-up raw lines covering the comma rules.
    rows = ["1,,3", "1,2,3,4", '"x,y",2,3', "1,2", "1,2,", "", "a,b,c\r", " 1 , 2 ,3"]
    lines = spark.createDataFrame(
        [("users", "f", i + 1, x) for i, x in enumerate(rows)], "feed string, file_name string, line_no bigint, line string"
    )
    loaded = load_headerless(lines, ("id", "name", "age"))
    assert_same_rows([tuple(r)[2:] for r in loaded.accepted.collect()], [
        ("1", "", "3"), ("1", "2", "3"), ('"x', 'y"', "2"), ("a", "b", "c"), (" 1 ", " 2 ", "3")])
    assert sorted(r["line_no"] for r in loaded.rejected.collect()) == [4, 5, 6]
    statuses = {r["line_no"]: r["status"] for r in parse_fixed_width(lines).collect()}
    assert [statuses[i] for i in range(1, 9)] == ["ok", "ok", "ok", "short", "short", "short", "ok", "ok"]


def _expected_sports(rows):
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    kept, rejected = [], []
    names = ("firstname", "lastname", "sports", "medal_type", "age", "year", "country")
    for file_name, file_rows in by_file.items():
        header = next((clean(r["line"]) for r in file_rows if r["line_no"] == 1), None)
        header_fields = jvm_split(header) if header is not None else []
        for r in file_rows:
            text = clean(r["line"])
            if header is not None and text == header:
                continue
            fields = jvm_split(text)
            if not all(n in header_fields for n in names) or text == "" or len(fields) < len(header_fields):
                rejected.append((file_name, r["line_no"]))
                continue
            kept.append((file_name, r["line_no"], *[fields[header_fields.index(n)] for n in names]))
    return kept, rejected


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_sports_loader_matches_plain_parser(spark, request, folder):
    lines = read_table(spark, request.getfixturevalue(folder), "feed_lines").where(F.col("feed") == "sports")
    loaded = load_with_header(lines)
    kept, rejected = _expected_sports(lines.collect())
    assert_same_rows([tuple(r) for r in loaded.accepted.collect()], kept)
    assert sorted((r["file_name"], r["line_no"]) for r in loaded.rejected.collect()) == sorted(rejected)


def test_sports_loader_maps_columns_by_header(spark):
    # Made-up files: one in another column order, one whose header lacks a column.
    rows = [
        ("f1", 1, BOM + "country,year,age,medal_type,sports,lastname,firstname\r"),
        ("f1", 2, "USA,2016,32,gold,judo,ray,alex\r"),
        ("f1", 3, "country,year,age,medal_type,sports,lastname,firstname\r"),
        ("f1", 4, "IND,2017\r"),
        ("f2", 1, "firstname,lastname,sports,medal_type,age,year"),
        ("f2", 2, "bo,lin,judo,gold,31,2017"),
    ]
    lines = spark.createDataFrame([("sports",) + r for r in rows],
                                  "feed string, file_name string, line_no bigint, line string")
    loaded = load_with_header(lines)
    assert [tuple(r) for r in loaded.accepted.collect()] == [
        ("f1", 2, "alex", "ray", "judo", "gold", "32", "2016", "USA")]
    assert sorted((r["file_name"], r["line_no"]) for r in loaded.rejected.collect()) == [
        ("f1", 4), ("f2", 2)]


INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
NUM_RE = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _typed(value, data_type):
    if value is None or value.strip() == "":
        return None, True
    if data_type == "string":
        return value, True
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        if INT_RE.match(value) and -limit <= int(value) < limit:
            return int(value), True
        return None, False
    if data_type == "timestamp":
        try:
            return datetime.strptime(value.strip(), "%Y-%m-%d %H:%M:%S"), True
        except ValueError:
            return None, False
    raise AssertionError(data_type)


def _expected_csv(rows, columns):
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    kept, rejected = [], []
    for file_name, file_rows in by_file.items():
        header = next((clean(r["line"]) for r in file_rows if r["line_no"] == 1), None)
        names = next(csv.reader([header])) if header is not None else []
        for r in file_rows:
            text = clean(r["line"])
            if r["line_no"] == 1 or text == "":
                continue
            fields = next(csv.reader([text]))
            if text == header or len(fields) < len(names):
                rejected.append((file_name, r["line_no"]))
                continue
            values, ok = [], True
            for name, data_type in columns:
                raw = fields[names.index(name)] if name in names and names.index(name) < len(fields) else None
                if data_type == "string":
                    values.append(raw if raw != "" else None)
                    continue
                v, good = _typed(raw, data_type)
                ok = ok and good
                values.append(v)
            if ok:
                kept.append((file_name, r["line_no"], *values))
            else:
                rejected.append((file_name, r["line_no"]))
    return kept, rejected


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("feed,columns", [("buildings_csv", BUILDING_COLUMNS), ("hvac_csv", READING_COLUMNS)])
def test_csv_loaders_match_plain_parser(spark, request, folder, feed, columns):
    lines = read_table(spark, request.getfixturevalue(folder), "feed_lines").where(F.col("feed") == feed)
    loaded = load_csv_with_header(lines, columns)
    kept, rejected = _expected_csv(lines.collect(), columns)
    assert_same_rows([tuple(r) for r in loaded.accepted.collect()], kept)
    assert sorted((r["file_name"], r["line_no"]) for r in loaded.rejected.collect()) == sorted(rejected)


def _fits(values, data_type):
    for v in values:
        if data_type in ("int", "bigint"):
            limit = 2**31 if data_type == "int" else 2**63
            if not (INT_RE.match(v) and -limit <= int(v) < limit):
                return False
        elif data_type == "double":
            if not NUM_RE.match(v):
                return False
        elif data_type == "timestamp":
            try:
                datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return False
    return True


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_schema_inference_matches_plain_rules(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = feeds.infer_csv_schema_job(spark, tables_dir).collect()
    rows = read_table(spark, tables_dir, "feed_lines").where(
        F.col("feed").isin("buildings_csv", "hvac_csv")).collect()
    expect = []
    for feed in ("buildings_csv", "hvac_csv"):
        feed_rows = [r for r in rows if r["feed"] == feed]
        first_file = min(r["file_name"] for r in feed_rows)
        header = clean(next(r["line"] for r in feed_rows if r["file_name"] == first_file and r["line_no"] == 1))
        names = next(csv.reader([header]))
        columns = [[] for _ in names]
        for r in feed_rows:
            text = clean(r["line"])
            if r["line_no"] == 1 or text == "":
                continue
            for i, v in enumerate(next(csv.reader([text]))):
                if i < len(names) and v != "":
                    columns[i].append(v)
        for i, name in enumerate(names):
            data_type = "string"
            if columns[i]:
                for t in ("int", "bigint", "double", "timestamp"):
                    if _fits(columns[i], t):
                        data_type = t
                        break
            expect.append((feed, i + 1, name, data_type, True))
    assert_same_rows([tuple(r) for r in got], expect)


def test_loaders_write_tables_and_quarantine(spark, mid_dir, scratch):
    out = tempfile.mkdtemp(prefix="loads-", dir=scratch)
    accepted = feeds.load_student_feed_job(spark, mid_dir, out)
    written = spark.read.parquet(os.path.join(out, "student"))
    quarantine = spark.read.parquet(os.path.join(out, "student_quarantine"))
    total = read_table(spark, mid_dir, "feed_lines").where("feed = 'students'").count()
    assert accepted.count() == written.count()
    assert written.count() + quarantine.count() == total


def test_file_readers_end_to_end(spark, scratch):
    from tabulon.plans import sensors, students as student_reports
    from tabulon.sources import infer_csv_types, read_csv_typed, read_delimited, read_with_header
    from tabulon.sources.feeds import HEADERLESS_COLUMNS, SPORTS_COLUMNS

    folder = tempfile.mkdtemp(prefix="files-", dir=scratch)

    def write(name, text):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        return path

    # Made-up feed files, with a short line, a blank line, CRLF ends and a repeated header.
    marks = write("marks.txt", "Mathew,science,grade-3,55,12\nAna,maths,grade-1,80,11\nBo,maths\n\n")
    sports = write("sports.txt", "firstname,lastname,sports,medal_type,age,year,country\r\n"
                                 "alex,ray,judo,gold,32,2016,USA\r\n"
                                 "firstname,lastname,sports,medal_type,age,year,country\r\n")
    hvac = write("hvac.csv", "BuildingID,TargetTemp,ActualTemp\n1,70,64\n2,70,\n\"3\",70,x\n")
    loaded = read_delimited(spark, marks, HEADERLESS_COLUMNS["students"])
    assert loaded.accepted.count() == 2 and loaded.rejected.count() == 2
    avg = student_reports.average_marks(loaded.accepted, "name")
    assert_same_rows([tuple(r) for r in avg.collect()], [("Mathew", 55.0), ("Ana", 80.0)])
    medals = read_with_header(spark, sports, SPORTS_COLUMNS)
    assert [tuple(r)[2:] for r in medals.accepted.collect()] == [
        ("alex", "ray", "judo", "gold", "32", "2016", "USA")]
    typed = read_csv_typed(spark, hvac, (("BuildingID", "bigint"), ("TargetTemp", "int"), ("ActualTemp", "int")))
    assert [tuple(r)[2:] for r in typed.accepted.orderBy("line_no").collect()] == [(1, 70, 64), (2, 70, None)]
    assert typed.rejected.count() == 1
    flagged = sensors.flag_readings(typed.accepted).orderBy("line_no").select("TempChange").collect()
    assert [r[0] for r in flagged] == [1, 0]
    types = {r["column_name"]: r["data_type"] for r in infer_csv_types(spark, hvac).collect()}
    assert types == {"BuildingID": "int", "TargetTemp": "int", "ActualTemp": "string"}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_reports_from_feeds_match_reports_on_plainly_parsed_records(spark, request, folder):
    from tabulon.plans import from_feeds, sensors, sports

    tables_dir = request.getfixturevalue(folder)
    lines = read_table(spark, tables_dir, "feed_lines")
    kept, _ = _expected_sports(lines.where(F.col("feed") == "sports").collect())
    medals = spark.createDataFrame(
        kept, "file_name string, line_no bigint, firstname string, lastname string, sports string, "
              "medal_type string, age string, year string, country string")
    assert_same_rows([tuple(r) for r in from_feeds.sports_feed_medal_reports_job(spark, tables_dir).collect()],
                     [tuple(r) for r in sports.medal_reports(medals).collect()])
    b_rows, _ = _expected_csv(lines.where(F.col("feed") == "buildings_csv").collect(), BUILDING_COLUMNS)
    r_rows, _ = _expected_csv(lines.where(F.col("feed") == "hvac_csv").collect(), READING_COLUMNS)
    buildings = spark.createDataFrame(
        b_rows, "file_name string, line_no bigint, BuildingID bigint, BuildingMgr string, BuildingAge int, "
                "HVACproduct string, Country string")
    readings = spark.createDataFrame(
        r_rows, "file_name string, line_no bigint, reading_id bigint, BuildingID bigint, "
                "ReadingTime timestamp_ntz, SystemID int, SystemAge int, TargetTemp int, ActualTemp int")
    assert_same_rows(
        [tuple(r) for r in from_feeds.csv_feed_temperature_deviations_job(spark, tables_dir).collect()],
        [tuple(r) for r in sensors.deviations_by_country(buildings, readings).collect()])


def test_csv_fields_keep_leading_and_trailing_empty_fields(spark):
    from tabulon.sources.csv_feed import csv_fields

    rows = [",x,y", ",", "a,", '"a,b",,"c""d"', "", '""']
    got = [r[0] for r in spark.createDataFrame([(x,) for x in rows], "l string").select(csv_fields("l")).collect()]
    assert got == [["", "x", "y"], ["", ""], ["a", ""], ["a,b", "", 'c"d'], [""], [""]]


def test_csv_file_with_byte_order_mark_and_crlf(spark, scratch):
    from tabulon.sources import infer_csv_types, read_csv_typed

    folder = tempfile.mkdtemp(prefix="bom-", dir=scratch)
    path = os.path.join(folder, "buildings.csv")
    # Made-up building file: a byte-order mark before the header and CRLF line ends.
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(BOM + 'BuildingID,BuildingMgr,BuildingAge,HVACproduct,Country\r\n'
                 '1,M1,20,"AC, big",Chile\r\n2,M2,,,Kenya\r\n')
    typed = read_csv_typed(spark, path, BUILDING_COLUMNS)
    assert [tuple(r)[2:] for r in typed.accepted.orderBy("line_no").collect()] == [
        (1, "M1", 20, "AC, big", "Chile"), (2, "M2", None, None, "Kenya")]
    types = {r["column_name"]: r["data_type"] for r in infer_csv_types(spark, path).collect()}
    assert types == {"BuildingID": "int", "BuildingMgr": "string", "BuildingAge": "int",
                     "HVACproduct": "string", "Country": "string"}


def test_csv_line_of_many_quoted_fields(spark):
    from tabulon.sources.csv_feed import csv_fields

    line = ",".join(f'"a,{i}"' for i in range(20_000))
    fields = spark.createDataFrame([(line,)], "line string").select(csv_fields("line")).first()[0]
    assert fields == [f"a,{i}" for i in range(20_000)]


def test_times_do_not_depend_on_the_session_zone(spark):
    from pyspark.sql import functions as F

    from tabulon.plans.sensors import hourly_deviation_counts
    from tabulon.sources.csv_feed import typed_value

    skipped = "2025-03-09 02:30:00"  # clocks in New York jump from 02:00 to 03:00 on this day
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        read = spark.createDataFrame([(skipped,)], "t string").select(typed_value(F.col("t"), "timestamp").alias("ReadingTime"))
        hvac = read.selectExpr("1L AS BuildingID", "ReadingTime", "60 AS TargetTemp", "70 AS ActualTemp")
        buildings = spark.createDataFrame([(1, "Chile")], "BuildingID bigint, Country string")
        hours = hourly_deviation_counts(buildings, hvac).selectExpr("string(hour_start)").first()[0]
        assert (read.selectExpr("string(ReadingTime)").first()[0], hours) == (skipped, "2025-03-09 02:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_csv_lines_without_a_header_are_rejected(spark):
    """Every line but headers and blank ones is accepted or rejected, also in a file that lacks its line 1."""
    # Made-up feed: the second file lost its first line on the way.
    rows = [("a.csv", 1, "BuildingID,BuildingMgr,BuildingAge,HVACproduct,Country"), ("a.csv", 2, "1,M1,3,AC,Fin"),
            ("b.csv", 2, "2,M2,3,AC,Fin"), ("b.csv", 3, "")]
    lines = spark.createDataFrame([("buildings_csv", *r) for r in rows], "feed string, file_name string, line_no bigint, line string")
    loaded = load_csv_with_header(lines, BUILDING_COLUMNS)
    assert [r["BuildingID"] for r in loaded.accepted.collect()] == [1]
    assert [(r["line"], r["reason"]) for r in loaded.rejected.collect()] == [("2,M2,3,AC,Fin", "file without a header")]
