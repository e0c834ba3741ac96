"""Property tests: the column rules against plain-Python statements of the same rules.

Each property draws many random strings at once and checks them in one Spark
job, so the tests stay fast while covering odd inputs (separators at both
ends, whitespace of several kinds, signs, exponents, non-ASCII text).
"""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tabulon.functions import age_band, deviation_flag, read_integer, read_number, split_tokens

ALPHABET = st.sampled_from(list(" -,a1.eE+\t\r é中0"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=300)

NUMBER = re.compile(r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$", re.ASCII)
INTEGER = re.compile(r"^\s*([+-]?[0-9]+)\s*$", re.ASCII)


def jvm_split(line: str, sep: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def plain_number(text: str):
    m = NUMBER.match(text)
    return float(m.group(1)) if m else None


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_split_matches_plain_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = df.select(split_tokens("line", " ").alias("s"), split_tokens("line", "-").alias("h"),
                    split_tokens("line", ",").alias("c")).collect()
    for text, row in zip(texts, got):
        assert row["s"] == jvm_split(text, " ")
        assert row["h"] == jvm_split(text, "-")
        assert row["c"] == jvm_split(text, ",")


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_number_reading_matches_plain_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(read_number("t").alias("n"), read_integer("t").alias("i"), age_band("t").alias("b")).collect()
    for text, row in zip(texts, got):
        expect = plain_number(text)
        if expect is None or math.isinf(expect):
            assert row["n"] is None or math.isinf(row["n"])
        else:
            assert row["n"] == expect
        m = INTEGER.match(text)
        value = int(m.group(1)) if m else None
        assert row["i"] == (value if value is not None and -(2**31) <= value < 2**31 else None)
        band = "BETWEEN 20 & 35"
        if expect is not None and not math.isinf(expect):
            band = "BELOW 20" if math.trunc(expect) < 20 else ("ABOVE 35" if math.trunc(expect) > 35 else band)
        elif expect is not None:
            band = "BELOW 20" if expect < 0 else "ABOVE 35"
        assert row["b"] == band


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
                          st.one_of(st.none(), st.integers(-2**31, 2**31 - 1))), min_size=1, max_size=200))
def test_deviation_flag_is_exact_and_symmetric(spark, pairs):
    df = spark.createDataFrame(pairs, "t int, a int")
    got = df.select(deviation_flag("t", "a").alias("f"), deviation_flag("a", "t").alias("g")).collect()
    for (t, a), row in zip(pairs, got):
        expect = 1 if t is not None and a is not None and abs(t - a) > 5 else 0
        assert row["f"] == expect and row["g"] == expect


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"1é')), max_size=6)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=150))
def test_csv_fields_round_trip(spark, records):
    import csv
    import io

    from tabulon.sources.csv_feed import csv_fields

    lines = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    for fields, line, parsed in zip(records, lines, got):
        expected = fields if line != "" else [""]
        assert parsed == expected, line


LINE = st.text(alphabet=st.sampled_from(list("ab -,\té中")), max_size=40)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(LINE, min_size=1, max_size=60), min_size=1, max_size=4),
       st.integers(min_value=48, max_value=400))
def test_read_lines_round_trip(spark, files, block_bytes):
    import os
    import tempfile

    from tabulon.sources import read_lines

    folder = tempfile.mkdtemp(prefix="roundtrip-")
    expect = []
    for i, lines in enumerate(files):
        path = os.path.join(folder, f"f{i}.txt")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        expect += [(f"file:{path}", n + 1, line) for n, line in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    try:
        got = sorted(tuple(r) for r in read_lines(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(expect)


SMALL = st.one_of(st.none(), st.integers(min_value=0, max_value=3))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), SMALL, SMALL, SMALL), min_size=1, max_size=120))
def test_latest_per_key_matches_plain_maximum(spark, rows):
    from tabulon.operators import latest_per_key

    df = spark.createDataFrame(rows, "k int, a int, b int, c int")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["a", "b"]).collect())

    def rank(row):
        # Nulls are lowest in every ordering column, then the remaining column breaks ties.
        return tuple((v is not None, v if v is not None else 0) for v in row[1:])

    best = {}
    for row in rows:
        if row[0] not in best or rank(row) > rank(best[row[0]]):
            best[row[0]] = row
    assert got == sorted(best.values())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 1000)), min_size=1, max_size=150,
                unique_by=lambda r: r[2]))
def test_top_per_group_matches_plain_sort(spark, rows):
    from pyspark.sql import functions as F

    from tabulon.operators import top_per_group

    df = spark.createDataFrame(rows, "g int, score int, id int")
    got = sorted(tuple(r) for r in top_per_group(
        df, ["g"], [F.desc("score"), F.asc("id")], 3, rank_name="rank").collect())
    expect = []
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]
        expect += [(r[0], r[1], r[2], i + 1) for i, r in enumerate(ranked)]
    assert got == sorted(expect)


VALUE = st.text(alphabet=st.sampled_from(list("ab 1é-")), min_size=1, max_size=5)
SPORTS_NAMES = ("firstname", "lastname", "sports", "medal_type", "age", "year", "country")


@settings(max_examples=8, deadline=None)
@given(st.permutations(list(SPORTS_NAMES)), st.lists(st.tuples(*[VALUE] * 7), min_size=1, max_size=40))
def test_header_named_loading_round_trips(spark, order, records):
    from tabulon.sources import load_with_header

    lines = [("sports", "f", 1, ",".join(order))]
    for i, rec in enumerate(records):
        values = dict(zip(SPORTS_NAMES, rec))
        lines.append(("sports", "f", i + 2, ",".join(values[n] for n in order)))
    df = spark.createDataFrame(lines, "feed string, file_name string, line_no bigint, line string")
    got = sorted(tuple(r)[1:] for r in load_with_header(df).accepted.collect())
    # A data line equal to the header text is dropped like a repeated header.
    header = ",".join(order)
    expect = sorted((i + 2, *rec) for i, rec in enumerate(records)
                    if ",".join(dict(zip(SPORTS_NAMES, rec))[n] for n in order) != header)
    assert got == expect


RAW_LINE = st.text(alphabet=st.sampled_from(list("a,\r﻿ ")), max_size=10)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["students", "users", "sports", "hvac_csv"]), RAW_LINE),
                min_size=1, max_size=80))
def test_line_audit_counts_add_up(spark, rows):
    from tabulon.plans.feeds import feed_line_audit

    lines = [(feed, f"{feed}.txt", i + 1, line) for i, (feed, line) in enumerate(rows)]
    df = spark.createDataFrame(lines, "feed string, file_name string, line_no bigint, line string")
    audit = feed_line_audit(df).collect()
    totals = {}
    for feed, *_ in lines:
        totals[feed] = totals.get(feed, 0) + 1
    assert {r["feed"]: r["total_lines"] for r in audit} == totals
    for r in audit:
        parts = r["blank_lines"] + r["header_lines"] + r["short_lines"] + r["extra_field_lines"] + r["ok_lines"]
        assert parts == r["total_lines"]
