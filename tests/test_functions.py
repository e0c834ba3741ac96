"""Edge cases of the column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import plan_text
from tabulon.functions import (
    age_band,
    clean_line,
    deviation_flag,
    full_name,
    proficiency,
    read_integer,
    read_number,
    split_tokens,
    temperature_change,
)


def _jvm_split(line: str, sep: str) -> list[str]:
    """The JVM String.split rules in plain Python, as the expected value."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINES = ["to be  or", " to be ", "", "   ", "a-b--c-", "To be", "--", "-a", "a\tb  ", "x"]


@pytest.mark.parametrize("sep", [" ", "-", ","])
def test_split_tokens_follows_jvm_rules(spark, sep):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    got = [r[0] for r in df.select(split_tokens("line", sep)).collect()]
    assert got == [_jvm_split(x, sep) for x in LINES]


def test_split_tokens_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(split_tokens("line", " ")).first()[0] is None


def test_split_tokens_exhaustive_short_strings(spark):
    alphabet = ["a", " ", "-"]
    strings = [""]
    for _ in range(4):
        strings += [s + c for s in strings for c in alphabet if len(s) < 4]
    strings = sorted(set(strings))
    df = spark.createDataFrame([(x,) for x in strings], "line string")
    for sep in (" ", "-"):
        got = [r[0] for r in df.select(split_tokens("line", sep)).collect()]
        assert got == [_jvm_split(x, sep) for x in strings]


def test_clean_line_strips_one_carriage_return_and_bom(spark):
    rows = [("a,b\r",), ("\ufeffh1,h2\r",), ("x\r\r",), ("\ufeff\ufeffy",)]
    df = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in df.select(clean_line("line")).collect()]
    assert got == ["a,b", "h1,h2", "x\r", "\ufeffy"]


def test_read_number_is_lenient_but_strict_about_form(spark):
    values = ["55", "55.0", "1e2", " 72", "-300", "35.5", "n/a", "", "absent", "NaN", "Infinity",
              "1d", "1.", ".5", "+4", "1e", None, "12 3", "\t7\t"]
    expect = [55.0, 55.0, 100.0, 72.0, -300.0, 35.5, None, None, None, None, None,
              None, 1.0, 0.5, 4.0, None, None, None, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    assert [r[0] for r in df.select(read_number("t")).collect()] == expect


def test_read_integer_rejects_fractions_and_overflow(spark):
    values = ["32", " 32", "31 ", "32.0", "thirty", "99999999999", "-5", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    assert [r[0] for r in df.select(read_integer("t")).collect()] == [32, 32, 31, None, None, None, -5, None]


def test_age_band_boundaries(spark):
    ages = ["19", "19.9", "20", "35", "35.5", "35.99", "36", "unknown", None, "-1", "1e1", " 40"]
    expect = ["BELOW 20", "BELOW 20", "BETWEEN 20 & 35", "BETWEEN 20 & 35", "BETWEEN 20 & 35",
              "BETWEEN 20 & 35", "ABOVE 35", "BETWEEN 20 & 35", "BETWEEN 20 & 35", "BELOW 20",
              "BELOW 20", "ABOVE 35"]
    df = spark.createDataFrame([(a,) for a in ages], "age string")
    assert [r[0] for r in df.select(age_band("age")).collect()] == expect


def test_deviation_flag_and_nullable_test(spark):
    rows = [(70, 64), (70, 76), (70, 65), (70, 80), (70, 75), (70, None), (None, 3),
            (2147483647, -2147483648), (-2147483648, 2147483647), (0, 0)]
    df = spark.createDataFrame(rows, "t int, a int")
    flags = [r[0] for r in df.select(deviation_flag("t", "a")).collect()]
    tests = [r[0] for r in df.select(temperature_change("t", "a")).collect()]
    assert flags == [1, 1, 0, 1, 0, 0, 0, 1, 1, 0]
    assert tests == [1, 1, 0, 1, 0, None, None, 1, 1, 0]
    swapped = [r[0] for r in df.select(deviation_flag("a", "t")).collect()]
    assert swapped == flags


def test_full_name(spark):
    rows = [("alex", "ray"), ("c", "oak"), ("ñandú", "x"), ("漢字三", "y"), (None, "z"), ("a", None)]
    df = spark.createDataFrame(rows, "f string, l string")
    got = [r[0] for r in df.select(full_name("f", "l")).collect()]
    assert got == ["Mr.al ray", "Mr.c oak", "Mr.ña x", "Mr.漢字 y", None, None]


def test_proficiency_levels(spark):
    rows = [("gold", "32"), ("gold", "31"), ("silver", "32"), ("silver", "31"), (" gold", "40"),
            ("silver ", "25"), ("bronze", "n/a"), (None, "x"), ("gold", None), ("Gold", "50"),
            ("gold", " 33")]
    df = spark.createDataFrame(rows, "m string, a string")
    got = [r[0] for r in df.select(proficiency("m", "a")).collect()]
    assert got == ["Professional", "Amateur", "Expert", "Rookie", "Novice", "Novice", "Novice",
                   "Novice", None, "Novice", "Professional"]


def test_sql_functions_match_column_rules(spark):
    from tabulon.sources.catalog import register_functions

    register_functions(spark)
    rows = [("alex", "ray", "gold", "32", 70, 64), ("bo", "lin", "silver", "31", 70, 65),
            ("c", "oak", "bronze", "x", None, 1)]
    df = spark.createDataFrame(rows, "f string, l string, m string, a string, t int, u int")
    df.createOrReplaceTempView("players_for_sql_test")
    got = spark.sql(
        "SELECT formFullName(f, l), playerProficiency(m, a), isTempChange(t, u) FROM players_for_sql_test"
    ).collect()
    expect = df.select(full_name("f", "l"), proficiency("m", "a"), temperature_change("t", "u")).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expect]


def test_unreadable_ages_have_no_level(spark):
    from tabulon.sources.catalog import register_functions

    register_functions(spark)
    ages = ["n/a", "32.0", "thirty", "", "99999999999", None, " +32 ", "-1", "031"]
    df = spark.createDataFrame([(m, a) for m in ("gold", "silver", "bronze") for a in ages], "m string, a string")
    for level in (proficiency("m", "a"), F.expr("playerProficiency(m, a)")):
        got = [r[0] for r in df.select(level).collect()]
        assert got == [None] * 6 + ["Professional", "Amateur", "Amateur"] + [None] * 6 + ["Expert", "Rookie", "Rookie"] + ["Novice"] * 9


def test_no_python_udf_in_rules(spark):
    df = spark.createDataFrame([("gold", "32", "a b", 1, 2)], "m string, a string, s string, t int, u int")
    plan = plan_text(df.select(
        proficiency("m", "a"), age_band("a"), split_tokens("s", " "), deviation_flag("t", "u"),
        F.lit(1),
    ))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
