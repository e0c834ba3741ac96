"""Student mark reports.

Student records have no id: a name is a student, and a repeated name merges.
Marks are text; a mark counts when it reads as a number (see
``tabulon.functions.numbers``) and is skipped otherwise, so a group without
one has a null mean.  Group values are compared exactly and null is a group
of its own, as in SQL ``GROUP BY``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.numbers import read_number
from tabulon.operators.lineage import cut_lineage
from tabulon.plans.common import finish
from tabulon.sources.tables import Tables

# DuckDB form of the lenient number reading, for the reference SQL below.
_MARK_SQL = (
    "CASE WHEN regexp_matches(marks, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
    "THEN CAST(trim(marks, ' \t\n\r' || chr(11) || chr(12)) AS DOUBLE) END"
)

# Reference SQL (DuckDB): headline counts.
STUDENT_OVERVIEW_SQL = """
SELECT count(*) AS row_count,
       count(DISTINCT subject) + max(CASE WHEN subject IS NULL THEN 1 ELSE 0 END) AS subject_count,
       count(*) FILTER (WHERE name = 'Mathew' AND marks = '55') AS match_count
FROM student_marks
"""

# Reference SQL (DuckDB): the five grouped reports, tagged.
STUDENT_GRADE_REPORTS_SQL = f"""
WITH m AS (SELECT name, subject, grade, {_MARK_SQL} AS mark FROM student_marks)
SELECT 'records_per_grade' AS report, NULL AS name, NULL AS subject, grade,
       count(*) AS record_count, NULL::DOUBLE AS avg_marks FROM m GROUP BY grade
UNION ALL
SELECT 'avg_by_name_grade', name, NULL, grade, NULL, avg(mark) FROM m GROUP BY name, grade
UNION ALL
SELECT 'avg_by_subject', NULL, subject, NULL, NULL, avg(mark) FROM m GROUP BY subject
UNION ALL
SELECT 'avg_by_subject_grade', NULL, subject, grade, NULL, avg(mark) FROM m GROUP BY subject, grade
UNION ALL
SELECT 'grade2_above_50', name, NULL, NULL, NULL, avg(mark) FROM m WHERE grade = 'grade-2'
GROUP BY name HAVING avg(mark) > 50
"""

# Reference SQL (DuckDB): mean mark per name.
AVERAGE_MARKS_BY_STUDENT_SQL = f"SELECT name, avg({_MARK_SQL}) AS avg_marks FROM student_marks GROUP BY name"

# Reference SQL (DuckDB): mean mark per name and grade, without the grade.
GRADE_AVERAGE_LIST_SQL = (
    f"SELECT name, avg({_MARK_SQL}) AS avg_marks FROM student_marks GROUP BY name, grade"
)

# Reference SQL (DuckDB): names whose overall mean equals one of their grade means.
STUDENT_AVERAGE_INTERSECTION_SQL = f"""
SELECT DISTINCT o.name, o.avg_marks
FROM (SELECT name, avg({_MARK_SQL}) AS avg_marks FROM student_marks GROUP BY name) o
JOIN (SELECT name, avg({_MARK_SQL}) AS avg_marks FROM student_marks GROUP BY name, grade) g
  ON o.name IS NOT DISTINCT FROM g.name AND o.avg_marks IS NOT DISTINCT FROM g.avg_marks
"""

# Reference SQL (DuckDB): names above 50 within grade-2.
GRADE2_ABOVE_50_COUNT_SQL = f"""
SELECT count(*) AS student_count FROM (
  SELECT name FROM student_marks WHERE grade = 'grade-2' GROUP BY name HAVING avg({_MARK_SQL}) > 50)
"""

# Reference SQL (DuckDB): distinct names and records per grade.
DISTINCT_STUDENTS_PER_GRADE_SQL = """
SELECT grade, count(DISTINCT name) AS student_count, count(*) AS record_count
FROM student_marks GROUP BY grade
"""

# Reference SQL (DuckDB): least-squares line of mark on age per subject.
MARKS_AGE_REGRESSION_SQL = f"""
WITH p AS (SELECT subject, {_MARK_SQL} AS y,
                  {_MARK_SQL.replace('marks', 'age')} AS x FROM student_marks),
q AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT subject, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept
FROM q GROUP BY subject
"""

# Reference SQL (DuckDB): one report card per name and grade.
STUDENT_REPORT_CARDS_SQL = """
WITH m AS (SELECT *, CASE WHEN regexp_matches(marks, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
                          THEN regexp_replace(marks, '\\s', '', 'g')::DOUBLE END AS mark FROM student_marks),
c AS (SELECT name, grade, avg(mark) FILTER (subject = 'maths') AS maths, avg(mark) FILTER (subject = 'science') AS science,
             avg(mark) FILTER (subject = 'history') AS history, avg(mark) FILTER (subject = 'art') AS art,
             avg(mark) FILTER (subject = 'music') AS music, avg(mark) FILTER (subject = 'geography') AS geography,
             avg(mark) AS avg_marks
      FROM m GROUP BY name, grade)
SELECT *, CASE WHEN avg_marks IS NOT NULL
               THEN rank() OVER (PARTITION BY grade ORDER BY avg_marks DESC NULLS LAST) END AS rank
FROM c
"""

GRADE_2 = "grade-2"
SUBJECTS = ("maths", "science", "history", "art", "music", "geography")
PASS_MARK = 50


def with_mark(student: DataFrame) -> DataFrame:
    return student.withColumn("mark", read_number("marks"))


def student_overview(student: DataFrame) -> DataFrame:
    """One row: records, distinct subjects (null counts as one) and records of Mathew with marks '55'.

    The name and mark are compared exactly, so ``'55.0'`` or ``' 55'`` do not match.
    """
    return student.agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count_distinct("subject") + F.max(F.col("subject").isNull().cast("int"))).cast("bigint")
        .alias("subject_count"),
        F.count(F.when((F.col("name") == "Mathew") & (F.col("marks") == "55"), 1)).alias("match_count"),
    ).select(
        "row_count",
        F.coalesce("subject_count", F.lit(0)).cast("bigint").alias("subject_count"),
        "match_count",
    )


def records_per_grade(student: DataFrame) -> DataFrame:
    """Records per grade (records, not distinct students)."""
    return student.groupBy("grade").agg(F.count(F.lit(1)).alias("record_count"))


def average_marks(student: DataFrame, *keys: str) -> DataFrame:
    """Mean readable mark per ``keys`` (``avg_marks``); null when a group has no readable mark."""
    return with_mark(student).groupBy(*keys).agg(F.avg("mark").alias("avg_marks"))


def students_above(student: DataFrame, grade: str = GRADE_2, threshold: float = PASS_MARK) -> DataFrame:
    """Names whose mean mark within ``grade`` is strictly above ``threshold``."""
    return average_marks(student.where(F.col("grade") == grade), "name").where(
        F.col("avg_marks") > threshold
    )


def grade_reports(student: DataFrame) -> DataFrame:
    """The five grouped reports as one tagged table.

    ``records_per_grade``, ``avg_by_name_grade``, ``avg_by_subject`` and
    ``avg_by_subject_grade`` come from one aggregation with grouping sets (one
    scan, one shuffle); ``grade2_above_50`` rows are the name-and-grade groups
    of grade-2 with a mean above 50, emitted a second time from the same
    aggregate.  Columns a report does not use are null.
    """
    m = with_mark(student)
    sets = m.groupingSets(
        [["grade"], ["name", "grade"], ["subject"], ["subject", "grade"]], "name", "subject", "grade"
    ).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.avg("mark").alias("avg_marks"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits: name=4, subject=2, grade=1 (1 = rolled up).
    wanted = {
        "records_per_grade": 0b110,
        "avg_by_name_grade": 0b010,
        "avg_by_subject": 0b101,
        "avg_by_subject_grade": 0b100,
    }
    tagged = F.create_map(*[x for name, gid in wanted.items() for x in (F.lit(gid), F.lit(name))])
    grouped = sets.where(F.col("gid").isin(list(wanted.values()))).select(
        F.element_at(tagged, F.col("gid")).alias("report"),
        "name", "subject", "grade", "record_count", "avg_marks",
    )

    def row(report, name=None, subject=None, grade=None, count=None, avg=None):
        none = F.lit(None)
        return F.struct(
            F.lit(report).alias("report"),
            (name if name is not None else none.cast("string")).alias("name"),
            (subject if subject is not None else none.cast("string")).alias("subject"),
            (grade if grade is not None else none.cast("string")).alias("grade"),
            (count if count is not None else none).cast("bigint").alias("record_count"),
            (avg if avg is not None else none.cast("double")).alias("avg_marks"),
        )

    report = F.col("report")
    name, subject, grade = F.col("name"), F.col("subject"), F.col("grade")
    count, avg = F.col("record_count"), F.col("avg_marks")
    own = (
        F.when(report == "records_per_grade", row("records_per_grade", grade=grade, count=count))
        .when(report == "avg_by_name_grade", row("avg_by_name_grade", name=name, grade=grade, avg=avg))
        .when(report == "avg_by_subject", row("avg_by_subject", subject=subject, avg=avg))
        .otherwise(row("avg_by_subject_grade", subject=subject, grade=grade, avg=avg))
    )
    # A name's mean within grade-2 is its (name, grade-2) group: emit it a second time when above 50.
    above = F.when(
        (report == "avg_by_name_grade") & (grade == GRADE_2) & (avg > PASS_MARK),
        row("grade2_above_50", name=name, avg=avg),
    )
    return grouped.select(F.explode(F.array(own, above)).alias("r")).where(F.col("r").isNotNull()).select("r.*")


def grade_average_list(student: DataFrame) -> DataFrame:
    """Each name's mean per grade, without the grade: a name repeats once per grade."""
    return average_marks(student, "name", "grade").select("name", "avg_marks")


def average_intersection(student: DataFrame) -> DataFrame:
    """Names whose mean over all records equals the mean of at least one of their grades.

    Sums and counts are taken once per (name, grade); the name's overall mean
    is rolled up from them with a window over the name, so the two means are
    compared as exact quotients of the same sums.  Two null means are equal.
    """
    per_grade = with_mark(student).groupBy("name", "grade").agg(
        F.sum("mark").alias("s"), F.count("mark").alias("c")
    )
    by_name = Window.partitionBy("name")
    both = per_grade.select(
        "name",
        F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("grade_avg"),
        F.when(F.sum("c").over(by_name) > 0, F.sum("s").over(by_name) / F.sum("c").over(by_name))
        .alias("avg_marks"),
    )
    return both.where(F.col("grade_avg").eqNullSafe(F.col("avg_marks"))).select(
        "name", "avg_marks"
    ).distinct()


def intersection_message(result: DataFrame) -> DataFrame:
    """A one-row note on an intersection result: how many names it holds, or that there are none."""
    n = F.count(F.lit(1))
    return result.agg(
        F.when(n == 0, F.lit("No common average exists"))
        .otherwise(F.concat(n.cast("string"), F.lit(" names have a common average")))
        .alias("message")
    )


def grade2_above_50_count(student: DataFrame) -> DataFrame:
    """How many names average strictly above 50 within grade-2."""
    return students_above(student).agg(F.count(F.lit(1)).alias("student_count"))


def student_report_cards(student: DataFrame) -> DataFrame:
    """Per name and grade: the mean mark in each subject, the mean of all marks, and the place in the grade.

    Subjects are compared exactly.  Equal means share a place, and without a
    readable mark there is none.  A grade can hold most students, so places are
    not counted over its cards but over its distinct means, a band of means at
    a time; the cards are kept first, so that both see the same means.
    """
    subjects = [F.avg(F.when(F.col("subject") == s, F.col("mark"))).alias(s) for s in SUBJECTS]
    cards = cut_lineage(with_mark(student).groupBy("name", "grade").agg(*subjects, F.avg("mark").alias("avg_marks")))
    means = cards.where("avg_marks IS NOT NULL").groupBy("grade", "avg_marks").agg(F.count("*").alias("cards"))
    means = means.withColumn("band", F.floor("avg_marks"))
    bands = means.groupBy("grade", "band").agg(F.sum("cards").alias("cards"))
    higher = Window.partitionBy("grade").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    above = bands.select(F.col("grade").alias("_grade"), F.col("band").alias("_band"), F.sum("cards").over(higher).alias("above"))
    better = Window.partitionBy("grade", "band").orderBy(F.desc("avg_marks")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("cards").over(better), F.lit(0))
    placed = means.select("*", ahead.alias("ahead")).join(above, F.expr("grade <=> _grade AND band = _band"))
    rank = (F.col("ahead") + F.coalesce("above", F.lit(0)) + 1).alias("rank")
    places = placed.select("_grade", F.col("avg_marks").alias("_mean"), rank)
    return cards.join(places, F.expr("grade <=> _grade AND avg_marks = _mean"), "left").select(*cards.columns, "rank")


def distinct_students_per_grade(student: DataFrame) -> DataFrame:
    """Per grade: distinct non-null names and records, counted in two steps without a distinct aggregate."""
    per_name = student.groupBy("grade", "name").agg(F.count(F.lit(1)).alias("n"))
    return per_name.groupBy("grade").agg(
        F.count("name").alias("student_count"), F.sum("n").cast("bigint").alias("record_count")
    )


def marks_age_regression(student: DataFrame) -> DataFrame:
    """Per subject, the least-squares line ``marks = intercept + slope * age``.

    Uses rows where both marks and age read as numbers.  The fit comes from
    one aggregate per subject (population covariance and variance), so it is
    a single pass with partial aggregation.  Slope and intercept are null
    below two rows or when all ages are equal.
    """
    pts = student.select(
        "subject", read_number("age").alias("x"), read_number("marks").alias("y")
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    fit = pts.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    return fit.select(
        "subject",
        "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


# Jobs over a folder of raw tables -------------------------------------------------------


def student_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: records, distinct subjects (null counts as one) and records of Mathew with marks '55'."""
    return student_overview(Tables(spark, tables_dir).student_marks)


def student_grade_reports_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The five grouped reports; with ``output_dir`` each is also written as its own table."""
    result = grade_reports(Tables(spark, tables_dir).student_marks)
    if output_dir is not None:
        for report in ("records_per_grade", "avg_by_name_grade", "avg_by_subject",
                       "avg_by_subject_grade", "grade2_above_50"):
            finish(result.where(F.col("report") == report), output_dir, report)
    return result


def student_average_intersection_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Names with a common average; with ``output_dir`` also written as ``common_averages``,
    with a one-row ``common_average_message`` that says when there is none."""
    result = average_intersection(Tables(spark, tables_dir).student_marks)
    if output_dir is None:
        return result
    written = finish(result, output_dir, "common_averages")
    finish(intersection_message(written), output_dir, "common_average_message")
    return written


def average_marks_by_student_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean readable mark per ``keys`` (``avg_marks``); null when a group has no readable mark."""
    return average_marks(Tables(spark, tables_dir).student_marks, "name")


def grade_average_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's mean per grade, without the grade: a name repeats once per grade."""
    return grade_average_list(Tables(spark, tables_dir).student_marks)


def grade2_above_50_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many names average strictly above 50 within grade-2."""
    return grade2_above_50_count(Tables(spark, tables_dir).student_marks)


def distinct_students_per_grade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grade: distinct non-null names and records, counted in two steps without a distinct aggregate."""
    return distinct_students_per_grade(Tables(spark, tables_dir).student_marks)


def marks_age_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, the least-squares line ``marks = intercept + slope * age``."""
    return marks_age_regression(Tables(spark, tables_dir).student_marks)


def student_report_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report card per student and grade, with the place in the grade."""
    return student_report_cards(Tables(spark, tables_dir).student_marks)
