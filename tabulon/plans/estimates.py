"""Approximate reports: distinct counts, quantiles and a sampled total.

These trade a bounded error for mergeable, fixed-size per-group state.
Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task
builds a small sketch per group and only sketches are shuffled, however many
rows or distinct values a group has.  The sketch counts small sets exactly,
and values are hashed to 64 bits first so that the empty string, which the
sketch would skip, is counted like any other value.  Quantiles use Spark's
``percentile_approx``, whose summaries are also merged map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numbers import read_number
from tabulon.functions.text import split_tokens
from tabulon.sources.tables import Tables

# log2 of the sketch size: 4096 registers, about 1.6% standard error.
SKETCH_LG_K = 12

# Rank error of the quantile summaries, as 1/accuracy of the group's row count.
QUANTILE_ACCURACY = 10_000

SAMPLE_FRACTION = 0.01


def _hashed(value: Column) -> Column:
    """A 64-bit hash of a non-null value, null for null."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def approx_distinct(value: Column) -> Column:
    """Approximate number of distinct non-null values of ``value``, as a bigint aggregate."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(_hashed(value), SKETCH_LG_K)).cast("bigint")


def approx_distinct_words(lines: DataFrame) -> DataFrame:
    """Approximate number of distinct space-separated tokens, the empty token included."""
    words = lines.select(F.explode(split_tokens("line", " ")).alias("word"))
    return words.agg(F.coalesce(approx_distinct(F.col("word")), F.lit(0)).alias("distinct_words"))


def approx_travellers_per_destination(trips: DataFrame) -> DataFrame:
    """Approximate distinct non-null traveller ids per destination (0 when all ids are null)."""
    return trips.groupBy("destination").agg(
        F.coalesce(approx_distinct(F.col("id")), F.lit(0)).cast("bigint").alias("traveller_count")
    )


def approx_marks_quantiles(student: DataFrame) -> DataFrame:
    """Approximate quartiles of the readable marks per subject, with the exact count.

    Each quartile is an actual mark of the subject, within 1/10000 of the
    subject's row count of the exact rank.
    """
    marks = student.select("subject", read_number("marks").alias("mark")).where(F.col("mark").isNotNull())
    q = F.percentile_approx("mark", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return marks.groupBy("subject").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "subject", "n",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def sampled_distance_per_year(trips: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int | None = 17) -> DataFrame:
    """Total distance per year estimated from a Bernoulli sample of the trips.

    Each row is kept with probability ``fraction``; the sum of readable
    distances of the sample is scaled by ``1 / fraction``.  ``sampled_rows``
    is the number of sampled rows of the year.
    """
    sample = trips.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("year").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.sum(read_number("distance")) / fraction).alias("est_total_distance"),
    )


# Jobs over a folder of raw tables -------------------------------------------------------


def approx_distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct space-separated tokens, the empty token included."""
    return approx_distinct_words(Tables(spark, tables_dir).text_lines)


def approx_marks_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the readable marks per subject, with the exact count."""
    return approx_marks_quantiles(Tables(spark, tables_dir).student_marks)


def approx_travellers_per_destination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct non-null traveller ids per destination (0 when all ids are null)."""
    return approx_travellers_per_destination(Tables(spark, tables_dir).trips)


def sampled_distance_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total distance per year estimated from a Bernoulli sample of the trips."""
    return sampled_distance_per_year(Tables(spark, tables_dir).trips)
