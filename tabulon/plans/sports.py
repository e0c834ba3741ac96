"""Medal record reports: player profiles and medal counts.

Medal types are compared in two ways on purpose.  The gold-per-year count
trims spaces off the medal (``' gold '`` counts, ``'Gold'`` does not), while
the USA-silver count and the proficiency rule compare the medal exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.numbers import read_integer
from tabulon.functions.rules import full_name, has_unreadable_age, proficiency
from tabulon.functions.text import strip
from tabulon.sources.feeds import Loaded
from tabulon.plans.common import finish, run_folder
from tabulon.sources.tables import Tables

MEDALS = ("gold", "silver", "bronze")

# Reference SQL (DuckDB): gold per year (trimmed) and USA silver per sport (exact), tagged.
MEDAL_REPORTS_SQL = """
SELECT 'gold_per_year' AS report, year, NULL AS sports, count(*) AS medal_count
FROM medal_records WHERE trim(medal_type, ' ') = 'gold' GROUP BY year
UNION ALL
SELECT 'usa_silver_per_sport', NULL, sports, count(*)
FROM medal_records WHERE country = 'USA' AND medal_type = 'silver' GROUP BY sports
"""

# Reference SQL (DuckDB): display name and level of every record.
PLAYER_PROFILES_SQL = """
WITH m AS (SELECT *, try_cast(regexp_extract(age, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) AS years FROM medal_records)
SELECT firstname, lastname, 'Mr.' || substr(firstname, 1, 2) || ' ' || lastname AS fullname,
       CASE WHEN medal_type = 'gold' THEN CASE WHEN years >= 32 THEN 'Professional' WHEN years < 32 THEN 'Amateur' END
            WHEN medal_type = 'silver' THEN CASE WHEN years >= 32 THEN 'Expert' WHEN years < 32 THEN 'Rookie' END
            ELSE 'Novice' END AS proficiency
FROM m
"""

# Reference SQL (DuckDB): medal table per country.
MEDAL_TABLE_BY_COUNTRY_SQL = """
SELECT country,
       count(*) FILTER (WHERE trim(medal_type, ' ') = 'gold') AS gold,
       count(*) FILTER (WHERE trim(medal_type, ' ') = 'silver') AS silver,
       count(*) FILTER (WHERE trim(medal_type, ' ') = 'bronze') AS bronze,
       count(*) AS total
FROM medal_records WHERE trim(medal_type, ' ') IN ('gold', 'silver', 'bronze')
GROUP BY country
"""

# Reference SQL (DuckDB): one career per athlete, namesakes told apart by country and year of birth.
ATHLETE_CAREERS_SQL = """
WITH t AS (SELECT regexp_replace(columns(*), '^\\s+|\\s+$', '', 'g') FROM medal_records),
r AS (SELECT lower(firstname) AS firstname, lower(lastname) AS lastname, lower(country) AS country, lower(sports) AS sport,
             medal_type, year::INTEGER AS year, year::INTEGER - age::INTEGER AS birth
      FROM t WHERE firstname <> '' AND lastname <> '' AND country <> ''
        AND regexp_full_match(year, '[0-9]{4}') AND regexp_full_match(age, '[0-9]{1,3}')),
j AS (SELECT *, coalesce(birth - lag(birth) OVER w > 1, false)::INTEGER AS other FROM r
      WINDOW w AS (PARTITION BY firstname, lastname, country ORDER BY birth)),
a AS (SELECT *, sum(other) OVER (PARTITION BY firstname, lastname, country ORDER BY birth) AS person FROM j)
SELECT firstname, lastname, country, min(birth) AS born, min(year) AS first_year, max(year) AS last_year,
       coalesce(list_sort(list(DISTINCT sport) FILTER (WHERE sport <> '')), []) AS sports,
       count(*) FILTER (WHERE medal_type = 'gold') AS gold, count(*) FILTER (WHERE medal_type = 'silver') AS silver,
       count(*) FILTER (WHERE medal_type = 'bronze') AS bronze, count(*) AS record_count
FROM a GROUP BY firstname, lastname, country, person
"""


def player_profiles(medals: DataFrame) -> DataFrame:
    """Every record with its display name and proficiency level.

    A gold or silver record whose age is missing or not a whole number keeps
    its row without a level; :func:`unreadable_ages` lists those records.
    """
    return medals.select(
        "firstname",
        "lastname",
        full_name("firstname", "lastname").alias("fullname"),
        proficiency("medal_type", "age").alias("proficiency"),
    )


def unreadable_ages(medals: DataFrame) -> DataFrame:
    """The gold and silver records that no level can be given for, unchanged."""
    return medals.where(has_unreadable_age("medal_type", "age"))


def profiles_with_quarantine(medals: DataFrame):
    """Player profiles without the records whose age is there but cannot be read.

    A gold or silver record whose age is present but not a whole number goes
    to the rejected side with its reason; every other record gets its
    profile by the same rules as ``player_profiles``.  Returns a ``Loaded``
    pair (profiles, rejected records).
    """
    unreadable = (
        F.col("medal_type").isin("gold", "silver") & F.col("age").isNotNull() & read_integer("age").isNull()
    )
    flagged = medals.withColumn("_unreadable", F.coalesce(unreadable, F.lit(False)))
    profiles = player_profiles(flagged.where(~F.col("_unreadable")))
    rejected = flagged.where(F.col("_unreadable")).drop("_unreadable").withColumn(
        "reason", F.lit("age is not a whole number")
    )
    return Loaded(profiles, rejected)


def gold_per_year(medals: DataFrame) -> DataFrame:
    """Records whose space-trimmed medal is exactly ``gold``, per year, ascending by year."""
    return (
        medals.where(F.trim("medal_type") == "gold")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("medal_count"))
        .orderBy(F.asc_nulls_first("year"))
    )


def country_medals_by_sport(medals: DataFrame, country: str = "USA", medal: str = "silver") -> DataFrame:
    """Records of ``country`` with medal exactly ``medal`` (untrimmed), per sport."""
    return (
        medals.where((F.col("country") == country) & (F.col("medal_type") == medal))
        .groupBy("sports")
        .agg(F.count(F.lit(1)).alias("medal_count"))
    )


def medal_reports(medals: DataFrame) -> DataFrame:
    """Gold per year and USA silver per sport as one tagged table."""
    gold = gold_per_year(medals).select(
        F.lit("gold_per_year").alias("report"), "year", F.lit(None).cast("string").alias("sports"), "medal_count"
    )
    silver = country_medals_by_sport(medals).select(
        F.lit("usa_silver_per_sport").alias("report"), F.lit(None).cast("string").alias("year"), "sports",
        "medal_count",
    )
    return gold.unionByName(silver)


def medal_table_by_country(medals: DataFrame) -> DataFrame:
    """Gold, silver and bronze counts per country (exact text), for countries with a medal.

    The medal is the space-trimmed medal type compared case-sensitively.
    """
    medal = F.trim("medal_type")
    counted = medals.where(medal.isin(*MEDALS)).groupBy("country").agg(
        *[F.count(F.when(medal == m, 1)).alias(m) for m in MEDALS],
        F.count(F.lit(1)).alias("total"),
    )
    return counted


def athlete_careers(medals: DataFrame) -> DataFrame:
    """One row per athlete with years, sports and medals.

    Records belong to one athlete when names and country agree and the years of
    birth, worked out from year and age, are at most one apart or linked by
    such steps.  Records without a name, a country, a year or an age are left
    out.  Records are first summed per year of birth, so only a few rows of a
    frequent name meet when its years of birth are put in order.
    """
    clean = medals.select(*(strip(c).alias(c) for c in ("firstname", "lastname", "country", "sports", "medal_type", "year", "age")))
    person = [F.lower(c).alias(c) for c in ("firstname", "lastname", "country")]
    readable = F.col("year").rlike(r"\A[0-9]{4}\z") & F.col("age").rlike(r"\A[0-9]{1,3}\z")
    year = F.when(readable, F.col("year")).try_cast("int")
    records = clean.where(readable).where("firstname <> '' AND lastname <> '' AND country <> ''").select(
        *person, F.lower("sports").alias("sport"), "medal_type", year.alias("year"), (year - F.col("age").try_cast("int")).alias("born")
    )
    names = ["firstname", "lastname", "country"]
    per_birth = records.groupBy(*names, "born").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.collect_set(F.when(F.col("sport") != "", F.col("sport"))).alias("sports"),
        *(F.count_if(F.col("medal_type") == m).alias(m) for m in MEDALS),
        F.count("*").alias("record_count"),
    )
    in_order = Window.partitionBy(*names).orderBy("born")
    apart = F.coalesce(F.col("born") - F.lag("born").over(in_order) > 1, F.lit(False))
    numbered = per_birth.withColumn("_apart", apart).withColumn("_athlete", F.count_if("_apart").over(in_order))
    return numbered.groupBy(*names, "_athlete").agg(
        F.min("born").alias("born"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sports")))).alias("sports"),
        *(F.sum(c).alias(c) for c in (*MEDALS, "record_count")),
    ).drop("_athlete")


# Jobs over a folder of raw tables -------------------------------------------------------


def player_profiles_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every record with its display name and proficiency level.

    Gold and silver records with an unreadable age are reported in the table
    ``unreadable_ages`` of ``output_dir``, by default in the checkpoint folder.
    """
    medals = Tables(spark, tables_dir).medal_records
    finish(unreadable_ages(medals), output_dir or run_folder(spark, "player_profiles", tables_dir), "unreadable_ages")
    return finish(player_profiles(medals), output_dir, "player_profiles")


def player_profiles_quarantined_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Player profiles with records that cannot be given a level set aside in ``profile_quarantine``."""
    loaded = profiles_with_quarantine(Tables(spark, tables_dir).medal_records)
    if output_dir is not None:
        finish(loaded.rejected, output_dir, "profile_quarantine")
    return finish(loaded.accepted, output_dir, "player_profiles")


def medal_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold per year and USA silver per sport as one tagged table."""
    return medal_reports(Tables(spark, tables_dir).medal_records)


def medal_table_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold, silver and bronze counts per country (exact text), for countries with a medal."""
    return medal_table_by_country(Tables(spark, tables_dir).medal_records)


def athlete_careers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One career summary per athlete, with namesakes told apart by country and year of birth."""
    return athlete_careers(Tables(spark, tables_dir).medal_records)
