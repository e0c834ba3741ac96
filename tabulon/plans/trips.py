"""Reports on who travels where and when: clean trips, returning travellers, recommendations.

The trips arrive as text with spelling variants.  These reports read cities
without regard to case and surrounding white space, and skip years and
distances that cannot be read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numbers import is_readable_number, read_number
from tabulon.functions.text import strip
from tabulon.operators.lineage import cut_lineage
from tabulon.operators.ranking import top_per_group
from tabulon.plans.common import finish, run_folder
from tabulon.sources.feeds import Loaded
from tabulon.sources.tables import Tables

# A year: four digits, with optional surrounding white space.
YEAR_PATTERN = r"^\s*([0-9]{4})\s*$"

# Cities recommended to a traveller.
RECOMMENDED = 5

# Cities of one traveller that meet the others in one task; the pairs of a busier traveller are dealt to several.
CITIES_AT_ONCE = 200

# Visits that are scored in one task, and pairs of similar cities that they are scored with.
VISITS_AT_ONCE, PAIRS_AT_ONCE = 500_000, 2_000_000

# Reference SQL (DuckDB): trips with cleaned and typed columns, without those that cannot be read.
CONFORM_TRIPS_SQL = """
WITH t AS (SELECT nullif(regexp_replace(columns(*), '^\\s+|\\s+$', '', 'g'), '') FROM trips)
SELECT id, lower(source) AS source, lower(destination) AS destination, lower(transport_mode) AS transport_mode,
       distance::DOUBLE AS distance, year::INTEGER AS year
FROM t
WHERE (distance IS NULL OR regexp_matches(distance, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))
  AND (year IS NULL OR regexp_matches(year, '^[0-9]{4}$'))
"""

# Reference SQL (DuckDB): travellers of each first year who travelled again later.
TRAVELLER_RETENTION_SQL = """
WITH t AS (SELECT DISTINCT id, regexp_extract(year, '^\\s*([0-9]{4})\\s*$', 1)::INTEGER AS year FROM trips
           WHERE id IS NOT NULL AND regexp_matches(year, '^\\s*[0-9]{4}\\s*$')),
f AS (SELECT id, min(year) AS first_year FROM t GROUP BY id),
c AS (SELECT first_year, count(*) AS cohort_size FROM f GROUP BY first_year)
SELECT f.first_year, t.year - f.first_year AS years_since, count(*) AS active_travellers, c.cohort_size,
       count(*) / c.cohort_size AS retention
FROM t JOIN f ON t.id = f.id JOIN c ON c.first_year = f.first_year
GROUP BY f.first_year, t.year, c.cohort_size
"""

# Reference SQL (DuckDB): up to five unvisited cities per traveller, by what the same people visit.
DESTINATION_RECOMMENDATIONS_SQL = """
WITH v AS (SELECT DISTINCT id, lower(regexp_replace(destination, '^\\s+|\\s+$', '', 'g')) AS city FROM trips
           WHERE id IS NOT NULL AND destination IS NOT NULL),
n AS (SELECT city, count(*) AS people FROM v GROUP BY city),
b AS (SELECT x.city AS c, y.city AS d, count(*) AS both_visited
      FROM v x JOIN v y ON x.id = y.id AND x.city <> y.city GROUP BY ALL),
s AS (SELECT c, d, both_visited / sqrt(nc.people * nd.people) AS similarity
      FROM b JOIN n nc ON nc.city = c JOIN n nd ON nd.city = d),
r AS (SELECT v.id, s.d AS destination, round(sum(s.similarity), 9) AS score
      FROM v JOIN s ON s.c = v.city ANTI JOIN v seen ON seen.id = v.id AND seen.city = s.d GROUP BY ALL),
k AS (SELECT id, row_number() OVER (PARTITION BY id ORDER BY score DESC, destination) AS rank, destination, score
      FROM r WHERE score > 0)
SELECT * FROM k WHERE rank <= 5
"""


def conform_trips(trips: DataFrame) -> Loaded:
    """Trips with clean, typed columns, and the rows that cannot be read, unchanged, with the reason.

    Surrounding white space goes, empty text becomes null, cities and modes
    are in lower case.  Nulls are accepted; a distance that is no number and a
    year that is not four digits are not.
    """

    def text(name: str) -> Column:
        return F.nullif(strip(name), F.lit(""))

    bad_distance = text("distance").isNotNull() & ~is_readable_number("distance")
    bad_year = text("year").isNotNull() & ~F.col("year").rlike(YEAR_PATTERN)
    reason = F.concat_ws(", ", F.when(bad_distance, "unreadable distance"), F.when(bad_year, "unreadable year"))
    clean = trips.where(reason == "").select(
        text("id").alias("id"),
        *(F.lower(text(name)).alias(name) for name in ("source", "destination", "transport_mode")),
        read_number("distance").alias("distance"),
        F.when(text("year").isNotNull(), F.regexp_extract("year", YEAR_PATTERN, 1).cast("int")).alias("year"),
    )
    return Loaded(clean, trips.withColumn("reason", reason).where("reason != ''"))


def traveller_retention(trips: DataFrame) -> DataFrame:
    """Of the travellers with the same first year, how many travelled in each year since.

    The years of a traveller are few, so they are gathered per traveller in
    partial sets; no traveller's trips have to meet in one task.
    """
    readable = trips.where(F.col("id").isNotNull() & F.col("year").rlike(YEAR_PATTERN))
    year = F.regexp_extract("year", YEAR_PATTERN, 1).cast("int")
    years = readable.groupBy("id").agg(F.min(year).alias("first_year"), F.collect_set(year).alias("years"))
    since = F.transform("years", lambda year: year - F.col("first_year"))
    active = years.select("first_year", F.explode(since).alias("years_since"))
    counts = active.groupBy("first_year", "years_since").agg(F.count("*").alias("active_travellers"))
    sizes = counts.where("years_since = 0").select("first_year", F.col("active_travellers").alias("cohort_size"))
    return counts.join(sizes, "first_year").select(
        "*", (F.col("active_travellers") / F.col("cohort_size")).alias("retention")
    )


def visited_cities(trips: DataFrame) -> DataFrame:
    """Each traveller ``id`` once with every ``city`` visited, whatever its case."""
    known = trips.where(F.col("id").isNotNull() & F.col("destination").isNotNull())
    return known.select("id", F.lower(strip("destination")).alias("city")).distinct()


def city_similarities(visits: DataFrame) -> DataFrame:
    """``(city, other, similarity)``: people who visited both, over the geometric mean of those who visited each.

    All pairs of a traveller's cities count.  A traveller with very many
    cities is split: each part of them meets all of them in a task of its own.
    """
    parts = visits.groupBy("id").agg(F.ceil(F.count("*") / CITIES_AT_ONCE).cast("int").alias("parts"))
    dealt = visits.join(parts, "id")
    left = dealt.select("id", "city", F.pmod(F.xxhash64("city"), "parts").cast("int").alias("part"))
    right = dealt.select("id", F.col("city").alias("other"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    met = left.join(right, ["id", "part"]).where("city < other").groupBy("city", "other").agg(F.count("*").alias("both"))
    both = met.unionByName(met.select(F.col("other").alias("city"), F.col("city").alias("other"), "both"))
    people = visits.groupBy("city").agg(F.count("*").alias("people"))
    others = people.select(F.col("city").alias("other"), F.col("people").alias("other_people"))
    similarity = F.col("both") / F.sqrt(F.col("people") * F.col("other_people"))
    return both.join(people, "city").join(others, "other").select("city", "other", similarity.alias("similarity"))


def best_unvisited(visits: pa.Table, links: pa.Table, k: int) -> pa.Table:
    """Up to ``k`` cities of ``links`` with the highest score for each traveller of ``visits``, none of them visited.

    ``links`` are pairs ``(city, other, similarity)``.  Travellers are scored a
    few at a time, as many as have ``PAIRS_AT_ONCE`` pairs between them.
    """
    cities, others, ids = links["city"].unique(), links["other"].unique().sort(), visits["id"].unique()
    place = lambda values, known: pc.index_in(values, known).fill_null(-1).to_numpy().astype(np.int64)
    source = place(links["city"], cities)
    order = np.argsort(source, kind="stable")
    column, similarity = place(links["other"], others)[order], links["similarity"].to_numpy()[order]
    count = np.append(np.bincount(source, minlength=len(cities)), 0)  # the last is that of cities without a link
    start = np.cumsum(count) - count
    person = place(visits["id"], ids)
    order = np.argsort(person, kind="stable")
    person, city, known = person[order], place(visits["city"], cities)[order], place(visits["city"], others)[order]
    width = len(others)
    load = np.cumsum(np.maximum(np.bincount(person, count[city], len(ids)), width))
    begins = np.flatnonzero(np.diff(load // PAIRS_AT_ONCE, prepend=-1)) if width else []
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for begin, end in zip(begins, [*begins[1:], len(ids)]):
        rows = slice(*np.searchsorted(person, [begin, end]))
        who, n = person[rows] - begin, count[city[rows]]
        pair = np.repeat(start[city[rows]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        cell = np.repeat(who * width, n) + column[pair]
        scores = np.bincount(cell, similarity[pair], (end - begin) * width).reshape(-1, width).round(9)
        visited = known[rows] >= 0
        scores[who[visited], known[rows][visited]] = 0
        everyone = np.arange(end - begin)
        for _ in range(k):
            best = scores.argmax(axis=1)  # of equal scores the first city
            score = scores[everyone, best]
            scores[everyone, best] = 0
            found.append((everyone[score > 0] + begin, best[score > 0], score[score > 0]))
    who, best, score = map(np.concatenate, zip(*found))
    return pa.table({"id": ids.take(pa.array(who)), "destination": others.take(pa.array(best)), "score": score})


def destination_recommendations(trips: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """Up to ``k`` cities for each traveller that people with the same cities visit, best first.

    The score of a city adds up its similarity to each city the traveller
    knows.  Travellers are dealt to tasks, and so are the cities to recommend
    where they have very many pairs; each task finds the best cities of its
    travellers, and the best of these remain.
    """
    visits = cut_lineage(visited_cities(trips))
    links = cut_lineage(city_similarities(visits))
    groups = max(1, math.ceil(visits.count() / VISITS_AT_ONCE))
    parts = max(1, math.ceil(links.count() / PAIRS_AT_ONCE))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    people = visits.select("*", dealt("id", groups).alias("group"), every(parts).alias("part")).groupBy("group", "part")
    cities = links.select("*", every(groups).alias("group"), dealt("other", parts).alias("part")).groupBy("group", "part")
    scores = people.cogroup(cities).applyInArrow(
        lambda visits, links: best_unvisited(visits, links, k), "id string, destination string, score double"
    )
    return top_per_group(scores, ["id"], [F.desc("score"), F.asc("destination")], k, "rank").select(
        "id", "rank", "destination", "score"
    )


# Jobs over a folder of raw tables -------------------------------------------------------


def conform_trips_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean trips as ``trips_clean`` and the others as ``trips_rejected``; returns the clean ones.

    Both tables lie in ``output_dir``, by default a new folder for each run.
    """
    output_dir = output_dir or run_folder(spark, "conform_trips", tables_dir)
    loaded = conform_trips(Tables(spark, tables_dir).trips)
    finish(loaded.rejected, output_dir, "trips_rejected")
    return finish(loaded.accepted, output_dir, "trips_clean")


def traveller_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the travellers who first travelled in a year, how many travelled in each later year."""
    return traveller_retention(Tables(spark, tables_dir).trips)


def destination_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five cities for each traveller that people with the same cities visit."""
    return destination_recommendations(Tables(spark, tables_dir).trips)
