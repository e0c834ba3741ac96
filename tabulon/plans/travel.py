"""Travel reports over travellers, trips and fares.

Trips are the large table; travellers are a tenth of its size and fares are
one row per transport mode.  Two rules shape every plan:

* Travellers are joined on the trip's ``id`` as exact text (``'0123'`` does
  not match ``'123'``), and a traveller listed twice pairs twice.  Reports
  that end in sums first reduce the trips to one row per ``(id, ...)`` with a
  partial aggregate, so a frequent traveller is summed inside each task, and
  only the reduced rows meet the travellers in the join.  Summing the
  per-id sums over the join gives the same totals as pairing row by row.
* Fares join as any table: the planner broadcasts them when they are small,
  and the trips are then not shuffled for the fare.

People are grouped by name, so two ids with one name merge.  Distances and
fares are text read leniently as numbers; unreadable values are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numbers import read_number
from tabulon.functions.rules import age_band
from tabulon.operators.ranking import preview, top_per_group, top_rows
from tabulon.plans.common import finish
from tabulon.sources.tables import Tables

AIRPLANE = "airplane"

_NUM = "CASE WHEN regexp_matches({c}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') " \
       "THEN CAST(trim({c}, ' \t\n\r' || chr(11) || chr(12)) AS DOUBLE) END"
_DIST = _NUM.format(c="t.distance")
_COST = _NUM.format(c="f.cost_per_unit")
_AGE = _NUM.format(c="u.age")
_BAND = (f"CASE WHEN {_AGE} < 20 THEN 'BELOW 20' WHEN trunc({_AGE}) > 35 THEN 'ABOVE 35' "
         "ELSE 'BETWEEN 20 & 35' END")

# Reference SQL (DuckDB): trips per year.
TRIPS_PER_YEAR_SQL = 'SELECT year, count(*) AS "Count" FROM trips GROUP BY year'

# Reference SQL (DuckDB): distance per traveller name and year.
DISTANCE_PER_TRAVELLER_YEAR_SQL = f"""
SELECT u.name, t.year, sum({_DIST}) AS air_distance
FROM trips t JOIN travellers u ON t.id = u.id GROUP BY u.name, t.year
"""

# Reference SQL (DuckDB): the traveller with the longest total distance.
TOP_TRAVELLER_SQL = f"""
SELECT u.name, sum({_DIST}) AS air_distance
FROM trips t JOIN travellers u ON t.id = u.id GROUP BY u.name
ORDER BY air_distance DESC NULLS LAST, u.name NULLS FIRST LIMIT 1
"""

# Reference SQL (DuckDB): visits per destination.
DESTINATION_VISITS_SQL = """
SELECT destination, count(destination) AS visit_count FROM trips GROUP BY destination
ORDER BY visit_count DESC, destination NULLS FIRST
"""

# Reference SQL (DuckDB): the most visited destination.
TOP_DESTINATION_SQL = """
SELECT destination FROM trips GROUP BY destination
ORDER BY count(destination) DESC, destination NULLS FIRST LIMIT 1
"""

# Reference SQL (DuckDB): airplane revenue per route and year.
AIR_ROUTE_REVENUE_SQL = f"""
SELECT t.source, t.destination, t.year, sum({_DIST} * {_COST}) AS yearly_revenue
FROM trips t JOIN fares f ON f.transport_mode = 'airplane'
WHERE t.transport_mode = 'airplane'
GROUP BY t.source, t.destination, t.year
ORDER BY yearly_revenue DESC NULLS LAST, t.source NULLS FIRST, t.destination NULLS FIRST, t.year NULLS FIRST
"""

# Reference SQL (DuckDB): airplane revenue per route, source, destination and overall.
ROUTE_REVENUE_ROLLUP_SQL = f"""
SELECT CASE GROUPING(t.source, t.destination) WHEN 0 THEN 'route' WHEN 1 THEN 'source'
            WHEN 2 THEN 'destination' ELSE 'total' END AS level,
       t.source, t.destination, sum({_DIST} * {_COST}) AS revenue
FROM trips t JOIN fares f ON f.transport_mode = 'airplane'
WHERE t.transport_mode = 'airplane'
GROUP BY GROUPING SETS ((t.source, t.destination), (t.source), (t.destination), ())
"""

# Reference SQL (DuckDB): airplane spend per traveller name and year.
TRAVELLER_AIR_SPEND_SQL = f"""
SELECT u.name, t.year, sum({_DIST} * {_COST}) AS total_expense
FROM trips t JOIN travellers u ON t.id = u.id JOIN fares f ON f.transport_mode = 'airplane'
WHERE t.transport_mode = 'airplane'
GROUP BY u.name, t.year
ORDER BY total_expense DESC NULLS LAST, u.name NULLS FIRST, t.year NULLS FIRST
"""

# Reference SQL (DuckDB): distance per year and age band.
AGE_GROUP_DISTANCE_SQL = f"""
SELECT t.year, {_BAND} AS age_group, sum({_DIST}) AS travelled_distance
FROM trips t JOIN travellers u ON t.id = u.id GROUP BY ALL
ORDER BY t.year NULLS FIRST, travelled_distance DESC NULLS LAST, age_group
"""

# Reference SQL (DuckDB): every trip with its traveller and fare.
PRICED_TRAVELLER_TRIPS_SQL = f"""
SELECT u.id, u.name, u.age, t.source, t.destination, t.transport_mode, t.year,
       {_DIST} AS distance_value, {_COST} AS cost_value, {_DIST} * {_COST} AS trip_cost
FROM trips t JOIN travellers u ON t.id = u.id JOIN fares f ON t.transport_mode = f.transport_mode
"""

# Reference SQL (DuckDB): age band of every traveller row.
TRAVELLER_AGE_GROUPS_SQL = f"SELECT u.id, u.name, u.age, {_BAND} AS age_group FROM travellers u"

# Reference SQL (DuckDB): the best airplane route of each year.
BEST_AIR_ROUTE_PER_YEAR_SQL = f"""
WITH r AS ({AIR_ROUTE_REVENUE_SQL.split('ORDER BY')[0]}),
k AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY yearly_revenue DESC,
                 source NULLS FIRST, destination NULLS FIRST) AS rn
      FROM r WHERE yearly_revenue IS NOT NULL)
SELECT year, source, destination, yearly_revenue FROM k WHERE rn = 1
"""

# Reference SQL (DuckDB): the age band with the longest distance per year.
TOP_AGE_GROUP_PER_YEAR_SQL = f"""
WITH r AS ({AGE_GROUP_DISTANCE_SQL.split('ORDER BY')[0]}),
k AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY travelled_distance DESC, age_group) AS rn
      FROM r WHERE travelled_distance IS NOT NULL)
SELECT year, age_group, travelled_distance FROM k WHERE rn = 1
"""

# Reference SQL (DuckDB): distinct airplane travellers per year.
AIR_TRAVELLERS_PER_YEAR_SQL = """
SELECT year, count(DISTINCT id) AS traveller_count FROM trips WHERE transport_mode = 'airplane' GROUP BY year
"""

# Reference SQL (DuckDB): airplane distance per traveller name and year.
AIR_DISTANCE_PER_TRAVELLER_YEAR_SQL = f"""
SELECT u.name, t.year, sum({_DIST}) AS air_distance
FROM trips t JOIN travellers u ON t.id = u.id WHERE t.transport_mode = 'airplane' GROUP BY u.name, t.year
"""

# Reference SQL (DuckDB): trips, distance and airplane trips per traveller name and year.
TRAVELLER_YEARLY_SUMMARY_SQL = f"""
SELECT u.name, t.year, count(*) AS trip_count, sum({_DIST}) AS total_distance,
       count(*) FILTER (WHERE t.transport_mode = 'airplane') AS air_trip_count
FROM trips t JOIN travellers u ON t.id = u.id GROUP BY u.name, t.year
"""

# Reference SQL (DuckDB): trips and distance per route and mode.
ROUTE_POPULARITY_SQL = f"""
SELECT source, destination, transport_mode, count(*) AS trip_count, sum({_NUM.format(c='distance')}) AS total_distance
FROM trips GROUP BY ALL
"""

# Reference SQL (DuckDB): trips whose mode has no fare.
UNPRICED_TRIPS_SQL = """
SELECT transport_mode, count(*) AS trip_count FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM fares f WHERE f.transport_mode = t.transport_mode)
GROUP BY transport_mode
"""

# Reference SQL (DuckDB): trips of unknown travellers.
ORPHAN_TRIPS_SQL = """
SELECT id, count(*) AS trip_count FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM travellers u WHERE u.id = t.id)
GROUP BY id
"""

# Reference SQL (DuckDB): names held by several ids.
NAMESAKE_TRAVELLERS_SQL = """
SELECT name, count(DISTINCT id) AS id_count, list_sort(list(DISTINCT id)) AS ids
FROM travellers WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT id) >= 2
"""

# Reference SQL (DuckDB): the first 20 trips in a total order.
PREVIEW_TRIPS_SQL = """
SELECT * FROM trips
ORDER BY id NULLS FIRST, source NULLS FIRST, destination NULLS FIRST, transport_mode NULLS FIRST,
         distance NULLS FIRST, year NULLS FIRST
LIMIT 20
"""


def distance(c: str = "distance") -> Column:
    return read_number(c)


def airplane_fares(fares: DataFrame) -> DataFrame:
    """The airplane fare rows as ``cost`` (a second airplane row would count every trip twice)."""
    return fares.where(F.col("transport_mode") == AIRPLANE).select(
        "transport_mode", read_number("cost_per_unit").alias("cost")
    )


def air_trips_priced(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Airplane trips, each paired with every airplane fare row, with ``revenue`` = distance x fare."""
    air = trips.where(F.col("transport_mode") == AIRPLANE)
    return air.join(airplane_fares(fares), "transport_mode").withColumn(
        "revenue", distance() * F.col("cost")
    )


def _by_traveller(per_id: DataFrame, travellers: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """Join per-id partial results to travellers and finish the sums per ``keys``."""
    return per_id.join(travellers.select("id", "name", "age"), "id").groupBy(*keys).agg(
        *[c.alias(n) for n, c in sums.items()]
    )


def trips_per_year(trips: DataFrame) -> DataFrame:
    """Trips per year value as stored, over all transport modes (``year, Count``)."""
    return trips.groupBy("year").agg(F.count(F.lit(1)).alias("Count"))


def distance_per_traveller_year(travellers: DataFrame, trips: DataFrame, mode: str | None = None) -> DataFrame:
    """Distance per traveller name and year (``name, year, air_distance``).

    Over all modes by default, or over one ``mode`` (for example airplane).
    """
    if mode is not None:
        trips = trips.where(F.col("transport_mode") == mode)
    per_id = trips.groupBy("id", "year").agg(F.sum(distance()).alias("d"))
    return _by_traveller(per_id, travellers, ["name", "year"], {"air_distance": F.sum("d")})


def top_traveller(travellers: DataFrame, trips: DataFrame) -> DataFrame:
    """The name with the largest total distance; ties go to the smaller name (null first)."""
    per_id = trips.groupBy("id").agg(F.sum(distance()).alias("d"))
    totals = _by_traveller(per_id, travellers, ["name"], {"air_distance": F.sum("d")})
    return top_rows(totals, [F.desc_nulls_last("air_distance"), F.asc_nulls_first("name")])


def destination_visits(trips: DataFrame) -> DataFrame:
    """Trips per destination, most visited first; a null destination counts 0."""
    return (
        trips.groupBy("destination")
        .agg(F.count("destination").alias("visit_count"))
        .orderBy(F.desc("visit_count"), F.asc_nulls_first("destination"))
    )


def top_destination(trips: DataFrame) -> DataFrame:
    """The most visited destination; ties go to the smaller name."""
    visits = trips.groupBy("destination").agg(F.count("destination").alias("visit_count"))
    return top_rows(visits, [F.desc("visit_count"), F.asc_nulls_first("destination")]).select("destination")


def route_revenue(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Airplane revenue per directed route and year, unordered."""
    return air_trips_priced(trips, fares).groupBy("source", "destination", "year").agg(
        F.sum("revenue").alias("yearly_revenue")
    )


def air_route_revenue(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Airplane revenue per directed route and year, every route, highest first."""
    return route_revenue(trips, fares).orderBy(
        F.desc_nulls_last("yearly_revenue"),
        F.asc_nulls_first("source"), F.asc_nulls_first("destination"), F.asc_nulls_first("year"),
    )


def route_revenue_rollup(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Airplane revenue per route, per source city, per destination city and overall.

    One aggregate with grouping sets (one scan, one shuffle).  ``level`` names
    the grouping: ``route``, ``source``, ``destination`` or ``total``; keys
    not in a level are null.
    """
    priced = air_trips_priced(trips, fares)
    sets = priced.groupingSets(
        [["source", "destination"], ["source"], ["destination"], []], "source", "destination"
    ).agg(F.sum("revenue").alias("revenue"), F.grouping_id().alias("gid"))
    level = (
        F.when(F.col("gid") == 0, F.lit("route"))
        .when(F.col("gid") == 1, F.lit("source"))
        .when(F.col("gid") == 2, F.lit("destination"))
        .otherwise(F.lit("total"))
    )
    return sets.select(level.alias("level"), "source", "destination", "revenue")


def traveller_air_spend(travellers: DataFrame, trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Airplane spend per traveller name and year, highest first."""
    per_id = air_trips_priced(trips, fares).groupBy("id", "year").agg(F.sum("revenue").alias("r"))
    return _by_traveller(per_id, travellers, ["name", "year"], {"total_expense": F.sum("r")}).orderBy(
        F.desc_nulls_last("total_expense"), F.asc_nulls_first("name"), F.asc_nulls_first("year")
    )


def age_group_totals(travellers: DataFrame, trips: DataFrame) -> DataFrame:
    """Distance per year and traveller age band, unordered."""
    per_id = trips.groupBy("id", "year").agg(F.sum(distance()).alias("d"))
    return (
        per_id.join(travellers.select("id", age_band("age").alias("age_group")), "id")
        .groupBy("year", "age_group")
        .agg(F.sum("d").alias("travelled_distance"))
    )


def age_group_distance(travellers: DataFrame, trips: DataFrame) -> DataFrame:
    """Distance per year and age band; by year, then longest first, then band."""
    return age_group_totals(travellers, trips).orderBy(
        F.asc_nulls_first("year"), F.desc_nulls_last("travelled_distance"), F.asc("age_group")
    )


def priced_traveller_trips(travellers: DataFrame, trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Every trip with each matching traveller row and fare row, and its cost."""
    fare = fares.select("transport_mode", read_number("cost_per_unit").alias("cost_value"))
    priced = trips.join(fare, "transport_mode")
    return priced.join(travellers.select("id", "name", "age"), "id").select(
        "id", "name", "age", "source", "destination", "transport_mode", "year",
        distance().alias("distance_value"),
        "cost_value",
        (distance() * F.col("cost_value")).alias("trip_cost"),
    )


def traveller_age_groups(travellers: DataFrame) -> DataFrame:
    """Every traveller row with its age band."""
    return travellers.select("id", "name", "age", age_band("age").alias("age_group"))


def best_air_route_per_year(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Per year, the airplane route with the largest revenue; ties go to the smaller route."""
    revenue = route_revenue(trips, fares).where(F.col("yearly_revenue").isNotNull())
    best = top_per_group(
        revenue, ["year"],
        [F.desc("yearly_revenue"), F.asc_nulls_first("source"), F.asc_nulls_first("destination")],
    )
    return best.select("year", "source", "destination", "yearly_revenue")


def top_age_group_per_year(travellers: DataFrame, trips: DataFrame) -> DataFrame:
    """Per year, the age band with the longest total distance; ties go to the smaller band name."""
    totals = age_group_totals(travellers, trips).where(F.col("travelled_distance").isNotNull())
    best = top_per_group(totals, ["year"], [F.desc("travelled_distance"), F.asc("age_group")])
    return best.select("year", "age_group", "travelled_distance")


def air_travellers_per_year(trips: DataFrame) -> DataFrame:
    """Distinct travellers with an airplane trip, per year (deduplicated per (year, id) first)."""
    pairs = trips.where(F.col("transport_mode") == AIRPLANE).select("year", "id").distinct()
    return pairs.groupBy("year").agg(F.count("id").alias("traveller_count"))


def traveller_yearly_summary(travellers: DataFrame, trips: DataFrame) -> DataFrame:
    """Per traveller name and year: trips, total distance and airplane trips."""
    per_id = trips.groupBy("id", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(distance()).alias("d"),
        F.count(F.when(F.col("transport_mode") == AIRPLANE, 1)).alias("a"),
    )
    return _by_traveller(per_id, travellers, ["name", "year"], {
        "trip_count": F.sum("n").cast("bigint"),
        "total_distance": F.sum("d"),
        "air_trip_count": F.sum("a").cast("bigint"),
    })


def route_popularity(trips: DataFrame) -> DataFrame:
    """Trips and total distance per directed route and mode."""
    return trips.groupBy("source", "destination", "transport_mode").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(distance()).alias("total_distance")
    )


def unpriced_trips(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Trips whose mode has no fare row (exact text; a null mode never has one), per mode."""
    per_mode = trips.groupBy("transport_mode").agg(F.count(F.lit(1)).alias("trip_count"))
    return per_mode.join(fares.select("transport_mode"), "transport_mode", "left_anti")


def orphan_trips(travellers: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips whose id is not a traveller id (exact text; a null id never is), per id."""
    per_id = trips.groupBy("id").agg(F.count(F.lit(1)).alias("trip_count"))
    return per_id.join(travellers.select("id"), "id", "left_anti")


def namesake_travellers(travellers: DataFrame) -> DataFrame:
    """Names held by two or more distinct ids, with the ids sorted.

    The (name, id) pairs are deduplicated with a shuffle before the ids of
    a name are gathered, so repeated rows never reach the list.
    """
    pairs = travellers.where(F.col("name").isNotNull()).select("name", "id").distinct()
    return (
        pairs.groupBy("name")
        .agg(F.count(F.lit(1)).alias("id_count"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("id_count") >= 2)
    )


def preview_trips(trips: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` trips in a total order over all six columns, nulls first."""
    return preview(trips, n)


def travel_reports(travellers: DataFrame, trips: DataFrame, fares: DataFrame) -> DataFrame:
    """The eight travel reports as one tagged table.

    Columns: ``report``, the report's keys (``year``, ``name``, ``source``,
    ``destination``, ``age_group``; null where a report has no such key) and
    ``metric`` (the count, distance or revenue).  The shared scans and
    aggregates are planned once: Spark reuses identical shuffle stages.
    """
    keys = ["year", "name", "source", "destination", "age_group"]

    def tag(df: DataFrame, report: str, metric: str) -> DataFrame:
        cols = [F.col(k) if k in df.columns else F.lit(None).cast("string").alias(k) for k in keys]
        return df.select(F.lit(report).alias("report"), *cols, F.col(metric).cast("double").alias("metric"))

    dest = trips.groupBy("destination").agg(F.count("destination").alias("visit_count"))
    return (
        tag(trips_per_year(trips), "trips_per_year", "Count")
        .unionByName(tag(distance_per_traveller_year(travellers, trips), "distance_per_traveller_year",
                         "air_distance"))
        .unionByName(tag(top_traveller(travellers, trips), "top_traveller", "air_distance"))
        .unionByName(tag(dest, "destination_visits", "visit_count"))
        .unionByName(tag(top_destination(trips).join(dest, "destination"), "top_destination",
                         "visit_count"))
        .unionByName(tag(route_revenue(trips, fares), "air_route_revenue", "yearly_revenue"))
        .unionByName(tag(
            traveller_air_spend(travellers, trips, fares).select("name", "year", "total_expense"),
            "traveller_air_spend", "total_expense"))
        .unionByName(tag(age_group_totals(travellers, trips), "age_group_distance",
                         "travelled_distance"))
    )


# Jobs over a folder of raw tables -------------------------------------------------------


def travel_reports_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """All eight travel reports in one job; with ``output_dir`` each is also written as its own table."""
    t = Tables(spark, tables_dir)
    travellers, trips, fares = t.travellers, t.trips, t.fares
    if output_dir is not None:
        finish(trips_per_year(trips), output_dir, "trips_per_year")
        finish(distance_per_traveller_year(travellers, trips), output_dir, "distance_per_traveller_year")
        finish(top_traveller(travellers, trips), output_dir, "top_traveller")
        finish(destination_visits(trips), output_dir, "destination_visits")
        finish(top_destination(trips), output_dir, "top_destination")
        finish(air_route_revenue(trips, fares), output_dir, "air_route_revenue")
        finish(traveller_air_spend(travellers, trips, fares), output_dir, "traveller_air_spend")
        finish(age_group_distance(travellers, trips), output_dir, "age_group_distance")
    return travel_reports(travellers, trips, fares)


def trips_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per year value as stored, over all transport modes (``year, Count``)."""
    return trips_per_year(Tables(spark, tables_dir).trips)


def distance_per_traveller_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance per traveller name and year (``name, year, air_distance``)."""
    t = Tables(spark, tables_dir)
    return distance_per_traveller_year(t.travellers, t.trips)


def top_traveller_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name with the largest total distance; ties go to the smaller name (null first)."""
    t = Tables(spark, tables_dir)
    return top_traveller(t.travellers, t.trips)


def destination_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per destination, most visited first; a null destination counts 0."""
    return destination_visits(Tables(spark, tables_dir).trips)


def top_destination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most visited destination; ties go to the smaller name."""
    return top_destination(Tables(spark, tables_dir).trips)


def air_route_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airplane revenue per directed route and year, every route, highest first."""
    t = Tables(spark, tables_dir)
    return air_route_revenue(t.trips, t.fares)


def route_revenue_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airplane revenue per route, per source city, per destination city and overall."""
    t = Tables(spark, tables_dir)
    return route_revenue_rollup(t.trips, t.fares)


def traveller_air_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airplane spend per traveller name and year, highest first."""
    t = Tables(spark, tables_dir)
    return traveller_air_spend(t.travellers, t.trips, t.fares)


def age_group_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance per year and age band; by year, then longest first, then band."""
    t = Tables(spark, tables_dir)
    return age_group_distance(t.travellers, t.trips)


def priced_traveller_trips_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every trip priced and attached to its traveller; with ``output_dir`` written as ``priced_trips``."""
    t = Tables(spark, tables_dir)
    return finish(priced_traveller_trips(t.travellers, t.trips, t.fares), output_dir, "priced_trips")


def traveller_age_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every traveller row with its age band."""
    return traveller_age_groups(Tables(spark, tables_dir).travellers)


def best_air_route_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the airplane route with the largest revenue; ties go to the smaller route."""
    t = Tables(spark, tables_dir)
    return best_air_route_per_year(t.trips, t.fares)


def top_age_group_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the age band with the longest total distance; ties go to the smaller band name."""
    t = Tables(spark, tables_dir)
    return top_age_group_per_year(t.travellers, t.trips)


def air_travellers_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct travellers with an airplane trip, per year (deduplicated per (year, id) first)."""
    return air_travellers_per_year(Tables(spark, tables_dir).trips)


def air_distance_per_traveller_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance per traveller name and year (``name, year, air_distance``)."""
    t = Tables(spark, tables_dir)
    return distance_per_traveller_year(t.travellers, t.trips, AIRPLANE)


def traveller_yearly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per traveller name and year: trips, total distance and airplane trips."""
    t = Tables(spark, tables_dir)
    return traveller_yearly_summary(t.travellers, t.trips)


def route_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and total distance per directed route and mode."""
    return route_popularity(Tables(spark, tables_dir).trips)


def unpriced_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose mode has no fare row (exact text; a null mode never has one), per mode."""
    t = Tables(spark, tables_dir)
    return unpriced_trips(t.trips, t.fares)


def orphan_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose id is not a traveller id (exact text; a null id never is), per id."""
    t = Tables(spark, tables_dir)
    return orphan_trips(t.travellers, t.trips)


def namesake_travellers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names held by two or more distinct ids, with the ids sorted."""
    return namesake_travellers(Tables(spark, tables_dir).travellers)


def preview_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ``n`` trips in a total order over all six columns, nulls first."""
    return preview_trips(Tables(spark, tables_dir).trips)
