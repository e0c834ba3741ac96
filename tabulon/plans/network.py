"""The trip network: cities as nodes and travelled routes as edges.

Reachability, city ranks and connected clusters are computed by the round
based operators of ``tabulon.operators.graph``.  The edge tables are first
reduced to one row per distinct route (with its trip count as weight), so
every round works on routes, not on trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.graph import connected_components, shortest_hops, weighted_rank
from tabulon.sources.tables import Tables


def route_edges(trips: DataFrame) -> DataFrame:
    """Distinct directed routes between two different non-null cities, with their trip counts."""
    return (
        trips.where(F.col("source").isNotNull() & F.col("destination").isNotNull()
                    & (F.col("source") != F.col("destination")))
        .groupBy(F.col("source").alias("src"), F.col("destination").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def cities(trips: DataFrame) -> DataFrame:
    """Every non-null source or destination, once (column ``node``)."""
    return (
        trips.select(F.col("source").alias("node"))
        .unionByName(trips.select(F.col("destination").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )


def route_reachability(trips: DataFrame) -> DataFrame:
    """Every ordered pair of different cities joined by a chain of routes, with the fewest legs."""
    return shortest_hops(route_edges(trips).select("src", "dst"))


def destination_rank(trips: DataFrame) -> DataFrame:
    """City importance: the stationary rank of a walk along routes weighted by their trips."""
    ranks = weighted_rank(route_edges(trips), cities(trips))
    return ranks.select(F.col("node").alias("city"), "rank")


def city_components(trips: DataFrame) -> DataFrame:
    """Clusters of cities joined by any route, ignoring direction, named by their smallest city."""
    edges = trips.select(F.col("source").alias("src"), F.col("destination").alias("dst"))
    labels = connected_components(edges, cities(trips))
    return labels.select(F.col("node").alias("city"), F.col("label").alias("component"))


# Jobs over a folder of raw tables -------------------------------------------------------


def route_reachability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of different cities joined by a chain of routes, with the fewest legs."""
    return route_reachability(Tables(spark, tables_dir).trips)


def destination_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City importance: the stationary rank of a walk along routes weighted by their trips."""
    return destination_rank(Tables(spark, tables_dir).trips)


def city_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of cities joined by any route, ignoring direction, named by their smallest city."""
    return city_components(Tables(spark, tables_dir).trips)
