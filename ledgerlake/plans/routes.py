"""City distances and greedy trip routing.

The labelled distance matrix (CSV: a header of column cities, then one line
per row city) becomes an edge table ``(src, dst, km)``. A greedy walk always goes
on to the nearest city that it hasn't visited, so where a trip wants to go only
decides where its walk ends. One tour through all cities is therefore folded for
each city, over a map of every city's sorted neighbours, and a trip takes the
part of its origin's tour up to its destination.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.feeds import feed_lines, split_records


def matrix_to_edges(lines: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Edges of a labelled square matrix given as CSV lines (header first)."""
    fields = lines.select("file_name", "line_no", F.split(F.col("line"), ",", -1).alias("f"))
    header = (fields.where(F.col("line_no") == 1)
              .select("file_name", F.posexplode("f").alias("pos", "dst")).where(F.col("pos") > 0))
    body = (fields.where(F.col("line_no") > 1)
            .select("file_name", F.col("f")[0].alias("src"), F.posexplode("f").alias("pos", "raw"))
            .where(F.col("pos") > 0))
    edges = (body.join(header, ["file_name", "pos"])
             .select(F.trim("src").alias("src"), F.trim("dst").alias("dst"),
                     F.trim("raw").try_cast("double").alias("km"))
             .where(F.col("src") != F.col("dst")))
    if exclude:
        edges = edges.where(~F.col("src").isin(list(exclude)) & ~F.col("dst").isin(list(exclude)))
    return edges


def distance_edges(spark: SparkSession, source: str, exclude: Sequence[str] = ()) -> DataFrame:
    """The city distance matrix as an edge table, without excluded cities."""
    return matrix_to_edges(feed_lines(spark, source, "distances"), exclude)


def greedy_tours(edges: DataFrame) -> DataFrame:
    """Per city ``origin``: the greedy walk from there, as ``tour`` of (city, km from the origin).

    Each stop is the nearest city not visited yet; of equally near ones, the
    name that sorts first. The tour ends where no such city is left.
    """
    known = edges.where(F.col("km").isNotNull())
    neighbours = known.groupBy("src").agg(F.array_sort(F.collect_list(F.struct("km", "dst"))).alias("next"))
    # One matrix row for each city: the map is as large as the matrix.
    network = neighbours.agg(F.map_from_entries(F.collect_list(F.struct("src", "next"))).alias("network"))
    cities = edges.select(F.explode(F.array("src", "dst")).alias("origin")).distinct()

    def go_on(tour: Column, _: Column) -> Column:
        here = F.element_at(tour, -1)
        unvisited = F.filter(F.try_element_at("network", here["city"]), lambda n: ~F.exists(tour, lambda stop: stop["city"] == n["dst"]))
        nearest = F.try_element_at(unvisited, F.lit(1))
        stop = F.struct(nearest["dst"].alias("city"), (here["km"] + nearest["km"]).alias("km"))
        return F.when(nearest.isNull(), tour).otherwise(F.concat(tour, F.array(stop)))

    start = F.array(F.struct(F.col("origin").alias("city"), F.lit(0.0).alias("km")))
    # A tour leaves each city once at most.
    return cities.withColumn("network", network.scalar()).select("origin", F.aggregate(F.map_keys("network"), start, go_on).alias("tour"))


def route_trips(trips: DataFrame, edges: DataFrame) -> DataFrame:
    """Greedy nearest-unvisited routes for trips ``(line_id, origin, destination)``.

    Status is 'ok', 'unknown_city' (an endpoint is not in the matrix) or
    'no_route' (the walk ends before it reaches the destination).
    """
    tours = greedy_tours(edges)
    ends = tours.select(F.col("origin").alias("destination"), F.lit(True).alias("_known"))
    last = F.array_position(F.transform("tour", lambda stop: stop["city"]), F.col("destination")).cast("int")
    routed = trips.join(tours, "origin", "left").join(ends, "destination", "left").withColumn("_last", last)
    taken = F.slice("tour", F.lit(1), F.col("_last"))
    ok = F.col("_last") > 0
    return routed.select(
        "line_id", "origin", "destination", F.when(ok, F.transform(taken, lambda stop: stop["city"])).alias("path"),
        F.when(ok, F.try_element_at(taken, F.lit(-1))["km"]).alias("km"),
        F.when(F.col("tour").isNull() | F.col("_known").isNull(), "unknown_city").when(ok, "ok").otherwise("no_route").alias("status"))


def trips(spark: SparkSession, source: str) -> DataFrame:
    rows = split_records(feed_lines(spark, source, "trips"), ",", ("origin", "destination"), header=True)
    return rows.select("line_id", F.trim("origin").alias("origin"), F.trim("destination").alias("destination"))


def greedy_routes(spark: SparkSession, source: str) -> DataFrame:
    """Every trip routed greedily through the nearest unvisited city."""
    return route_trips(trips(spark, source), distance_edges(spark, source))


DISTANCE_EDGES_SQL = """
WITH l AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM text_feeds WHERE feed = 'distances'),
h AS (SELECT file_name, unnest(f) AS dst, generate_subscripts(f, 1) AS pos FROM l WHERE line_no = 1),
b AS (SELECT file_name, f[1] AS src, unnest(f) AS raw, generate_subscripts(f, 1) AS pos FROM l WHERE line_no > 1)
SELECT trim(b.src) AS src, trim(h.dst) AS dst, TRY_CAST(trim(b.raw) AS DOUBLE) AS km
FROM b JOIN h USING (file_name, pos) WHERE b.pos > 1 AND trim(b.src) <> trim(h.dst)"""
