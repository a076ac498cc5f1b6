"""Nearest sensors of every sensor, searched in cubes that hold few places each.

Places lie on the unit sphere in space, so neither the date line nor the poles are special. Cubes with many
places are divided again and again; what is left are the leaves. Every place is compared with its own
leaf, and then with those other leaves that may hold something nearer than what it found there.
Sensors at one place are represented by the first few ids, all that any ranking can need.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebay.functions import event_ts, haversine_m
from pulsebay.session import run_folder
from pulsebay.sources.sinks import materialise

#: Cubes of level l have an edge of 2 / 4**l Earth radii; those of the last one, about 20 centimetres.
LEVELS = 13
#: A cube with more places is divided, if it isn't of the last level.
LEAF_PLACES = 512


def sensor_places(readings: DataFrame) -> DataFrame:
    """``sensor_id``, ``lon`` and ``lat`` of each sensor's latest reading with a readable time and a valid location."""
    lon, lat = (F.get("location.coordinates", F.lit(i)) for i in (0, 1))
    located = (readings.select("sensor_id", event_ts("timestamp").alias("ts"), "timestamp", lon.alias("lon"), lat.alias("lat"))
               .where("ts is not null and lon between -180 and 180 and lat between -90 and 90"))
    latest = F.max_by(F.struct("lon", "lat"), F.struct("ts", "timestamp")).alias("place")
    return located.groupBy("sensor_id").agg(latest).select("sensor_id", "place.*")


def _edge(level: Column) -> Column:
    return F.lit(2.0) / F.pow(F.lit(4.0), level)


def _cube(level: Column, reach: Column | float = 0.0, sides: tuple[int, ...] = (0, 0, 0)) -> Column:
    """The cube of a level that holds the point ``x, y, z``, moved by ``reach`` along the axes as ``sides`` tell."""
    last = F.pow(F.lit(4.0), level).cast("long") - 1
    return F.struct(level.cast("int").alias("level"), *[
        F.greatest(F.least(F.floor((F.col(c) + side * reach + 1) / _edge(level)), last), F.lit(0).cast("long")).alias(c)
        for c, side in zip("xyz", sides, strict=True)])


def _cubes_above(cube: Column) -> Column:
    """A cube and all larger ones that hold it."""
    return F.transform(F.sequence(F.lit(0), cube["level"]), lambda level: F.struct(
        level.alias("level"), *[F.floor(cube[c] / F.pow(F.lit(4.0), cube["level"] - level)).alias(c) for c in "xyz"]))


def _away(cube: Column) -> Column:
    """How far the point ``x, y, z`` is from a cube."""
    edge = _edge(cube["level"])
    sides = [F.greatest(cube[c] * edge - 1 - F.col(c), F.col(c) - cube[c] * edge + 1 - edge, F.lit(0.0)) for c in "xyz"]
    return F.sqrt(sum((side * side for side in sides), F.lit(0.0)))


def _leaves(points: DataFrame, most: int) -> DataFrame:
    """``points`` with their ``leaf``: the largest cube of theirs that holds at most ``most`` points."""
    filed = points.select("lon", "lat", F.explode(_cubes_above(_cube(F.lit(LEVELS)))).alias("cube"))
    crowded = filed.groupBy("cube").count().where(F.col("count") > most).select("cube")
    level = filed.join(crowded, "cube").groupBy("lon", "lat").agg((F.max("cube.level") + 1).alias("level"))
    return (points.join(level, ["lon", "lat"], "left")
            .withColumn("leaf", _cube(F.least(F.coalesce("level", F.lit(0)), F.lit(LEVELS)))).drop("level"))


def _search(points: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest points in the ``leaf`` named by each row of ``asked``: ``lon``, ``lat``, ``to_lon``,
    ``to_lat``, ``ids`` and the distance ``away`` in Earth radii, straight through space."""
    def nearest(there: pa.Table, here: pa.Table) -> pa.Table:
        there = there.sort_by("first")  # equal distances go to the smaller id
        lon, lat, own_lon, own_lat = (t.column(c).to_numpy() for t, c in (
            (there, "lon"), (there, "lat"), (here, "own_lon"), (here, "own_lat")))
        step, found = max(1, 1_000_000 // max(1, len(lon))), [np.zeros((0, 2))]
        most = min(count, len(lon))
        for start in range(0, len(own_lon) if most else 0, step):
            x, y = own_lon[start:start + step, None], own_lat[start:start + step, None]
            square = (np.sin(np.radians(lat - y) / 2) ** 2
                      + np.cos(np.radians(y)) * np.cos(np.radians(lat)) * np.sin(np.radians(lon - x) / 2) ** 2)
            best = np.argsort(square, axis=1, kind="stable")[:, :most]
            found.append(np.column_stack([best.ravel(), 2 * np.sqrt(np.take_along_axis(square, best, 1)).ravel()]))
        best, away = np.concatenate(found).T
        near = there.select(["lon", "lat", "ids"]).take(pa.array(best.astype(np.int64)))
        own = np.repeat(np.arange(len(own_lon)), most)
        return pa.Table.from_arrays([pa.array(own_lon[own]), pa.array(own_lat[own]), *near.columns, pa.array(away)],
                                    ["lon", "lat", "to_lon", "to_lat", "ids", "away"])

    key = F.col("leaf").cast("string").alias("leaf")
    there = points.select(key, "lon", "lat", "ids", F.get("ids", F.lit(0)).alias("first"))
    return (there.groupBy("leaf").cogroup(asked.select(key, F.col("lon").alias("own_lon"), F.col("lat").alias("own_lat")).groupBy("leaf"))
            .applyInArrow(nearest, "lon double, lat double, to_lon double, to_lat double, ids array<string>, away double"))


def _visits(points: DataFrame, within: DataFrame, n: int) -> DataFrame:
    """Other leaves that may hold one of the ``n`` nearest of a point: ``lon``, ``lat``, ``leaf``."""
    known = within.groupBy("lon", "lat").agg(F.when(F.count("*") > n, F.max("away")).alias("reach"))
    # A leaf's larger cube holds enough points for all, none further than its diagonal.
    reach = F.coalesce("reach", _edge(F.col("leaf.level") - 1) * 3 ** 0.5) * (1 + 1e-6) + 1e-9
    leaving = (points.join(known, ["lon", "lat"]).where("leaf.level > 0").withColumn("reach", reach)
               .where(F.greatest(*[F.abs((F.col(c) + 1) / _edge(F.col("leaf.level")) - F.col(f"leaf.{c}") - 0.5) for c in "xyz"])
                      + F.col("reach") / _edge(F.col("leaf.level")) > 0.5))
    # At this level, the reach touches two cubes along each axis at most.
    level = F.greatest(F.least(F.floor(-F.log("reach") / F.log(F.lit(4.0))), F.lit(LEVELS)), F.lit(0)).cast("int")
    touched = F.array_distinct(F.array(*[_cube(F.col("level"), F.col("reach"), sides) for sides in product((-1, 1), repeat=3)]))
    asked = (leaving.withColumn("level", level).withColumn("touched", touched)
             .withColumn("cube", F.explode(F.array_distinct(F.flatten(F.transform("touched", _cubes_above)))))
             .select("lon", "lat", "x", "y", "z", "reach", "level", "cube", F.col("leaf").alias("own")))
    leaves = points.select("leaf").distinct().select("leaf", F.explode(_cubes_above(F.col("leaf"))).alias("cube"))
    return (asked.join(leaves, "cube").where((F.col("cube.level") == F.col("level")) | (F.col("cube") == F.col("leaf")))
            .where((F.col("leaf") != F.col("own")) & (_away(F.col("leaf")) <= F.col("reach"))).select("lon", "lat", "leaf"))


def nearest_sensors(places: DataFrame, n: int = 5) -> DataFrame:
    """``sensor_id``, ``rank``, ``neighbour_id`` and ``distance_m`` of the ``n`` nearest other sensors of each sensor
    in ``places`` (``sensor_id``, ``lon``, ``lat``); fewer if there are fewer. Ties go to the smaller id."""
    spark = places.sparkSession
    here = Window.partitionBy("lon", "lat").orderBy("sensor_id")
    first = (places.where("sensor_id is not null").withColumn("_at", F.row_number().over(here)).where(F.col("_at") <= n + 1)
             .groupBy("lon", "lat").agg(F.array_sort(F.collect_list("sensor_id")).alias("ids")))
    lon, lat = F.radians("lon"), F.radians("lat")
    points = first.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    points = materialise(_leaves(points, max(LEAF_PLACES, n)), run_folder(spark, "sensor_leaves"))
    # One more than asked for, as a sensor finds itself.
    within = materialise(_search(points, points, n + 1), run_folder(spark, "sensors_within_leaves"))
    found = within.unionByName(_search(points, _visits(points, within, n), n + 1))
    distance = haversine_m(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat")).alias("distance_m")
    near = (found.select("lon", "lat", distance, F.explode("ids").alias("neighbour_id"))
            .groupBy("lon", "lat").agg(F.array_sort(F.collect_list(F.struct("distance_m", "neighbour_id"))).alias("near")))
    others = F.slice(F.filter("near", lambda one: one["neighbour_id"] != F.col("sensor_id")), 1, n)
    return (places.join(near, ["lon", "lat"]).select("sensor_id", F.posexplode(others).alias("at", "one"))
            .select("sensor_id", (F.col("at") + 1).alias("rank"), "one.neighbour_id", "one.distance_m"))
