"""The nearest places on the sphere, found in a grid of growing cubes.

Places become points in space, so neither the date line nor the poles need special
care. A point's own cube and the 26 around it hold everything nearer than the side of
a cube. Locations whose neighbours are not settled by that go on to cubes four times as
wide, so only remote ones look far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerank.operators.sql_parts import IS_RESTAURANT
from dinerank.plans.writes import run_folder, write_table

# Reference SQL (DuckDB, views named after the tables).
NEARBY_RESTAURANTS_SQL = f"""
WITH places AS (
  SELECT business_id, min(name) AS name, min(radians(latitude)) AS lat, min(radians(longitude)) AS lon FROM businesses
  WHERE {IS_RESTAURANT} AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY business_id),
pairs AS (
  SELECT a.business_id, b.business_id AS near_id, b.name AS near_name,
         pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2) AS h
  FROM places a JOIN places b ON a.business_id <> b.business_id),
measured AS (SELECT *, CAST(round(2 * 6371000 * asin(sqrt(least(h, 1)))) AS BIGINT) AS distance_m FROM pairs)
SELECT business_id, CAST(position AS INT) AS position, near_id, near_name, distance_m
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_m, near_id) AS position FROM measured) r
WHERE position <= 10
"""

RADIUS_M = 6_371_000
# Sides of the cubes in metres; one of the widest and its neighbours hold the whole sphere.
SIDES_M = [100 * 4**k for k in range(9)]
# The search starts with the widest cubes that hold no more locations than this. A location is compared
# with those of up to 27 cubes, so a larger crowd costs more than the few that have to look again.
CROWD = 50


def distance_m(a: str, b: str) -> Column:
    """Great-circle distance of two structs with lat and lon in radians, to the nearest metre."""
    across = F.pow(F.sin((F.col(f"{a}.lon") - F.col(f"{b}.lon")) / 2), 2) * F.cos(f"{a}.lat") * F.cos(f"{b}.lat")
    h = F.pow(F.sin((F.col(f"{a}.lat") - F.col(f"{b}.lat")) / 2), 2) + across
    return F.round(2 * RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("bigint")


def cube(side: Column | float, shift: Column | None = None) -> Column:
    """The cube of a location (x, y, z) in a grid, or one beside it."""
    steps = [F.floor(F.col(c) * RADIUS_M / side) for c in "xyz"]
    return F.struct(*[(step if shift is None else step + shift[c]).cast("bigint").alias(c) for c, step in zip("xyz", steps)])


def nearby_places(places: DataFrame, n: int = 10, crowd: int = CROWD) -> DataFrame:
    """The ``n`` places nearest to each place of (business_id, name, latitude, longitude).

    Returns (business_id, position, near_id, near_name, distance_m), by distance
    in whole metres, then the lower near_id. Places without a latitude from -90 to
    90 and a longitude from -180 to 180 take no part; repeated rows change nothing.
    """
    folder = run_folder(places.sparkSession, "nearby_places")
    valid = places.where("business_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    valid = valid.groupBy("business_id").agg(F.min("name").alias("name"), F.min(F.struct("latitude", "longitude")).alias("at"))
    # A zero of either sign is the same location.
    placed = write_table(valid.select("business_id", "name", *[(F.radians(f"at.{c}itude") + 0.0).alias(c[:3]) for c in ("lat", "long")]),
                         f"{folder}/places")
    # All places at a location have the same neighbours but for themselves, and of those there the lowest ids suffice.
    lowest = Window.partitionBy("lat", "lon").orderBy("business_id")
    locations = placed.withColumn("k", F.row_number().over(lowest)).where(F.col("k") <= n + 1).groupBy("lat", "lon").agg(
        F.collect_list("business_id").alias("ids"))
    locations = write_table(locations.select(
        F.struct("lat", "lon").alias("at"), "ids", (F.cos("lat") * F.cos("lon")).alias("x"),
        (F.cos("lat") * F.sin("lon")).alias("y"), F.sin("lat").alias("z")), f"{folder}/locations")

    level = F.explode(F.array(*map(F.lit, range(len(SIDES_M))))).alias("level")
    sides = F.array(*[F.lit(float(side)) for side in SIDES_M])
    crowds = locations.select("x", "y", "z", level).groupBy("level", cube(sides[F.col("level")]).alias("cube")).count()
    fitting = crowds.groupBy("level").agg(F.max("count").alias("most")).where(F.col("most") <= crowd).agg(F.max("level")).first()[0]

    around = F.explode(F.array(*[F.struct(*[F.lit(s).alias(c) for s, c in zip((i, j, k), "xyz")])
                                 for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])).alias("shift")
    nearest = Window.partitionBy("at").orderBy("distance_m", "near_id")
    partitions = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searching, settled = locations, []
    for side in SIDES_M[fitting or 0 :]:
        cubes = locations.select(cube(side).alias("cube"), F.col("at").alias("other"), "ids").repartition(partitions, "cube")
        # The pairs are many more than what they are made from, so adaptive execution must not merge the partitions.
        asked = searching.select("at", "x", "y", "z", around).select("at", cube(side, F.col("shift")).alias("cube")).repartition(
            partitions, "cube")
        found = asked.join(cubes, "cube").select("at", distance_m("at", "other").alias("distance_m"), F.explode("ids").alias("near_id"))
        best = found.withColumn("k", F.row_number().over(nearest)).where(F.col("k") <= n + 1).groupBy("at").agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "near_id"))).alias("near"))
        # Nothing outside the cubes is nearer than their side; the widest leave nothing outside.
        sure = F.lit(side == SIDES_M[-1]) | ((F.size("near") > n) & (F.element_at("near", -1).distance_m + 1 < side))
        best = write_table(best.withColumn("settled", sure), f"{folder}/side-{side}")
        settled.append(best.where("settled"))
        searching = searching.join(best.where("NOT settled").select("at"), "at", "left_semi")
        if best.where("NOT settled").isEmpty():
            break
    near = settled[0]
    for part in settled[1:]:
        near = near.unionByName(part)
    own = placed.select(F.struct("lat", "lon").alias("at"), "business_id").join(near, "at")
    others = F.slice(F.filter("near", lambda other: other.near_id != F.col("business_id")), 1, n)
    ranked = own.select("business_id", F.posexplode(others).alias("k", "other"))
    names = placed.select(F.col("business_id").alias("near_id"), F.col("name").alias("near_name"))
    return ranked.select("business_id", (F.col("k") + 1).alias("position"), "other.near_id", "other.distance_m").join(
        names, "near_id").select("business_id", "position", "near_id", "near_name", "distance_m")
