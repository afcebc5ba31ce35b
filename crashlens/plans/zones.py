"""Connected areas with many crashes, of any shape and size, by density-based clustering.

Places are laid in cubes so small that all crashes of one cube are near each other. A cube with enough crashes therefore needs no
distances: all of them are cores, and one zone holds them. Only the few crashes of sparse cubes are compared with the places around them.
Two cubes of cores are linked when any two of their cores are near. One core for each small part of a cube shows
that for most pairs; the others are compared core by core if a part with several cores could still link them. So work grows with
the places, also in a dense city, save for dense cubes that lie next to each other without being linked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import smallest_linked
from crashlens.plans.patterns import EARTH_RADIUS, fatal_crash_ids, within_reach
from crashlens.plans.versions import CURRENT_CRASHES_SQL, current_crashes

AXES = ("x", "y", "z")
#: Parts of a cube along each axis, of which one core each is compared first.
PARTS = 6


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _other(df: DataFrame) -> DataFrame:
    """``df`` as the other side of a comparison."""
    return df.withColumnsRenamed({c: f"other_{c}" for c in df.columns})


def _distance() -> F.Column:
    """The squared straight distance of both sides."""
    return sum((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in AXES)


def crash_zones(crashes: DataFrame, persons: DataFrame, folder: str, radius: float = 1000.0, least: int = 4) -> DataFrame:
    """Writes ``(CRASH_ID, zone_id, fatal)`` to ``{folder}/zones`` and returns each zone's crashes and fatal crashes.

    A current crash is a core when at least ``least`` crashes, itself included, lie within ``radius`` metres. Cores within that distance
    share a zone, also through chains; ``zone_id`` is the smallest id of its cores. Another crash belongs to the zone of its
    nearest core within the radius (the smallest id of equally near ones), or to none. Crashes without a place are left out.
    """
    chord = 2 * EARTH_RADIUS * math.sin(radius / (2 * EARTH_RADIUS))
    side = chord / math.sqrt(3) * (1 - 1e-9)
    located = _stored(
        current_crashes(crashes).where("LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL").select("CRASH_ID", "LATITUDE", "LONGITUDE")
        .join(fatal_crash_ids(persons), "CRASH_ID", "left"), f"{folder}/located",
    )
    lat, lon = F.radians("LATITUDE"), F.radians("LONGITUDE")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    places = (
        located.groupBy("LATITUDE", "LONGITUDE").agg(F.count(F.lit(1)).alias("n"), F.min("CRASH_ID").alias("id"))
        .withColumns({axis: EARTH_RADIUS * value for axis, value in point.items()})
        .withColumn("cube", F.struct(*(F.floor(F.col(axis) / side).alias(axis) for axis in AXES)))
    )
    cubes = places.groupBy("cube").agg((F.sum("n") >= least).alias("dense"))
    places = _stored(places.join(cubes, "cube"), f"{folder}/places")

    def meet(points: DataFrame, others: DataFrame, metres: float) -> DataFrame:
        return within_reach(points, others, {axis: (metres, metres) for axis in AXES}, "other_").where(_distance() <= metres**2)

    near = meet(places.where("NOT dense").select("id", *AXES), places.select("n", *AXES), chord).groupBy("id").agg(F.sum("other_n").alias("near"))
    places = _stored(
        places.join(near, "id", "left").withColumn("core", F.col("dense") | (F.col("near") >= least)), f"{folder}/judged_places"
    )
    cores = places.where("core")
    nodes = cores.groupBy("cube").agg(F.min("id").alias("node"))
    cores = _stored(cores.select("id", "LATITUDE", "LONGITUDE", "cube", *AXES).join(nodes, "cube"), f"{folder}/cores")

    part = F.struct(*(F.floor(F.col(axis) / (side / PARTS)).alias(axis) for axis in AXES))
    samples = cores.groupBy("node", part.alias("part")).agg(
        F.min_by(F.struct(*AXES), "id").alias("at"), (F.count(F.lit(1)) > 1).alias("several")
    ).select("node", "at.*", "several")
    # Near cores lie at most a part's diagonal from the samples of their parts.
    reach = chord + 2 * math.sqrt(3) * side / PARTS
    pairs = _stored(
        meet(samples, samples, reach * (1 + 1e-9)).where("node < other_node").groupBy("node", "other_node")
        .agg((F.min(_distance()) <= chord**2).alias("linked"), F.bool_or(F.expr("several OR other_several")).alias("several")), f"{folder}/pairs",
    )
    points = cores.select("node", *AXES)
    rest = pairs.where("several AND NOT linked").join(points, "node").join(_other(points), "other_node").where(_distance() <= chord**2)
    links = _stored(
        pairs.where("linked").select("node", "other_node").unionByName(rest.select("node", "other_node").distinct()), f"{folder}/links"
    )
    labels = smallest_linked(links, f"{folder}/labels")

    nearest = (
        meet(places.where("NOT core").select("LATITUDE", "LONGITUDE", *AXES), cores.select("id", "node", *AXES), chord)
        .groupBy("LATITUDE", "LONGITUDE").agg(F.min(F.struct(_distance().alias("d"), "other_id", "other_node")).alias("core"))
        .select("LATITUDE", "LONGITUDE", F.col("core.other_node").alias("node"))
    )
    zones = cores.select("LATITUDE", "LONGITUDE", "node").unionByName(nearest).join(labels, "node", "left").select(
        "LATITUDE", "LONGITUDE", F.coalesce("label", "node").alias("zone_id")
    )
    assigned = _stored(
        located.join(zones, ["LATITUDE", "LONGITUDE"]).select("CRASH_ID", "zone_id", F.col("_fatal").isNotNull().alias("fatal")),
        f"{folder}/zones",
    )
    return assigned.groupBy("zone_id").agg(F.count(F.lit(1)).alias("crashes"), F.count_if("fatal").alias("fatal_crashes"))


CRASH_ZONES_SQL = f"""
WITH RECURSIVE c AS MATERIALIZED (
  SELECT CRASH_ID, LATITUDE, radians(LATITUDE) AS a, radians(LONGITUDE) AS o,
         CRASH_ID IN (SELECT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS fatal
  FROM ({CURRENT_CRASHES_SQL}) WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL),
near AS MATERIALIZED (
  SELECT * FROM (
    SELECT c.CRASH_ID AS i, d.CRASH_ID AS j,
           2 * 6371000 * asin(sqrt(sin((c.a - d.a) / 2) ** 2 + cos(c.a) * cos(d.a) * sin((c.o - d.o) / 2) ** 2)) AS metres
    FROM c JOIN c d ON d.LATITUDE BETWEEN c.LATITUDE - 0.0091 AND c.LATITUDE + 0.0091) WHERE metres <= 1000),
core AS MATERIALIZED (SELECT i FROM near GROUP BY i HAVING COUNT(*) >= 4),
link AS MATERIALIZED (SELECT i, j FROM near WHERE i IN (FROM core) AND j IN (FROM core)),
reached(root, i) AS (SELECT i, i FROM core UNION SELECT root, j FROM reached JOIN link USING (i) WHERE j > root),
zone AS (SELECT i, MIN(root) AS zone_id FROM reached GROUP BY i),
member AS (
  SELECT i, zone_id FROM zone UNION ALL
  SELECT near.i, arg_min(zone_id, (metres, j)) FROM near JOIN zone ON j = zone.i WHERE near.i NOT IN (FROM core) GROUP BY near.i)
SELECT zone_id, COUNT(*) AS crashes, COUNT(*) FILTER (WHERE fatal) AS fatal_crashes FROM member JOIN c ON i = CRASH_ID GROUP BY zone_id
"""
