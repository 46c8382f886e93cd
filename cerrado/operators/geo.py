"""Exact k-nearest neighbours on the sphere without comparing all pairs.

Points are mapped to unit vectors and bucketed into cubic cells of side
``s``. A probe only meets candidates in its own and the 26 neighbouring
cells; any point outside that block is at least ``s`` away in straight-line
(chord) distance, so a probe whose k-th candidate lies within ``s`` is
settled exactly. Unsettled probes retry with the cell side doubled. The
first side is chosen from the point count so that a cell holds a handful of
points on average; the loop ends once the side exceeds the sphere's
diameter, where one block covers every point.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _unit_vector(df: DataFrame, lat: str, lon: str) -> DataFrame:
    phi, lmb = F.radians(F.col(lat)), F.radians(F.col(lon))
    return df.withColumn("__x", F.cos(phi) * F.cos(lmb)).withColumn("__y", F.cos(phi) * F.sin(lmb)).withColumn(
        "__z", F.sin(phi)
    )


def _cells(df: DataFrame, side: float) -> DataFrame:
    return df.select(
        "*",
        *[F.floor(F.col(f"__{a}") / F.lit(side)).cast("long").alias(f"__c{a}") for a in "xyz"],
    )


def k_nearest(
    points: DataFrame,
    key: str,
    lat: str,
    lon: str,
    k: int = 3,
    radius: float = EARTH_RADIUS_KM,
    points_per_cell: float = 4.0,
) -> DataFrame:
    """For each point, its ``k`` nearest other points: ``key``, rank, neighbour key, distance (km).

    Ties in distance are broken by the neighbour key ascending. Points with a
    NULL coordinate take no part. The loop runs one Spark job per cell size
    (at most about 20) and checkpoints the unsettled probes between rounds.
    """
    pts = _unit_vector(points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(key, lat, lon), lat, lon)
    n = pts.count()
    if n == 0:
        return pts.sparkSession.createDataFrame([], f"{key} string, rank int, neighbour_code string, distance_km double")
    # Cells of side s on the sphere's surface hold about n * s^2 / (4 pi) points.
    side = max(math.sqrt(4 * math.pi * points_per_cell / n), 1e-6)
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    probes = pts
    settled_parts = []
    while True:
        cand = _cells(pts, side).select(
            F.col(key).alias("__nkey"), F.col(lat).alias("__nlat"), F.col(lon).alias("__nlon"),
            F.col("__x").alias("__nx"), F.col("__y").alias("__ny"), F.col("__z").alias("__nz"),
            "__cx", "__cy", "__cz",
        )
        block = (
            _cells(probes, side)
            .withColumn("__dx", F.explode(offsets))
            .withColumn("__dy", F.explode(offsets))
            .withColumn("__dz", F.explode(offsets))
            .select(
                key, lat, lon, "__x", "__y", "__z",
                (F.col("__cx") + F.col("__dx")).alias("__cx"),
                (F.col("__cy") + F.col("__dy")).alias("__cy"),
                (F.col("__cz") + F.col("__dz")).alias("__cz"),
            )
        )
        pairs = block.join(cand, ["__cx", "__cy", "__cz"]).where(F.col(key) != F.col("__nkey"))
        chord = F.sqrt(
            F.pow(F.col("__x") - F.col("__nx"), 2) + F.pow(F.col("__y") - F.col("__ny"), 2) + F.pow(F.col("__z") - F.col("__nz"), 2)
        )
        pairs = pairs.select(
            key,
            F.col("__nkey").alias("neighbour_code"),
            chord.alias("__chord"),
            haversine_km(F.col(lat), F.col(lon), F.col("__nlat"), F.col("__nlon"), radius).alias("distance_km"),
        )
        w = Window.partitionBy(key).orderBy(F.col("distance_km"), F.col("neighbour_code"))
        best = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        status = best.groupBy(key).agg(F.count(F.lit(1)).alias("__found"), F.max("__chord").alias("__reach"))
        final = side >= 2.0
        ok = status.where((F.col("__found") >= k) & (F.col("__reach") <= F.lit(side)) | F.lit(final)).select(key)
        settled_parts.append(best.join(ok, key, "left_semi").select(key, "rank", "neighbour_code", "distance_km"))
        if final:
            break
        probes = probes.join(ok, key, "left_anti").checkpoint()
        if probes.isEmpty():
            break
        side *= 2.0
    out = settled_parts[0]
    for part in settled_parts[1:]:
        out = out.unionByName(part)
    return out
