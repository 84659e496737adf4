"""Offline reverse geocoding: exact cache lookups and a nearest-place join.

The nearest-place search is a grid join. Places are keyed once by a cell of
a latitude band and a longitude column; each query point is expanded to the
cells that can hold a place within ``max_km`` of it (its own band and the
two next to it, and in each band the longitude columns its search circle can
reach at that band's latitudes). An equi-join on the cell finds the
candidates, the haversine distance filters them, and the nearest wins, ties
to the smaller place id. The search runs outward: first in small cells, and only
points without a place nearby go on to larger ones, so that a point in a town is
not compared with all places of its region. Nothing compares a point with every
place, and the place table is never copied.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.address import address_fields
from aerolith.session import file_system, written_table
from aerolith.sources.sinks import write_parquet

EARTH_RADIUS_KM = 6371.0
DEFAULT_MAX_KM = 50.0
# Distances closer than this are ties, broken by the smaller place id.
TIE_KM = 1e-9
# Search radii, as shares of the largest one. More levels pay off where places are very dense.
SEARCH_LEVELS = (1 / 8, 1.0)
ADDRESS_FIELDS = ["prefecture", "city", "street", "pincode"]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; longitude differences wrap at 180 degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _grid(max_km: float, radius_km: float) -> tuple[float, int]:
    # Band height in degrees: at least the search radius as a latitude
    # difference, so matches lie in the point's band or the next one.
    band = math.degrees(max_km / radius_km) * 1.000001
    n_cols = max(1, int(360.0 // band))
    return band, n_cols


def _band(lat: Column, band: float) -> Column:
    return F.floor((lat + F.lit(90.0)) / F.lit(band)).cast("int")


def _col_of(lon: Column, n_cols: int) -> Column:
    wrapped = F.pmod(lon + F.lit(180.0), F.lit(360.0))
    return F.least(F.floor(wrapped / F.lit(360.0 / n_cols)).cast("int"), F.lit(n_cols - 1))


def place_cells(places: DataFrame, max_km: float = DEFAULT_MAX_KM,
                radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Places keyed by grid cell (``_band``, ``_col``)."""
    band, n_cols = _grid(max_km, radius_km)
    return places.withColumn("_band", _band(F.col("lat"), band)).withColumn(
        "_col", _col_of(F.col("lon"), n_cols))


def point_cells(points: DataFrame, max_km: float = DEFAULT_MAX_KM,
                radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Each valid point with every cell its search circle can reach.

    For a place in band j at latitude phi2, haversine gives
    hav(d/R) >= cos(phi1) cos(phi2) hav(dlon), so the longitude reach is
    2 asin(sqrt(hav(max/R) / (cos(phi1) cos(phi2_max)))), phi2_max being the
    band's latitude farthest from the equator. Where that exceeds 180 degrees
    the whole band is searched.
    """
    band, n_cols = _grid(max_km, radius_km)
    width = 360.0 / n_cols
    hav = math.sin(max_km / radius_km / 2) ** 2
    lat, lon = F.col("lat"), F.col("lon")
    valid = points.filter(lat.between(-90.0, 90.0) & ~F.isnan(lat) & ~F.isnan(lon))
    with_band = valid.withColumn("_pband", _band(lat, band)).withColumn(
        "_band", F.explode(F.sequence(F.col("_pband") - 1, F.col("_pband") + 1)))
    lo_edge = F.col("_band") * F.lit(band) - F.lit(90.0)
    far_lat = F.least(F.lit(90.0), F.greatest(F.abs(lo_edge), F.abs(lo_edge + F.lit(band))))
    cos_prod = F.cos(F.radians(lat)) * F.cos(F.radians(far_lat))
    ratio = F.when(cos_prod > 0, F.lit(hav) / cos_prod)
    # A small margin keeps rounding from dropping a place right on the edge.
    reach = F.when(ratio.isNotNull() & (ratio < 1.0),
                   F.degrees(2 * F.asin(F.sqrt(ratio))) * F.lit(1.000001) + F.lit(1e-9))
    full = reach.isNull() | (reach * 2 + F.lit(width) >= F.lit(360.0))
    first = F.floor((lon - reach + F.lit(180.0)) / F.lit(width)).cast("int")
    last = F.floor((lon + reach + F.lit(180.0)) / F.lit(width)).cast("int")
    cols = F.when(full, F.sequence(F.lit(0), F.lit(n_cols - 1))).otherwise(
        F.transform(F.sequence(first, last), lambda c: F.pmod(c, F.lit(n_cols))))
    return with_band.filter(F.col("_band").between(0, int(math.ceil(180.0 / band)))).withColumn(
        "_col", F.explode(F.array_distinct(cols))).drop("_pband")


def _nearest_within(points: DataFrame, places: DataFrame, max_km: float, radius_km: float) -> DataFrame:
    """The nearest place within ``max_km`` of each point, searched in cells of that size."""
    pts = point_cells(points, max_km, radius_km)
    cells = place_cells(places.select("place_id", "lat", "lon"), max_km, radius_km).select(
        "place_id", F.col("lat").alias("_plat"), F.col("lon").alias("_plon"), "_band", "_col")
    # The point side is a few cells per station; the planner's size
    # statistics broadcast it while it is small, and shuffle both sides beyond.
    cand = (pts.join(cells, ["_band", "_col"])
            .withColumn("distance_km", haversine_km(F.col("lat"), F.col("lon"),
                                                    F.col("_plat"), F.col("_plon"), radius_km))
            .filter(F.col("distance_km") <= F.lit(float(max_km))))
    per_point = Window.partitionBy("lat", "lon")
    best = (cand.withColumn("_dmin", F.min("distance_km").over(per_point))
            .filter(F.col("distance_km") <= F.col("_dmin") + F.lit(TIE_KM))
            .withColumn("_pmin", F.min("place_id").over(per_point))
            .filter(F.col("place_id") == F.col("_pmin")))
    return best.select("lat", "lon", "place_id", "distance_km").dropDuplicates(["lat", "lon"])


def nearest_places(points: DataFrame, places: DataFrame, max_km: float = DEFAULT_MAX_KM,
                   radius_km: float = EARTH_RADIUS_KM,
                   levels: Sequence[float] = SEARCH_LEVELS) -> DataFrame:
    """For distinct ``lat, lon`` points: ``lat, lon, place_id, distance_km`` of the
    nearest place within ``max_km`` (inclusive); only points with a match.

    ``levels`` are the search radii as shares of ``max_km``, smallest first.
    """
    left, settled = points.select("lat", "lon").distinct(), None
    for share in levels[:-1]:
        reach = max_km * share
        # The margin finds places that tie with one right at the edge.
        near = _nearest_within(left, places, reach + 2 * TIE_KM, radius_km).filter(
            F.col("distance_km") <= reach).checkpoint()
        settled = near if settled is None else settled.unionByName(near)
        left = left.join(near, ["lat", "lon"], "left_anti")
    far = _nearest_within(left, places, max_km * levels[-1], radius_km)
    return far if settled is None else settled.unionByName(far)


def place_addresses(gazetteer: DataFrame) -> DataFrame:
    """``place_id`` and the four address fields by the fallback order."""
    return gazetteer.select("place_id", *address_fields(F.col("address")))


def split_cached(points: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct points with ``hit`` and the cached fields (NULL for misses).

    Equality is exact on both doubles; a cached all-NULL address is a hit.
    """
    pts = points.select("lat", "lon").distinct()
    cached = cache.select("lat", "lon", *ADDRESS_FIELDS).dropDuplicates(["lat", "lon"]).withColumn(
        "hit", F.lit(True))
    out = pts.join(cached, ["lat", "lon"], "left")
    return out.select("lat", "lon", F.coalesce(F.col("hit"), F.lit(False)).alias("hit"),
                      *ADDRESS_FIELDS)


def lookup_points(points: DataFrame, gazetteer: DataFrame, max_km: float = DEFAULT_MAX_KM,
                  radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Every distinct point with its nearest place's id, distance and address
    (all NULL when no place is in range)."""
    pts = points.select("lat", "lon").distinct()
    near = nearest_places(pts, gazetteer, max_km, radius_km)
    addr = place_addresses(gazetteer)
    return (pts.join(near, ["lat", "lon"], "left").join(addr, "place_id", "left")
            .select("lat", "lon", "place_id", "distance_km", *ADDRESS_FIELDS))


def refresh_cache(cache: DataFrame, points: DataFrame, gazetteer: DataFrame,
                  max_km: float = DEFAULT_MAX_KM) -> DataFrame:
    """Old entries unchanged plus one looked-up entry per uncached point.

    A failed lookup is stored as an all-NULL entry, so it is never repeated.
    """
    old = cache.select("lat", "lon", *ADDRESS_FIELDS)
    misses = points.select("lat", "lon").distinct().join(old.select("lat", "lon"),
                                                         ["lat", "lon"], "left_anti")
    fresh = lookup_points(misses, gazetteer, max_km).select("lat", "lon", *ADDRESS_FIELDS)
    return old.unionByName(fresh)


# ---------------------------------------------------------------- stored cache

# Points that are looked up and stored together; a stopped run repeats one such block at most.
BLOCK_POINTS = 1_000_000
ADDED = "added"


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The newest entry of each point in a stored cache."""
    entries = spark.read.parquet(path)
    order = F.col(ADDED) if ADDED in entries.columns else F.lit(0)
    newest = entries.groupBy("lat", "lon").agg(F.max_by(F.struct(*ADDRESS_FIELDS), order).alias("e"))
    return newest.select("lat", "lon", "e.*")


def extend_cache(points: DataFrame, gazetteer: DataFrame, path: str, known: DataFrame | None = None,
                 max_km: float = DEFAULT_MAX_KM, block_points: int = BLOCK_POINTS) -> int:
    """Look up the points that a stored cache lacks, and append them block by block.

    Each block is in the cache once it is written, so a run that was stopped goes
    on with the points that are left. ``known`` entries are copied into a new
    cache first. Returns the number of points looked up.
    """
    spark = points.sparkSession
    fs, folder = file_system(spark, path)

    def append(entries: DataFrame, added: int) -> None:
        entries.select("lat", "lon", *ADDRESS_FIELDS, F.lit(added).cast("long").alias(ADDED)).write.mode(
            "append").option("compression", "zstd").parquet(path)

    # A folder without the success marker holds no complete block yet.
    if not fs.exists(folder.suffix("/_SUCCESS")):
        append(known if known is not None else lookup_points(points.limit(0), gazetteer), 0)
    newest = spark.read.parquet(path).agg(F.max(ADDED)).first()[0] or 0
    missing = written_table(points.select("lat", "lon").distinct().join(
        read_cache(spark, path).select("lat", "lon"), ["lat", "lon"], "left_anti"), "uncached-points")
    total = missing.count()
    blocks = -(-total // block_points)
    for block in range(blocks):
        part = missing.filter(F.pmod(F.xxhash64("lat", "lon"), F.lit(blocks)) == block)
        append(lookup_points(part, gazetteer, max_km), newest + 1 + block)
    return total


def compact_cache(spark: SparkSession, path: str) -> str | None:
    """Rewrite a stored cache with one entry for each point, in few files.

    The former files are moved aside; returns where they are."""
    return write_parquet(read_cache(spark, path).withColumn(ADDED, F.lit(0).cast("long")), path)
