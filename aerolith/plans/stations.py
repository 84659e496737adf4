"""Station enrichment: parse geolocations, attach English addresses.

The per-station loop of a geocoding script becomes table jobs over the
distinct located points: an exact join with the geocode cache, and for the
misses a grid join with a gazetteer of places. Only cache misses reach the
spatial join, and the refreshed cache is written to a new location so a
rerun finds every point cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.coords import with_lat_lon
from aerolith.operators import geo
from aerolith.operators.joins import ambiguous_station_ids
from aerolith.schema import STATION_COLUMNS
from aerolith.sources.sinks import write_dimension_csv
from aerolith.sources.tables import normalize_headers, read_table

EN_FIELDS = {"prefecture": "prefecture_en", "city": "city_en", "street": "street_en",
             "pincode": "pincode"}


def with_coordinates(station_info: DataFrame) -> DataFrame:
    """Add ``lat``, ``lon`` parsed from ``geolocation`` (NULLs when unreadable)."""
    return with_lat_lon(normalize_headers(station_info, required=["geolocation"]))


def located_points(stations: DataFrame) -> DataFrame:
    """Distinct ``lat, lon`` of stations with both coordinates."""
    return stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "lat", "lon").distinct()


def point_addresses(points: DataFrame, cache: DataFrame, gazetteer: DataFrame,
                    max_km: float = geo.DEFAULT_MAX_KM) -> DataFrame:
    """Address of each point: the cached entry if any, else the nearest place."""
    split = geo.split_cached(points, cache)
    hits = split.filter("hit").select("lat", "lon", *geo.ADDRESS_FIELDS)
    misses = split.filter(~F.col("hit")).select("lat", "lon")
    looked_up = geo.lookup_points(misses, gazetteer, max_km).select(
        "lat", "lon", *geo.ADDRESS_FIELDS)
    return hits.unionByName(looked_up)


def enrich(station_info: DataFrame, cache: DataFrame, gazetteer: DataFrame,
           max_km: float = geo.DEFAULT_MAX_KM) -> DataFrame:
    """One row per input row: id, name, four English address fields, lat, lon."""
    st = with_coordinates(station_info)
    if "stationname" not in st.columns:
        st = st.withColumn("stationname", F.lit(None).cast("string"))
    addr = point_addresses(located_points(st), cache, gazetteer, max_km).select(
        "lat", "lon", *[F.col(k).alias(v) for k, v in EN_FIELDS.items()])
    out = st.join(addr, ["lat", "lon"], "left")
    return out.select(F.col("stationid").cast("string"), *STATION_COLUMNS)


def enriched_stations(spark: SparkSession, root: str) -> DataFrame:
    """The station dimension, computed once and checkpointed to the shared
    checkpoint folder so later joins and size checks reuse it."""
    return enrich(read_table(spark, root, "station_info"), read_table(spark, root, "geocache"),
                  read_table(spark, root, "gazetteer")).checkpoint(eager=True)


def run_enrichment(spark: SparkSession, station_info: DataFrame, cache_paths: list[str],
                   gazetteer: DataFrame, stations_csv: str, new_cache_path: str,
                   max_km: float = geo.DEFAULT_MAX_KM) -> dict:
    """Write the station CSV and a refreshed cache; return row counts.

    ``cache_paths`` lists the caches to trust, oldest first (the original
    cache, then any cache a previous run wrote). A rerun that passes the
    refreshed cache finds every point cached and looks nothing up again.
    The refreshed cache is written to ``new_cache_path``, never in place, block
    by block: a run that was stopped goes on there with what is left.
    """
    caches = [spark.read.parquet(p).select("lat", "lon", *geo.ADDRESS_FIELDS) for p in cache_paths]
    cache = caches[0]
    for extra in caches[1:]:
        cache = cache.unionByName(extra.join(cache.select("lat", "lon"), ["lat", "lon"],
                                             "left_anti"))
    st = with_coordinates(station_info)
    geo.extend_cache(located_points(st), gazetteer, new_cache_path, cache, max_km)
    stored = geo.read_cache(spark, new_cache_path)
    rows = write_dimension_csv(enrich(station_info, stored, gazetteer, max_km), stations_csv)
    return {"stations": rows, "cache_entries": stored.count()}


# ---------------------------------------------------------------- reports

def station_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Each raw station's geolocation text with parsed ``lat`` and ``lon``."""
    return with_coordinates(read_table(spark, root, "station_info")).select(
        "stationid", "geolocation", "lat", "lon")


def geocache_split(spark: SparkSession, root: str) -> DataFrame:
    """Distinct located points split into cache hits and misses."""
    pts = located_points(with_coordinates(read_table(spark, root, "station_info")))
    return geo.split_cached(pts, read_table(spark, root, "geocache"))


def nearest_place(spark: SparkSession, root: str) -> DataFrame:
    """Nearest gazetteer place within 50 km of each distinct located point."""
    pts = located_points(with_coordinates(read_table(spark, root, "station_info")))
    return geo.lookup_points(pts, read_table(spark, root, "gazetteer"))


def gazetteer_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Four address fields per gazetteer place by the fallback order."""
    return geo.place_addresses(read_table(spark, root, "gazetteer"))


def geocache_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The old cache plus one looked-up entry per uncached located point."""
    pts = located_points(with_coordinates(read_table(spark, root, "station_info")))
    return geo.refresh_cache(read_table(spark, root, "geocache"), pts,
                             read_table(spark, root, "gazetteer"))


def enrich_stations(spark: SparkSession, root: str) -> DataFrame:
    """The station dimension, one row per raw station row."""
    return enriched_stations(spark, root)


def ambiguous_stations(spark: SparkSession, root: str) -> DataFrame:
    """Station ids whose enriched rows disagree."""
    return ambiguous_station_ids(enriched_stations(spark, root))


# ---------------------------------------------------------------- cross-check SQL
# Independent DuckDB formulations over the raw tables, used by the tests.

_GEO_TEXT = ("regexp_replace(translate(geolocation, '０１２３４５６７８９．，－', '0123456789.,-'), "
             "'^[\\s　]+|[\\s　]+$', '', 'g')")
_GEO_PAIR = "'^\\(?[\\s　]*([-0-9.]+)[\\s　]*,[\\s　]*([-0-9.]+)'"

def _coordinates_sql(extra: str = "") -> str:
    return f"""
WITH t AS (SELECT stationid, {extra} geolocation, {_GEO_TEXT} AS g FROM station_info),
p AS (SELECT stationid, {extra} geolocation,
        CASE WHEN regexp_matches(g, {_GEO_PAIR}) THEN TRY_CAST(regexp_extract(g, {_GEO_PAIR}, 1) AS DOUBLE) END AS a,
        CASE WHEN regexp_matches(g, {_GEO_PAIR}) THEN TRY_CAST(regexp_extract(g, {_GEO_PAIR}, 2) AS DOUBLE) END AS b
      FROM t),
v AS (SELECT stationid, {extra} geolocation, CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN a END AS a,
             CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN b END AS b FROM p)
SELECT stationid, {extra} geolocation,
       CASE WHEN abs(a) > 90 AND abs(b) <= 90 THEN b ELSE a END AS lat,
       CASE WHEN abs(a) > 90 AND abs(b) <= 90 THEN a ELSE b END AS lon
FROM v
"""


STATION_COORDINATES_SQL = _coordinates_sql()

GAZETTEER_ADDRESSES_SQL = """
SELECT place_id,
  coalesce(nullif(address['state'], ''), nullif(address['province'], ''), nullif(address['region'], '')) AS prefecture,
  coalesce(nullif(address['city'], ''), nullif(address['town'], ''), nullif(address['village'], ''),
           nullif(address['municipality'], ''), nullif(address['county'], '')) AS city,
  coalesce(nullif(address['road'], ''), nullif(address['neighbourhood'], ''), nullif(address['suburb'], '')) AS street,
  address['postcode'] AS pincode
FROM gazetteer
"""

_POINTS_SQL = ("(SELECT DISTINCT lat, lon FROM (" + STATION_COORDINATES_SQL
               + ") WHERE lat IS NOT NULL AND lon IS NOT NULL)")

GEOCACHE_SPLIT_SQL = f"""
SELECT p.lat, p.lon, c.lat IS NOT NULL AS hit, c.prefecture, c.city, c.street, c.pincode
FROM {_POINTS_SQL} p LEFT JOIN geocache c ON p.lat = c.lat AND p.lon = c.lon
"""

NEAREST_PLACE_SQL = f"""
WITH d AS (
  SELECT p.lat, p.lon, g.place_id,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(g.lat - p.lat) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - p.lon) / 2), 2)))) AS dist
  FROM {_POINTS_SQL} p, gazetteer g WHERE p.lat BETWEEN -90 AND 90),
w AS (SELECT * FROM d WHERE dist <= 50),
m AS (SELECT lat, lon, min(dist) AS dmin FROM w GROUP BY 1, 2),
b AS (SELECT w.lat, w.lon, min(w.place_id) AS place_id FROM w JOIN m USING (lat, lon)
      WHERE w.dist <= m.dmin + 1e-9 GROUP BY 1, 2),
a AS ({GAZETTEER_ADDRESSES_SQL})
SELECT p.lat, p.lon, b.place_id, w.dist AS distance_km, a.prefecture, a.city, a.street, a.pincode
FROM {_POINTS_SQL} p LEFT JOIN b USING (lat, lon)
LEFT JOIN w ON w.lat = p.lat AND w.lon = p.lon AND w.place_id = b.place_id
LEFT JOIN a ON a.place_id = b.place_id
"""

_POINT_ADDRESS_SQL = f"""
SELECT p.lat, p.lon,
  CASE WHEN c.hit THEN c.prefecture ELSE n.prefecture END AS prefecture_en,
  CASE WHEN c.hit THEN c.city ELSE n.city END AS city_en,
  CASE WHEN c.hit THEN c.street ELSE n.street END AS street_en,
  CASE WHEN c.hit THEN c.pincode ELSE n.pincode END AS pincode
FROM ({GEOCACHE_SPLIT_SQL}) c JOIN {_POINTS_SQL} p ON p.lat = c.lat AND p.lon = c.lon
LEFT JOIN ({NEAREST_PLACE_SQL}) n ON n.lat = p.lat AND n.lon = p.lon
"""

ENRICH_STATIONS_SQL = f"""
SELECT s.stationid, s.stationname, a.prefecture_en, a.city_en, a.street_en, a.pincode, s.lat, s.lon
FROM ({_coordinates_sql("stationname,")}) s
LEFT JOIN ({_POINT_ADDRESS_SQL}) a ON a.lat = s.lat AND a.lon = s.lon
"""

AMBIGUOUS_STATIONS_SQL = f"""
WITH e AS ({ENRICH_STATIONS_SQL}),
v AS (SELECT stationid, count(*) AS n_variants FROM (SELECT DISTINCT * FROM e) GROUP BY 1)
SELECT stationid, (SELECT count(*) FROM e WHERE e.stationid = v.stationid) AS n_rows, n_variants
FROM v WHERE n_variants >= 2
"""

UNIQUE_STATIONS_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({ENRICH_STATIONS_SQL}))
WHERE stationid NOT IN (SELECT stationid FROM ({AMBIGUOUS_STATIONS_SQL}))
"""

GEOCACHE_REFRESH_SQL = f"""
SELECT lat, lon, prefecture, city, street, pincode FROM geocache
UNION ALL
SELECT n.lat, n.lon, n.prefecture, n.city, n.street, n.pincode
FROM ({NEAREST_PLACE_SQL}) n ANTI JOIN geocache c ON c.lat = n.lat AND c.lon = n.lon
"""
