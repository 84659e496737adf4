"""Column names and types shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Pollutants, in the order readings carry them.
POLLUTANTS = ["so2", "no", "no2", "nox", "co", "ox", "nmhc", "ch4", "thc", "spm", "pm25"]
# Weather measures, in the order readings carry them.
WEATHER = ["sp", "wd", "ws", "temp", "hum"]
MEASURES = POLLUTANTS + WEATHER

# Observation columns: station id, wall-clock time, then the 16 measures.
OBS_COLUMNS = ["stationid", "obsdate"] + MEASURES

# Delivery bookkeeping carried by the landed readings.
DELIVERY_COLUMNS = ["received_at", "source_file", "line_no"]
READING_COLUMNS = OBS_COLUMNS + DELIVERY_COLUMNS

# Measures labelled against each station's own quintile cut points.
QUANTILE_MEASURES = ["no", "nox", "nmhc", "ch4", "thc", "sp", "ws", "temp", "hum"]
QUINTILE_PROBS = (0.2, 0.4, 0.6, 0.8)

# The five-level severity scale, mildest first.
LEVELS = ["safe", "moderate", "slightly_unhealthy", "unhealthy", "very_unhealthy"]

# Enriched station dimension columns (after the station id).
STATION_COLUMNS = [
    "stationname", "prefecture_en", "city_en", "street_en", "pincode", "lat", "lon",
]

OBS_SCHEMA = T.StructType(
    [T.StructField("stationid", T.StringType()), T.StructField("obsdate", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

READING_SCHEMA = T.StructType(
    OBS_SCHEMA.fields
    + [
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

RAW_READING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["stationid", "obsdate"] + MEASURES]
    + [
        T.StructField("remarks", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

GEOCACHE_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("prefecture", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("pincode", T.StringType()),
    ]
)

# Wide feature table, in output order.
FEATURE_COLUMNS = (
    OBS_COLUMNS
    + STATION_COLUMNS
    + [
        "date", "year", "hour", "month_name", "weekday_name", "dow", "is_weekend",
        "is_holiday", "time_of_day", "is_peak_hour",
        "co_roll8h", "pm25_daily_mean", "no2_daily_mean",
        "tid", "sid", "dayType", "workType", "tHT", "wd_dir",
    ]
    + [
        "pm25_label", "so2_label", "no_label", "no2_label", "nox_label", "co_label",
        "ox_label", "nmhc_label", "ch4_label", "thc_label", "spm_label",
        "sp_label", "ws_label", "temp_label", "hum_label",
    ]
)

# Display export: (output name, feature column).
EXPORT_COLUMNS = [
    ("TID", "tid"), ("SID", "sid"), ("Prefecture", "prefecture_en"), ("City", "city_en"),
    ("Street", "street_en"), ("Pincode", "pincode"),
    ("Hour", "hour"), ("Year", "year"), ("Month", "month_name"), ("Day", "weekday_name"),
    ("Time", "time_of_day"), ("dayType", "dayType"), ("workType", "workType"), ("tHT", "tHT"),
    ("PM2.5", "pm25"), ("SO2", "so2"), ("NO", "no"), ("NO2", "no2"), ("NOx", "nox"),
    ("CO", "co"), ("Ox", "ox"), ("NMHC", "nmhc"), ("CH4", "ch4"), ("THC", "thc"), ("SPM", "spm"),
    ("SP", "sp"), ("WD", "wd"), ("WD_dir", "wd_dir"), ("WS", "ws"), ("TEMP", "temp"), ("HUM", "hum"),
    ("PM2.5_label", "pm25_label"), ("SO2_label", "so2_label"), ("NO_label", "no_label"),
    ("NO2_label", "no2_label"), ("NOx_label", "nox_label"), ("CO_label", "co_label"),
    ("Ox_label", "ox_label"), ("NMHC_label", "nmhc_label"), ("CH4_label", "ch4_label"),
    ("THC_label", "thc_label"), ("SPM_label", "spm_label"),
    ("SP_label", "sp_label"), ("WS_label", "ws_label"), ("TEMP_label", "temp_label"),
    ("HUM_label", "hum_label"),
]
