"""Calendar features of a wall-clock (zone-less) observation time.

All parts come from the date and the hour of the timestamp, never from
zone-dependent formatting of the timestamp itself, so results do not change
with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour bands of the day (inclusive hour ranges) and their names.
TIME_OF_DAY_BANDS = [
    (0, 4, "late_night"),
    (5, 8, "morning"),
    (9, 11, "late_morning"),
    (12, 16, "afternoon"),
    (17, 20, "evening"),
]
TIME_OF_DAY_OTHER = "night"
# Traffic peak hours (inclusive ranges).
PEAK_HOURS = [(7, 9), (17, 19)]


def obs_date(ts: Column) -> Column:
    """Calendar date of the wall-clock time."""
    return ts.cast("date")


def year_of(ts: Column) -> Column:
    return F.year(ts).cast("int")


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def dow_sunday0(ts: Column) -> Column:
    """Day of week with 0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(obs_date(ts)) - 1).cast("int")


def month_name(ts: Column) -> Column:
    """Full English month name (January)."""
    return F.date_format(obs_date(ts), "MMMM")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name (Monday)."""
    return F.date_format(obs_date(ts), "EEEE")


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday; false (never NULL) when the time is NULL."""
    return F.coalesce(dow_sunday0(ts).isin(0, 6), F.lit(False))


def time_of_day(ts: Column) -> Column:
    """Named hour band; a NULL time falls through to the last band."""
    h = hour_of(ts)
    expr = None
    for lo, hi, name in TIME_OF_DAY_BANDS:
        cond = h.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(TIME_OF_DAY_OTHER)


def is_peak_hour(ts: Column) -> Column:
    """True in traffic peak hours; false (never NULL) when the time is NULL."""
    h = hour_of(ts)
    cond = None
    for lo, hi in PEAK_HOURS:
        c = h.between(lo, hi)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def time_id(ts: Column) -> Column:
    """'T' + yyyyMMdd + two-digit hour, e.g. T2018010922; NULL for a NULL time."""
    return F.concat(F.lit("T"), F.date_format(obs_date(ts), "yyyyMMdd"),
                    F.lpad(hour_of(ts).cast("string"), 2, "0"))


def iso_date(d: Column) -> Column:
    """A date as yyyy-MM-dd text (read back with ``cast('date')``)."""
    return F.date_format(d, "yyyy-MM-dd")


def station_id(stationid: Column) -> Column:
    """'S' + station id, e.g. S01101010; NULL stays NULL."""
    return F.concat(F.lit("S"), stationid)


def day_type(weekend: Column) -> Column:
    return F.when(weekend, "weekend").otherwise("weekDay")


def work_type(holiday: Column) -> Column:
    return F.when(holiday, "holiday").otherwise("workday")


def peak_type(peak: Column) -> Column:
    return F.when(peak, "peakHour").otherwise("nonPeakHour")


def hour_start(ts: Column) -> Column:
    """The time truncated to the hour, built from its parts without zone conversion."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


# Arithmetic on zone-less times is done on their date and clock parts, never
# through timestamp functions that convert with the session time zone (which
# would shift times that fall in a daylight-saving gap).
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
EPOCH_DATE = "1970-01-01"


def time_of_day_micros(ts: Column) -> Column:
    """Microseconds since midnight of the wall-clock time."""
    return (F.hour(ts).cast("long") * MICROS_PER_HOUR + F.minute(ts).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less time (for range frames)."""
    return F.unix_date(obs_date(ts)).cast("long") * MICROS_PER_DAY + time_of_day_micros(ts)


def epoch_hours(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of a zone-less time."""
    return F.unix_date(obs_date(ts)).cast("long") * 24 + F.hour(ts).cast("long")


def from_epoch_hours(h: Column) -> Column:
    """The zone-less time ``h`` whole hours after 1970-01-01 00:00."""
    d = F.date_add(F.lit(EPOCH_DATE).cast("date"), F.floor(h / 24).cast("int"))
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                F.pmod(h, F.lit(24)).cast("int"), F.lit(0), F.lit(0))
