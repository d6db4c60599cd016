"""Time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# ISO local time as producers write it: seconds, optional 1-6 digit fraction.
ISO_SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# Hourly export time: whole seconds with a literal Z.
ISO_UTC_Z_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"

_MICROS_PER_DAY = 86_400_000_000


def parse_iso_utc(text: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS[.ffffff]' read as UTC; NULL for anything else."""
    ok = text.rlike(ISO_SECONDS_PATTERN)
    return F.when(ok, F.try_to_timestamp(F.concat(text, F.lit("Z")),
                                         F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X")))


def parse_iso_utc_z(text: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' read as UTC; NULL for anything else."""
    ok = text.rlike(ISO_UTC_Z_PATTERN)
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(float(_MICROS_PER_DAY))).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(date_text: str) -> Column:
    """Timestamp literal for 00:00 UTC of a 'YYYY-MM-DD' date."""
    return F.to_timestamp(F.lit(f"{date_text}T00:00:00Z"), "yyyy-MM-dd'T'HH:mm:ssX")


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def utc_instant(text: str) -> Column:
    """Timestamp literal for 'YYYY-MM-DD HH:MM:SS' read as UTC."""
    return F.to_timestamp(F.lit(text.replace("T", " ") + "Z"), "yyyy-MM-dd HH:mm:ssX")


def iso_utc_text(ts: Column, session_time_zone: str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff' of a timestamp in UTC, whatever the session zone.

    ``date_format`` renders in the session zone, so the instant is first
    shifted by that zone's offset.
    """
    return F.date_format(F.to_utc_timestamp(ts, session_time_zone), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def zone_names(spark: SparkSession) -> list[str]:
    """IANA time zone names that the cluster's Java knows (about 600)."""
    known = [str(z) for z in spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()]
    # Java's list lacks the names of fixed offsets, though it accepts them.
    return sorted({z for z in known if not z.startswith("SystemV/")} | {"EST", "MST", "HST", "GMT+0", "GMT-0"})


def clock_text(seconds: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' of whole seconds since 1970, whatever the session zone."""
    moment = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
    return F.translate(moment.cast("string"), " ", "T")


def zoned_text(ts: Column, zone: Column) -> Column:
    """The clock in ``zone`` at an instant with its offset, as '2025-01-01T13:00:00+04:00'."""
    offset = F.unix_seconds(F.from_utc_timestamp(ts, zone)) - F.unix_seconds(ts)
    minutes = F.abs(offset).cast("int") / F.lit(60)
    return F.concat(clock_text(F.unix_seconds(ts) + offset), F.when(offset < 0, "-").otherwise("+"),
                    F.format_string("%02d:%02d", F.floor(minutes / 60), F.floor(minutes % 60)))
