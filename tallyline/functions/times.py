"""Strict, zone-independent parsing of the order export's creation time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CREATED = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_created(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a wall-clock timestamp; null unless the text matches exactly
    and names a valid calendar time.  No session zone is involved."""
    parts = [F.regexp_extract(text, _CREATED, i).cast("int") for i in range(1, 7)]
    return F.when(text.rlike(_CREATED), F.try_make_timestamp_ntz(*parts))


def epoch_seconds(wall_clock: Column, zone: str = "UTC") -> Column:
    """Seconds since 1970-01-01 00:00 UTC of a wall-clock time read in ``zone``."""
    utc = wall_clock if zone == "UTC" else F.convert_timezone(F.lit(zone), F.lit("UTC"), wall_clock)
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), utc)


def created_ok(text: Column) -> Column:
    return F.coalesce(parse_created(text).isNotNull(), F.lit(False))
