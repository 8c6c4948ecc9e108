"""Reports for any range of days, put together from those stored for each day.

Everything a period report holds is a count or an exact sum of cents, so a range's report is the sum of its
days' reports.  A new range costs a read of small daily tables, not of the detail, and
when some days change, the ranges that hold them are brought up to date the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.operators.reports import check_range
from tallyline.sources.archive import Archive

# What the rows of each stored report are by; all their other columns add up.
REPORT_KEYS = {
    "payable_by_sku": ["link_id", "sku", "pending"],
    "payable_by_factory": ["factory", "pending"],
    "profit_by_sku": ["link_id", "sku"],
    "gmv_by_sku": ["link_id", "sku"],
    "totals": [],
}
MONTHS = [("2024-10-01", "2024-10-31"), ("2024-11-01", "2024-11-30"), ("2024-12-01", "2024-12-31"), ("2025-01-01", "2025-01-31")]
DEFAULT_RANGES = [*MONTHS, (schemas.PERIOD_START, schemas.DEFAULT_RUN_DATE)]


def _date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def range_days(spark: SparkSession, ranges: list[tuple]) -> DataFrame:
    """(start_date, end_date, period) for every day of every range, both ends included."""
    rows = spark.createDataFrame([(_date(s), _date(e)) for s, e in ranges], "start_date date, end_date date").distinct()
    return rows.withColumn("period", F.explode(F.transform(F.sequence("start_date", "end_date"), lambda d: F.date_format(d, "yyyy-MM-dd"))))


def _added(report: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    types = {f.name: f.dataType for f in report.schema}
    return report.groupBy(*keys).agg(*[F.sum(c).cast(types[c]).alias(c) for c in values])


# --- totals of any range -----------------------------------------------------------


def range_totals(archive: Archive, ranges: list[tuple]) -> DataFrame:
    """Totals of each range (start, end) from the stored daily totals alone; days without any count as zero."""
    daily = archive.read("reports/totals").withColumn("ad_spend", F.col("charged"))
    values = ["lines", "payable_total", "profit_total", "gmv", "refund", "ad_spend"]
    rows = range_days(archive.spark, ranges).join(daily.select("period", *values), "period", "left")
    return _added(rows, ["start_date", "end_date"], values).fillna(0)


def _store_ranges(archive: Archive, ranges: list[tuple]) -> None:
    totals = range_totals(archive, ranges).withColumn("range", F.concat_ws("_to_", "start_date", "end_date"))
    archive.write(totals, "ranges", "range", [_label(_date(s), _date(e)) for s, e in ranges])


def report_ranges(spark: SparkSession, out: str, ranges: list[tuple]) -> None:
    """Store the totals of the ranges; those stored earlier stay."""
    for start, end in ranges:
        check_range(start, end)
    archive = Archive(spark, out)
    _store_ranges(archive, ranges)
    archive.commit()


def stored_ranges(spark: SparkSession, out: str) -> DataFrame:
    return Archive(spark, out).read("ranges").drop("range")


# --- after some days changed ----------------------------------------------------------


def _label(start: dt.date, end: dt.date) -> str:
    return f"{start.isoformat()}_to_{end.isoformat()}"


def update_ranges(archive: Archive, start, end) -> None:
    """Bring everything stored for a range that holds a day of [start, end] up to date with the stored days."""
    start, end = _date(start), _date(end)
    if "ranges" in archive:
        touched = archive.read("ranges").filter((F.col("start_date") <= end) & (F.col("end_date") >= start))
        stale = [tuple(r) for r in touched.select("start_date", "end_date").collect()]  # one row for each range
        if stale:
            _store_ranges(archive, stale)
    periods = [part.removeprefix("period=") for part in archive.tables["reports/totals"].parts]
    labels = [period.split("_to_") for period in periods if "_to_" in period]
    stale = [(_date(a), _date(b)) for a, b in labels if _date(a) <= end and _date(b) >= start and (_date(a), _date(b)) != (start, end)]
    if stale:
        for name, keys in REPORT_KEYS.items():
            _update_report(archive, f"reports/{name}", keys, stale)


def _update_report(archive: Archive, name: str, keys: list[str], ranges: list[tuple]) -> None:
    """Replace the partitions of whole ranges in a stored report by the sums of their days."""
    report = archive.read(name)
    values = [c for c in report.columns if c not in (*keys, "period")]
    rows = range_days(archive.spark, ranges).join(report, "period")
    if "charged" in values:  # spend stands on whole ranges only
        rows = rows.withColumn("ad_spend", F.col("charged"))
    whole = _added(rows, ["start_date", "end_date", *keys], values).withColumn("period", F.concat_ws("_to_", "start_date", "end_date"))
    whole = whole.select(report.columns).hint("rebalance", "period")
    archive.write(whole, name, "period", [_label(*r) for r in ranges], archive.tables[name].fmt)
