"""Reading the seller exports by their specs, and limiting them to a run's window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions import times
from tallyline.schemas import ExportSpec


class MissingColumnError(ValueError):
    """An export lacks a column its spec requires."""


def select_spec(df: DataFrame, spec: ExportSpec) -> DataFrame:
    """Select the spec's columns by name or portal header, cast and rename them.

    Extra columns are ignored; a missing one raises ``MissingColumnError``.
    Values are not cleaned: nulls, repeats and odd text pass through.
    """
    present = set(df.columns)
    cols: list[Column] = []
    missing: list[str] = []
    for f in spec.fields:
        if f.name in present:
            src = f.name
        elif f.header is not None and f.header in present:
            src = f.header
        else:
            missing.append(f.name)
            continue
        cols.append(F.col(f"`{src}`").cast(f.dtype).alias(f.name))
    if missing:
        raise MissingColumnError(f"{spec.name}: missing required columns {missing}")
    return df.select(*cols)


def empty_export(spark: SparkSession, spec: ExportSpec) -> DataFrame:
    """A typed table with no rows, for an export that came back empty."""
    return spark.createDataFrame([], spec.schema)


def read_export(spark: SparkSession, path: str, spec: ExportSpec, fmt: str = "parquet") -> DataFrame:
    """Read one export (Parquet, or CSV with a header row) into its typed columns."""
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", "true").option("encoding", "UTF-8")
    return select_spec(reader.format(fmt).load(path), spec)


def day_start(day: str | dt.date, plus_days: int = 0) -> Column:
    """Midnight of ``day + plus_days`` as a wall-clock (zone-less) timestamp, whatever the session zone."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return F.expr(f"TIMESTAMP_NTZ '{(d + dt.timedelta(days=plus_days)).isoformat()} 00:00:00'")


def orders_in_window(start: str, run_date: str) -> Column:
    """Orders paid in [start, run_date + 1 day); unpaid rows (no paid time) stay, as the export lists them."""
    paid_ts = times.parse_created(F.col("paid_time"))
    return F.col("paid_time").isNull() | ((paid_ts >= day_start(start)) & (paid_ts < day_start(run_date, 1)))


def time_in_window(time_col: str, start: str, end_exclusive_days: int, run_date: str) -> Column:
    """Rows whose ``time_col`` is in [start 00:00, run_date + end_exclusive_days 00:00)."""
    c = F.col(time_col)
    return (c >= day_start(start)) & (c < day_start(run_date, end_exclusive_days))


def windows(start: str, run_date: str) -> dict[str, Column]:
    """Which rows of each export a run date's window keeps."""
    kept = {
        "order_lines": orders_in_window(start, run_date),
        "refunds": time_in_window("applied_time", start, schemas.REFUND_GRACE_DAYS, run_date),
        "ad_charges": time_in_window("charge_time", start, 1, run_date),
    }
    for name in ("settlements", "marketing", "insurance", "promotion", "credit"):
        kept[name] = time_in_window(schemas.SPEC_BY_NAME[name].time_col, start, schemas.BILL_GRACE_DAYS + 1, run_date)
    return kept


def source_window(tables: dict[str, DataFrame], start: str, run_date: str) -> dict[str, DataFrame]:
    """Limit each raw source to the window a run date asks for.

    Orders by payment time up to the run date, refunds three days past it, the
    five bills one day past it (by bill date, inclusive), advertising charges up
    to the run date.  Rows are kept whole, repeats included.
    """
    return dict(tables) | {name: tables[name].filter(kept) for name, kept in windows(start, run_date).items()}


def source_windows(tables: dict[str, DataFrame], start: str, run_dates: list[str]) -> dict[str, DataFrame]:
    """``source_window`` for several run dates at once, given in ascending order.

    A row that one run date keeps is kept by all later ones, so each row is returned once,
    with ``first_run``: the place of the first run date that keeps it.
    """
    kept = [windows(start, run_date) for run_date in run_dates]

    def first_run(name: str) -> Column:
        return F.coalesce(*[F.when(k[name], F.lit(place)) for place, k in enumerate(kept)])

    return dict(tables) | {name: tables[name].withColumn("first_run", first_run(name)).filter("first_run is not null") for name in kept[0]}
