"""The inputs of a run as people deliver them: portal workbooks, price workbooks and JSON settings.

A delivery is a folder with

* a subfolder for each export, named like its table (``order_lines``, ``refunds``, ...), with header-row
  workbooks, plain or zipped; an export may span several files;
* ``prices``: the price workbooks;
* ``link_config.json`` and ``fake_trades.json``: the listing settings and the non-genuine orders.

The portal gives bills and refunds neither record ids nor dates, so every row counts on its own, even
if it equals another: its file and row serve as its id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline import schemas
from tallyline.session import materialize
from tallyline.sources import config, store
from tallyline.sources.exports import MissingColumnError
from tallyline.sources.tables import Tables
from tallyline.sources.workbooks import read_by_header, read_workbooks, workbook_files


def _typed(field: schemas.Field) -> Column:
    """A cell's text as the field's type, with portal terms as the status texts they stand for."""
    text = F.col(f"`{field.header}`")
    if isinstance(field.dtype, T.StringType):
        for term, status in schemas.PORTAL_TERMS.get(field.name, {}).items():
            text = F.when(text == term, F.lit(status)).otherwise(text)
        return text
    number = F.when(F.trim(text) != "", text)  # an empty text cell holds no number
    return number.cast("decimal(38,8)").cast(field.dtype)  # a sheet may write the whole number 2 as 2.0


def read_delivered(spark: SparkSession, folder: str, spec: schemas.ExportSpec) -> DataFrame:
    """The typed table of one export from its workbooks; columns that the portal does not deliver are null.

    A delivery without a file, or a file without a needed header, fails by name.
    """
    path = os.path.join(folder, spec.name)
    if not store.path_exists(spark, path) or workbook_files(spark, path).select("path").isEmpty():
        raise FileNotFoundError(f"export {spec.name} was not delivered: no workbook in {path}")
    delivered = [f for f in spec.fields if f.header is not None]
    records = materialize(read_by_header(spark, path, [f.header for f in delivered]), spec.name)
    broken = records.filter("missing is not null").select("origin", "missing").first()
    if broken:
        raise MissingColumnError(f"export {spec.name}: {broken.origin} lacks the columns {broken.missing}")
    own_id = F.col("origin") if isinstance(spec.fields[0].dtype, T.StringType) else F.xxhash64("origin")
    columns = []
    for f in spec.fields:
        value = _typed(f) if f.header is not None else own_id if f.name == spec.record_id else F.lit(None)
        columns.append(value.cast(f.dtype).alias(f.name))
    return records.select(columns)


def _needed(spark: SparkSession, folder: str, name: str) -> str:
    path = os.path.join(folder, name)
    if not store.path_exists(spark, path):
        raise FileNotFoundError(f"{name} was not delivered: {path}")
    return path


def delivered_tables(spark: SparkSession, folder: str) -> Tables:
    """All inputs of a run from the files of a delivery."""
    tables = {spec.name: read_delivered(spark, folder, spec) for spec in schemas.EXPORTS}
    tables["price_cells"] = materialize(read_workbooks(spark, _needed(spark, folder, "prices")), "price-cells")
    tables["link_config"] = config.read_link_config_json(spark, _needed(spark, folder, "link_config.json"))
    tables["fake_trades"] = config.read_id_list_json(spark, _needed(spark, folder, "fake_trades.json"))
    return Tables(spark, None, tables)
