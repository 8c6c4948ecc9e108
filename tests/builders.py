"""Small typed tables built in tests.  All ids, names and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyline import schemas
from tallyline.sources.tables import Tables

D = Decimal


def order_row(sub, trade, paid, *, refund=None, status="SUCCESS", created="2024-11-01 10:00:00", qty=1,
              sku_raw="颜色分类:red", link="L1", tracking=None, payment="P1", order_paid=None,
              goods=None, postage=D("0"), total=None, paid_time="2024-11-01 10:05:00"):
    paid = D(str(paid))
    return {
        "sub_trade_id": sub, "trade_id": trade, "goods_fee": paid if goods is None else D(str(goods)),
        "payment_id": payment, "buyer_postage": postage, "total_fee": paid if total is None else D(str(total)),
        "order_paid": paid if order_paid is None else D(str(order_paid)), "paid": paid, "order_status": status,
        "created_time": created, "paid_time": paid_time, "qty": qty, "supplier_name": None,
        "refund": None if refund is None else D(str(refund)), "sku_raw": sku_raw, "link_id": link,
        "tracking_no": tracking,
    }


def frame(spark: SparkSession, spec: schemas.ExportSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r.get(f.name) for f in spec.fields) for r in rows], spec.schema)


def tables(spark: SparkSession, *, orders, settlements=(), refunds=(), marketing=(), insurance=(), promotion=(),
           credit=(), ad_charges=(), price_cells=(), link_config=(), fake_trades=(), manifest=()) -> Tables:
    t = {
        "order_lines": frame(spark, schemas.ORDER_LINES, list(orders)),
        "settlements": frame(spark, schemas.SETTLEMENTS, list(settlements)),
        "refunds": frame(spark, schemas.REFUNDS, list(refunds)),
        "marketing": frame(spark, schemas.MARKETING, list(marketing)),
        "insurance": frame(spark, schemas.INSURANCE, list(insurance)),
        "promotion": frame(spark, schemas.PROMOTION, list(promotion)),
        "credit": frame(spark, schemas.CREDIT, list(credit)),
        "ad_charges": frame(spark, schemas.AD_CHARGES, list(ad_charges)),
        "price_cells": spark.createDataFrame(list(price_cells), schemas.PRICE_CELLS),
        "link_config": spark.createDataFrame(list(link_config), schemas.LINK_CONFIG),
        "fake_trades": spark.createDataFrame([(x,) for x in fake_trades], schemas.FAKE_TRADES),
        "manifest": spark.createDataFrame(list(manifest), schemas.MANIFEST),
    }
    return Tables(spark, None, t)


T0 = dt.datetime(2024, 11, 5, 12, 0, 0)
