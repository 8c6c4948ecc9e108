"""Operators on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from builders import D, order_row, tables

from tallyline import schemas
from tallyline.operators import analytics, checks, prices, reconcile, reports
from tallyline.plans import queries
from tallyline.plans.pipeline import Pipeline, with_position
from tallyline.session import fresh_store
from tallyline.sources import store


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def listing(link, sheet="s", start=1, end=3, **more):
    c = {"fac_name": "F0", "use_v2": None, "rename_cols": None, "replace_char": None} | more
    return (link, sheet, c["fac_name"], start, end, c["use_v2"], c["rename_cols"], c["replace_char"])


def test_listing_problems_are_reported_where_the_caller_says(spark):
    folder, out = fresh_store(spark, "listings"), fresh_store(spark, "problems")
    config = [listing("A"), listing("B", start=3, end=3), listing("C", sheet="　 "), listing("D", use_v2=True, replace_char=[("a", "b")])]
    spark.createDataFrame(config, schemas.LINK_CONFIG).write.parquet(f"{folder}/link_config.parquet")
    found = {r.link_id: r for r in queries.load_link_config(spark, folder, out).collect()}
    assert len(found) == 4 and found["D"].use_v2 and found["D"].replacements == 1 and found["A"].priced_rows == 2
    assert rows(store.read_table(spark, f"{out}/link_problems").select("link_id", "problem")) == [("B", "empty_range"), ("C", "blank_sheet")]


def shop(spark):
    """Two orders in the manifest, one that is not, and a manifest order that the export lacks."""
    red, blue = "颜色分类:red", "颜色分类:blue"
    orders = [
        order_row("S1", "T1", 30, order_paid=50, sku_raw=red, tracking="P1"),
        order_row("S2", "T1", 20, order_paid=50, sku_raw=blue, tracking="P1", created="2024-11-01 11:00:00"),
        order_row("S3", "S3", 30, sku_raw=red, tracking="P3"),
        order_row("S4", "S4", 15, sku_raw="颜色分类:green", tracking="P4"),
        order_row("S5", "S5", 15, sku_raw="颜色分类:green", status="WAIT_SELLER_SEND"),
    ]
    cells = [("s", 2, ["red", None, "10", "3", None, None, "30", None, None, None, "F1"]), ("s", 3, ["blue", None, "5", "2", None, None, "20", None, None, None, "F2"])]
    manifest = [("T1", "P1", dt.datetime(2024, 11, 2), "W"), ("T1", "P1", dt.datetime(2024, 11, 2), "W"), ("S4", "P4", dt.datetime(2024, 11, 2), "W"), ("X", None, dt.datetime(2024, 11, 2), "W")]
    return tables(spark, orders=orders, price_cells=cells, link_config=[listing("L1")], manifest=manifest,
                  settlements=[{"settle_id": "b1", "sub_trade_id": "S1", "settled": D("28")}],
                  marketing=[{"bill_id": f"m{i}", "sub_trade_id": s, "plan_id": p, "plan_name": "n", "plan_fee": D(fee)}
                             for i, (s, p, fee) in enumerate([("S1", "A", "1.5"), ("S1", "A", "0.5"), ("S3", "A", "1"), ("S3", "B", "2"), ("X", "B", "9")])])


def test_reconciliation(spark):
    t = shop(spark)
    detail = Pipeline(t).wide_detail
    lines = reconcile.shipped_lines(detail, t["manifest"])
    # S2 is the newest line of parcel P1, so it bears the postage: 5 + 2; S1 owes its cost of 10 only.
    assert rows(lines.select("sub_trade_id", "payable")) == [("S1", D("10.00")), ("S2", D("7.00")), ("S4", D("0.00"))]
    assert rows(reconcile.missing_shipments(t["manifest"], detail)) == [("X", 1)]
    assert rows(reconcile.shipped_by_factory(lines)) == [("F1", D("10.00")), ("F2", D("7.00"))]
    assert rows(reconcile.shipped_total(lines)) == [(3, D("17.00"))]
    view = reconcile.shipment_view(lines).filter("`子订单编号` = 'S2'").first().asDict()
    assert view == {
        "子订单编号": "S2", "订单编号": "T1", "订单状态": "SUCCESS", "数量": 1, "Sku名字": "blue", "链接Id": "L1",
        "订单创建时间": dt.datetime(2024, 11, 1, 11), "快递号": "P1", "退款单发货状态": None, "退款状态": None, "是否刷单": False,
        "货款": D("7.00"), "厂家名": "F2",
    }


def test_unpriced_pairs_and_price_template(spark):
    pipe = Pipeline(shop(spark))
    assert rows(checks.check_price_coverage(pipe.lines_with_sku, pipe.prices)) == [("L1", "green", 2)]
    template = prices.price_template(pipe.lines_with_sku)
    assert rows(template) == [("L1", sku, D("4.00"), D("2.00"), D("7.00")) for sku in ("blue", "green", "red")]


def test_plans_and_unsettled_lines(spark):
    t = shop(spark)
    pipe = Pipeline(t)
    assert rows(analytics.plan_spend(t["marketing"], pipe.ledger)) == [("A", 2, D("3.00"), D("60.00")), ("B", 1, D("2.00"), D("30.00"))]
    aging = analytics.unsettled_aging(pipe.ledger_with_fake(), "2024-11-12")  # S2, S3 and S4 are eleven days old
    assert rows(aging) == [("8-14", 3, D("65.00"))]


def test_lines_both_done_and_pending_are_found(spark):
    made = spark.createDataFrame([("S1", "T1", "SUCCESS", D("1"), True, True), ("S2", "T1", "WAIT", None, False, True)],
                                 "sub_trade_id string, trade_id string, order_status string, settled decimal(28,2), done boolean, pending boolean")
    assert rows(checks.check_trade_state(made)) == [("S1", "T1", "SUCCESS", D("1.00"))]


def test_display_orders(spark):
    made = spark.createDataFrame([("A", "x", True, 1), ("A", "y", False, 9), ("B", "x", False, 9), ("B", "x", True, 3), ("B", "z", False, 2)],
                                 "link_id string, sku string, pending boolean, lines long")
    order = lambda kind: [tuple(r)[:4] for r in with_position(made, reports.display_order(kind)).orderBy("position").collect()]
    assert order("payable_by_sku") == [("B", "x", True, 3), ("A", "x", True, 1), ("B", "x", False, 9), ("A", "y", False, 9), ("B", "z", False, 2)]
    assert [r[:2] for r in order("gmv_by_sku")] == [("B", "x"), ("B", "x"), ("B", "z"), ("A", "y"), ("A", "x")]
    assert [r[:2] for r in order("price_template")][0] == ("A", "x")


def test_ledger_order_is_newest_first_then_listing_then_line(spark):
    folder = fresh_store(spark, "ledger-order")
    orders = [order_row("S1", "S1", 1, created="2024-11-01 10:00:00"), order_row("S9", "S9", 1, created="2024-11-01 10:00:00"),
              order_row("S2", "S2", 1, created="2024-11-01 10:00:00", link="L2"), order_row("S3", "S3", 1, created="2024-11-02 10:00:00", link="L0")]
    for name, table in tables(spark, orders=orders)._cache.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    assert [r.sub_trade_id for r in queries.ledger_order(spark, folder).orderBy("position").collect()] == ["S3", "S2", "S9", "S1"]


def test_quarantine_and_archive_run(spark):
    folder = fresh_store(spark, "archive")
    orders = [order_row("S1", "S1", 30), order_row("S2", "S2", 20, goods=19), order_row("S3", "S3", 10, sku_raw="bad", order_paid=11),
              order_row("S4", "S4", 40, paid_time="2024-12-01 00:00:00", created="2024-11-30 23:00:00")]
    charge = {"charge_id": 1, "charge_time": dt.datetime(2024, 11, 3), "amount": D("2.50"), "direction": "DEBIT"}
    for name, table in tables(spark, orders=orders, ad_charges=[charge])._cache.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    assert rows(queries.quarantine_lines(spark, folder)) == [("S2", "S2", "line_balance"), ("S3", "S3", "order_balance,parseable")]
    found = queries.archive_run(spark, folder, "2024-11-30").first()  # S4 is paid a day later
    assert (found.lines, found.gmv, found.ad_spend) == (1, D("30.00"), D("2.50"))
