"""Shipment groups equal a union-find over the same order-parcel edges."""

from __future__ import annotations

from tallyline.plans.graphs import parcel_edges, parcel_groups_of
from tallyline.plans.pipeline import Pipeline
from tallyline.sources.tables import Tables


def test_parcel_groups_match_union_find(spark, sf_mid):
    ledger = Pipeline(Tables(spark, sf_mid)).ledger
    edges = [(r["trade_id"], r["tracking_no"]) for r in parcel_edges(ledger).collect()]
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for trade, parcel in edges:
        a, b = find("t:" + trade), find("p:" + parcel)
        if a != b:
            parent[a] = b
    members: dict[str, list[str]] = {}
    for trade, _ in edges:
        members.setdefault(find("t:" + trade), []).append(trade)
    expected = {}
    for root, trades in members.items():
        trades = sorted(set(trades))
        parcels = {p for t, p in edges if find("t:" + t) == root}
        for t in trades:
            expected[t] = (trades[0], len(trades), len(parcels))
    got = {r["trade_id"]: (r["group_id"], r["group_trades"], r["group_parcels"])
           for r in parcel_groups_of(ledger).collect()}
    assert got == expected
    assert any(v[1] > 1 for v in got.values())
