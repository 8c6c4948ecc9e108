"""Name suggestions, baskets, fee percentiles and closings against plain Python over the same rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyline.operators.checks import check_price_coverage
from tallyline.plans import baskets, closings, fees, suggestions
from tallyline.plans.pipeline import Pipeline
from tallyline.sources import versions
from tallyline.sources.tables import Tables


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def nearest_names(pairs, priced, most):
    """Expected rows, from comparing every name: pairs (link_id, sku, lines), priced {(link_id, sku)}."""
    own = defaultdict(set)
    for link, sku in priced:
        own[link].add(sku)
    every, out = {sku for _, sku in priced}, set()
    for link, sku, lines in pairs:
        near = sorted((edits(sku, n), n) for n in own.get(link, every))[:most] if sku is not None else []
        out |= {(link, sku, i + 1, lines, name, d) for i, (d, name) in enumerate(near)} or {(link, sku, 1, lines, None, None)}
    return out


def test_suggestions_equal_comparing_every_name(spark, sf_small):
    pipe = Pipeline(Tables(spark, sf_small))
    pairs = [tuple(r) for r in check_price_coverage(pipe.lines_with_sku, pipe.prices).select("link_id", "sku", "lines").collect()]
    priced = {tuple(r) for r in pipe.prices.select("link_id", "sku").collect()}
    assert {tuple(r) for r in suggestions.sku_name_suggestions(spark, sf_small).collect()} == nearest_names(pairs, priced, 3)


def test_suggestions_for_odd_names(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "BLOCK", 2)  # several blocks of names
    pairs = [("A", "红色😀", 2), ("A", None, 1), ("B", "bleu ", 5), ("B", "", 1), ("C", "红", 1)]  # made-up names
    priced = {("A", "红色"), ("A", "红色?"), ("D", "blue"), ("D", "bleu"), ("E", "Bleu"), ("E", "绿"), ("E", "blue")}
    make = lambda rows, schema: spark.createDataFrame(sorted(rows, key=str), schema)
    found = suggestions.suggest_names(make(pairs, "link_id string, sku string, lines long"), make(priced, "link_id string, sku string"))
    assert {tuple(r) for r in found.collect()} == nearest_names(pairs, priced, 3)
    nothing = suggestions.suggest_names(make(pairs, "link_id string, sku string, lines long"), make([], "link_id string, sku string"))
    assert {tuple(r) for r in nothing.collect()} == nearest_names(pairs, set(), 3)


def test_rules_equal_counting_every_set(spark):
    rng = random.Random(4)  # made-up orders of up to five items, some of which go together
    orders = {f"T{i}": rng.sample("abcdefgh", rng.choice([1, 1, 2, 3])) + (["x", "y"] if i % 9 == 0 else []) for i in range(200)}
    lines = spark.createDataFrame([(t, "L", s) for t, items in orders.items() for s in items * 2], "trade_id string, link_id string, sku string")
    held = Counter(tuple(sorted(s)) for items in orders.values() for n in range(1, 6) for s in itertools.combinations(sorted(f"L|{i}" for i in set(items)), n))
    least, want = max(3, math.ceil(200 * 0.02)), {}
    for items, n in held.items():
        for one in items if len(items) > 1 and n >= least else ():
            rest = tuple(i for i in items if i != one)
            want[rest, one] = (n, n / held[rest], n / held[rest] / (held[one,] / 200))
    found = {(tuple(r.antecedent), r.consequent): (r.orders, r.confidence, r.lift) for r in baskets.item_rules(lines, 3, 2.0).collect()}
    assert found.keys() == want.keys() and len(found) > 10
    assert all(found[k] == pytest.approx(want[k]) for k in want)
    assert baskets.item_rules(lines.limit(0)).collect() == []


def test_percentiles_stay_within_a_hundredth_of_the_lines(spark, sf_mid):
    lines = Pipeline(Tables(spark, sf_mid)).ledger_with_fake().filter("not is_fake and settled is not null and paid > 0")
    rows = [tuple(r) for r in lines.select(F.date_format("order_date", "yyyy-MM-dd"), fees.burden()).collect()]
    wanted = [*fees.DEFAULT_RANGES, ("2024-11-11", "2024-11-11"), ("2024-11-05", "2024-12-24"), ("2030-01-01", "2030-01-02")]
    found = {(str(r.start_date), str(r.end_date)): r for r in fees.fee_burden_percentiles(spark, sf_mid, wanted).collect()}
    assert len(found) == len(wanted)
    for start, end in wanted:
        values, got = sorted(v for day, v in rows if start <= day <= end), found[start, end]
        assert got.lines == len(values)
        for name, q in fees.SHARES.items():
            if not values:
                assert got[name] is None
                continue
            ranks = [i + 1 for i, v in enumerate(values) if v == got[name]]
            exact, room = math.ceil(q * len(values)), max(1, 0.01 * len(values))
            assert ranks and ranks[0] - room <= exact <= ranks[-1] + room


def test_closings_follow_the_books(spark, sf_small):
    dates = ["2024-12-31", "2024-10-31", "2024-11-30", "2024-11-30"]
    found = {(str(r.closing), r.order_month): r for r in closings.month_end_closings(spark, sf_small, dates).collect()}
    assert {c for c, _ in found} == set(dates)
    for (closing, month), r in found.items():
        before = {"2024-11-30": "2024-10-31", "2024-12-31": "2024-11-30"}.get(closing)
        assert r.profit_change == (r.profit - found[before, month].profit if (before, month) in found else None)
    assert any(r.profit_change for r in found.values())


def test_readers_see_whole_versions_only(spark, tmp_path):
    path = str(tmp_path / "closing")
    assert versions.published(spark, path) is None
    versions.publish(spark.range(3), path)

    def stop(batches):
        yield from batches
        raise RuntimeError("stopped midway")

    with pytest.raises(Exception, match="stopped midway"):
        versions.publish(spark.range(9).mapInArrow(stop, "id long"), path)
    assert versions.published(spark, path).count() == 3
    versions.publish(spark.range(5), path)
    assert versions.published(spark, path).count() == 5
