"""Parsing the order export's SKU text ``key:value;key:value`` with built-in array functions.

A segment is the text between ';'.  Its key is the text before its first ':'
and its value the text after that colon up to the next ':' or the segment end.
A segment without ':' has no key.  Everything stays JVM-side: ``split``,
``transform``, ``filter`` and ``array_distinct`` instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.schemas import PRIMARY_ATTR


def _segments(raw: Column) -> Column:
    return F.split(raw, ";", -1)


def sku_pairs(raw: Column) -> Column:
    """Array of struct(key, value, has_colon) for each segment.

    Select it once as a column and pass that column to the functions below
    (``pairs=``) to parse each SKU text a single time.
    """

    def pair(seg: Column) -> Column:
        parts = F.split(seg, ":", -1)
        has_colon = F.size(parts) > 1
        return F.struct(
            F.when(has_colon, parts.getItem(0)).alias("key"),
            F.when(has_colon, F.replace(parts.getItem(1), F.lit("\t"), F.lit(""))).alias("value"),
            has_colon.alias("has_colon"),
        )

    return F.transform(_segments(raw), pair)


def has_primary(raw: Column, primary: str = PRIMARY_ATTR, pairs: Column | None = None) -> Column:
    pairs = sku_pairs(raw) if pairs is None else pairs
    return F.exists(pairs, lambda p: p["key"] == F.lit(primary))


def all_segments_keyed(raw: Column, pairs: Column | None = None) -> Column:
    pairs = sku_pairs(raw) if pairs is None else pairs
    return F.forall(pairs, lambda p: p["has_colon"])


def sku_primary(raw: Column, primary: str = PRIMARY_ATTR, pairs: Column | None = None) -> Column:
    """Value of the first segment keyed ``primary``, tabs removed; null when there is none."""
    pairs = sku_pairs(raw) if pairs is None else pairs
    hits = F.filter(pairs, lambda p: p["key"] == F.lit(primary))
    return F.try_element_at(hits, F.lit(1))["value"]


def sku_extended(raw: Column, primary: str = PRIMARY_ATTR, pairs: Column | None = None) -> Column:
    """Values of the other keys in first-seen key order, then the primary value, joined by '-'.

    For a repeated key the last value wins but the key keeps its first position.
    Null when a segment lacks ':', when there is no primary key, or the text is null.
    """
    pairs = sku_pairs(raw) if pairs is None else pairs
    keys = F.array_distinct(F.transform(pairs, lambda p: p["key"]))
    others = F.filter(keys, lambda k: k != F.lit(primary))

    def last_value(k: Column) -> Column:
        return F.element_at(F.filter(pairs, lambda p: p["key"] == k), -1)["value"]

    primary_last = F.element_at(F.filter(pairs, lambda p: p["key"] == F.lit(primary)), -1)["value"]
    joined = F.array_join(F.concat(F.transform(others, last_value), F.array(primary_last)), "-")
    ok = raw.isNotNull() & F.forall(pairs, lambda p: p["has_colon"]) & F.exists(
        pairs, lambda p: p["key"] == F.lit(primary)
    )
    return F.when(ok, joined)


def sku_parse_ok(raw: Column, primary: str = PRIMARY_ATTR, pairs: Column | None = None) -> Column:
    """True when the SKU text can be priced: not null, every segment keyed, the primary key present."""
    pairs = sku_pairs(raw) if pairs is None else pairs
    ok = raw.isNotNull() & all_segments_keyed(raw, pairs) & has_primary(raw, primary, pairs)
    return F.coalesce(ok, F.lit(False))
