"""The price list: one row per listing and SKU, cut from the price workbook's cells.

Both inputs are configuration kept by hand (a workbook and a listing config);
they do not grow with the order volume, so the joins here are against small
tables and the planner's size-checked broadcast applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.checks import unicode_trim
from tallyline.schemas import MONEY

# Workbook columns read for a price row (1-based): A sku, C cost, D postage, G list price, K factory.
CELL_SKU, CELL_COST, CELL_POSTAGE, CELL_PRICE, CELL_FACTORY = 1, 3, 4, 7, 11


def _cell(i: int) -> Column:
    return F.try_element_at(F.col("cells"), F.lit(i))


def load_link_config(link_config: DataFrame) -> DataFrame:
    """One typed row per listing with its rule counts; invalid ranges or blank sheets are flagged."""
    return link_config.select(
        "link_id",
        "sheet",
        "fac_name",
        "start_row",
        "end_row",
        F.coalesce(F.col("use_v2"), F.lit(False)).alias("use_v2"),
        F.coalesce(F.size(F.col("rename_cols")), F.lit(0)).cast("int").alias("renames"),
        F.coalesce(F.size(F.col("replace_char")), F.lit(0)).cast("int").alias("replacements"),
        (F.col("end_row") - F.col("start_row")).alias("priced_rows"),
    ).withColumn(
        "problem",
        F.when(F.col("end_row") < F.col("start_row") + 1, F.lit("empty_range")).when(
            F.coalesce(unicode_trim(F.col("sheet")), F.lit("")) == "", F.lit("blank_sheet")
        ),
    )


def price_sheet_slice(price_cells: DataFrame, link_config: DataFrame) -> DataFrame:
    """Each listing's rows start_row+1..end_row of its sheet, with the raw text of cells A, C, D, G, K."""
    cells = price_cells.dropDuplicates(["sheet", "row_no"])
    cfg = link_config.select("link_id", "sheet", "start_row", "end_row")
    joined = cells.join(
        cfg,
        (cells["sheet"] == cfg["sheet"])
        & (cells["row_no"] >= cfg["start_row"] + 1)
        & (cells["row_no"] <= cfg["end_row"]),
    )
    return joined.select(
        "link_id",
        "row_no",
        _cell(CELL_SKU).alias("raw_sku"),
        _cell(CELL_COST).alias("cost"),
        _cell(CELL_POSTAGE).alias("postage"),
        _cell(CELL_PRICE).alias("price"),
        _cell(CELL_FACTORY).alias("factory"),
    )


def alias_sku(raw_sku: Column, renames: Column) -> Column:
    """Whole-name rename: the first rule whose from_name equals the name exactly; else unchanged."""
    hit = F.try_element_at(F.filter(F.coalesce(renames, F.array()), lambda r: r["from_name"] == raw_sku), F.lit(1))
    return F.coalesce(hit["to_name"], raw_sku)


def normalize_sku(sku: Column, replacements: Column) -> Column:
    """Literal replacements in list order, then outer Unicode white space removed."""
    rules = F.filter(
        F.coalesce(replacements, F.array()),
        lambda r: r["find"].isNotNull() & (F.length(r["find"]) > 0),
    )
    replaced = F.aggregate(
        rules,
        sku,
        lambda acc, r: F.replace(acc, r["find"], F.coalesce(r["replace_with"], F.lit(""))),
    )
    return unicode_trim(replaced)


def _with_rules(slice_rows: DataFrame, link_config: DataFrame) -> DataFrame:
    rules = link_config.select("link_id", "fac_name", "rename_cols", "replace_char")
    return slice_rows.join(rules, "link_id", "left")


def alias_price_skus(slice_rows: DataFrame, link_config: DataFrame) -> DataFrame:
    rows = _with_rules(slice_rows, link_config)
    return rows.select("link_id", "row_no", "raw_sku", alias_sku(F.col("raw_sku"), F.col("rename_cols")).alias("sku"))


def normalize_price_skus(slice_rows: DataFrame, link_config: DataFrame) -> DataFrame:
    rows = _with_rules(slice_rows, link_config)
    aliased = alias_sku(F.col("raw_sku"), F.col("rename_cols"))
    return rows.select("link_id", "row_no", normalize_sku(aliased, F.col("replace_char")).alias("sku"))


def factory_fallback(slice_rows: DataFrame, link_config: DataFrame) -> DataFrame:
    """If any row of a listing lacks a factory (null or blank), all its rows take the default."""
    rows = _with_rules(slice_rows, link_config)
    blank = F.coalesce(unicode_trim(F.col("factory")), F.lit("")) == ""
    per_listing = Window.partitionBy("link_id")
    used_default = F.max(blank.cast("int")).over(per_listing) == 1
    return rows.select(
        "link_id",
        "row_no",
        F.when(used_default, F.col("fac_name")).otherwise(F.col("factory")).alias("factory"),
        used_default.alias("used_default"),
    )


def price_rows(price_cells: DataFrame, link_config: DataFrame) -> DataFrame:
    """Normalised price rows, one per listing and sheet row, before duplicates are removed."""
    slice_rows = price_sheet_slice(price_cells, link_config)
    rows = _with_rules(slice_rows, link_config)
    aliased = alias_sku(F.col("raw_sku"), F.col("rename_cols"))
    blank = F.coalesce(unicode_trim(F.col("factory")), F.lit("")) == ""
    used_default = F.max(blank.cast("int")).over(Window.partitionBy("link_id")) == 1
    return rows.select(
        "link_id",
        "row_no",
        normalize_sku(aliased, F.col("replace_char")).alias("sku"),
        F.col("cost").try_cast(MONEY).alias("cost"),
        F.col("postage").try_cast(MONEY).alias("postage"),
        F.col("price").try_cast(MONEY).alias("price"),
        F.when(used_default, F.col("fac_name")).otherwise(F.col("factory")).alias("factory"),
    )


def _pair_stats(rows: DataFrame) -> DataFrame:
    has_null = F.col("sku").isNull() | F.col("cost").isNull() | F.col("postage").isNull() | F.col("price").isNull()
    return rows.groupBy("link_id", "sku").agg(
        F.count("*").alias("n"),
        F.count_if(has_null).alias("null_rows"),
        F.first("cost").alias("cost"),
        F.first("postage").alias("postage"),
        F.first("price").alias("price"),
        F.first("factory").alias("factory"),
    )


def price_duplicates(rows: DataFrame) -> DataFrame:
    """Pairs defined more than once after normalisation, or with a missing value on any row."""
    stats = _pair_stats(rows)
    dup = stats.filter(F.col("n") > 1).select("link_id", "sku", F.lit("duplicate").alias("reason"), F.col("n"))
    nul = stats.filter(F.col("null_rows") > 0).select(
        "link_id", "sku", F.lit("null").alias("reason"), F.col("null_rows").alias("n")
    )
    return dup.unionByName(nul)


def price_list(rows: DataFrame) -> DataFrame:
    """One row per (link_id, sku) that is defined exactly once with all values present."""
    stats = _pair_stats(rows)
    return stats.filter((F.col("n") == 1) & (F.col("null_rows") == 0)).select(
        "link_id", "sku", "cost", "postage", "price", "factory"
    )


def price_template(lines_with_sku: DataFrame) -> DataFrame:
    """Every (link_id, sku) sold, with placeholder cost 4, postage 2 and price 7."""
    return (
        lines_with_sku.filter(F.col("sku").isNotNull())
        .select("link_id", "sku")
        .distinct()
        .select(
            "link_id",
            "sku",
            F.lit(4).cast(MONEY).alias("cost"),
            F.lit(2).cast(MONEY).alias("postage"),
            F.lit(7).cast(MONEY).alias("price"),
        )
    )
