"""Hand-kept configuration files: the listing config and the list of non-genuine orders, as JSON.

The listing config is one JSON object keyed by listing id, each value giving
``sheet``, ``fac_name``, ``start_row``, ``end_row`` and optionally ``use_v2``,
``rename_cols`` (whole-name renames) and ``replace_char`` (literal replacements,
applied in the order written).  Files are read whole with ``wholetext`` and
parsed with ``from_json``; the object's entries become one row per listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline import schemas

_ENTRY = T.StructType(
    [
        T.StructField("sheet", T.StringType()),
        T.StructField("fac_name", T.StringType()),
        T.StructField("start_row", T.LongType()),
        T.StructField("end_row", T.LongType()),
        T.StructField("use_v2", T.BooleanType()),
        T.StructField("rename_cols", T.MapType(T.StringType(), T.StringType())),
        T.StructField("replace_char", T.MapType(T.StringType(), T.StringType())),
    ]
)


def read_link_config_json(spark: SparkSession, path: str) -> DataFrame:
    """Listing config JSON files into the typed ``link_config`` table (rules as ordered arrays)."""
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.explode(F.from_json("value", T.MapType(T.StringType(), _ENTRY))).alias("link_id", "c"))

    def rules(col: str, a: str, b: str):
        return F.transform(F.map_entries(F.col(f"c.{col}")), lambda e: F.struct(e["key"].alias(a), e["value"].alias(b)))

    return parsed.select(
        "link_id",
        F.col("c.sheet").alias("sheet"),
        F.col("c.fac_name").alias("fac_name"),
        F.col("c.start_row").alias("start_row"),
        F.col("c.end_row").alias("end_row"),
        F.col("c.use_v2").alias("use_v2"),
        rules("rename_cols", "from_name", "to_name").alias("rename_cols"),
        rules("replace_char", "find", "replace_with").alias("replace_char"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.LINK_CONFIG.fields])


def read_id_list_json(spark: SparkSession, path: str, column: str = "trade_id") -> DataFrame:
    """A JSON array of ids (the non-genuine order list) as distinct rows."""
    text = spark.read.text(path, wholetext=True)
    ids = text.select(F.explode(F.from_json("value", T.ArrayType(T.StringType()))).alias(column))
    return ids.filter(F.col(column).isNotNull()).distinct()
