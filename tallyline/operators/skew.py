"""Attaching a per-key value to rows when a few keys hold a large share of the rows.

A plain shuffle join sends every row of a key to one task.  Here keys with more
than ``max_rows_per_task`` rows are split: their rows get a salt from a hash of
a row id, and the per-key value is replicated once per salt.  The hot-key list
is broadcast; it has at most ``total_rows / max_rows_per_task`` entries, so its
size is bounded by construction, not by luck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS_PER_TASK = 250_000


def salt_rows(rows: DataFrame, salts: DataFrame, key: str, row_id: str, salt_col: str = "_salt") -> DataFrame:
    """Give each row a salt in [0, salts of its key): a hash of its row id for hot keys, 0 otherwise.

    Only hot keys (more than one salt) are broadcast; there are at most
    ``total rows / max_rows_per_task`` of them.
    """
    hot = F.broadcast(salts.filter(F.col("_salts") > 1).select(F.col(key).alias("_hot_key"), "_salts"))
    salt = F.when(
        F.col("_salts").isNotNull(), F.pmod(F.xxhash64(F.col(row_id)), F.col("_salts").cast("long"))
    ).otherwise(F.lit(0))
    return (
        rows.join(hot, rows[key].eqNullSafe(hot["_hot_key"]), "left")
        .withColumn(salt_col, salt.cast("int"))
        .drop("_hot_key", "_salts")
    )


def attach_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    count_col: str,
    row_id: str,
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Left-join ``per_key`` (one row per ``key``, with a row count ``count_col``) onto ``rows``.

    Keys over the limit are spread over ``ceil(count / max_rows_per_task)`` salted
    join keys, so no task receives more than about ``max_rows_per_task`` rows of a key.
    """
    limit = int(max_rows_per_task)
    with_salts = per_key.withColumn(
        "_salts", F.when(F.col(count_col) > limit, F.ceil(F.col(count_col) / F.lit(limit))).otherwise(F.lit(1)).cast("int")
    )
    salted_rows = salt_rows(rows, with_salts.select(key, "_salts"), key, row_id)
    values = [c for c in per_key.columns if c not in (key, count_col)]
    salted_values = with_salts.select(
        F.col(key).alias("_k"), F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"), *values
    )
    joined = salted_rows.join(
        salted_values,
        (salted_rows[key] == salted_values["_k"]) & (salted_rows["_salt"] == salted_values["_salt"]),
        "left",
    )
    return joined.drop("_k", salted_values["_salt"]).drop("_salt")


def attach_small_values(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    count_col: str,
    row_id: str,
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
) -> DataFrame:
    """``attach_per_key`` for text keys with small values, in fewer shuffles: ``per_key`` is shuffled by its key only.

    The values of keys over the limit are broadcast, at most ``total rows / max_rows_per_task`` of them, and the
    rows of these keys are dealt out by their row id.
    """
    values = [c for c in per_key.columns if c not in (key, count_col)]
    is_hot = F.col(count_col) > int(max_rows_per_task)

    def packed(part: DataFrame, name: str) -> DataFrame:
        return part.select(F.col(key).alias(f"{name}_key"), F.struct(*values).alias(name))

    hot, other = packed(per_key.filter(is_hot), "_hot"), packed(per_key.filter(~is_hot), "_other")
    marked = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    alone = F.concat(F.lit("\0"), F.col(row_id))  # matches no key
    by = F.when(F.col("_hot_key").isNotNull() | F.col(key).isNull(), alone).otherwise(F.col(key))
    joined = marked.withColumn("_by", by).join(other, F.col("_by") == F.col("_other_key"), "left")
    found = F.coalesce("_hot", "_other")
    return joined.select(*rows.columns, *[found[c].alias(c) for c in values])


def attach_by_day(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    count_col: str,
    row_id: str,
    day: str,
    day_sizes: DataFrame,
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
) -> DataFrame:
    """``attach_small_values`` for rows that are stored by ``day``: they move once, to the other rows of their day.

    ``per_key`` lists in ``day`` the days that a key has rows on, and its values are sent to each of them.  ``day_sizes``
    (day, count) has a row for each day
    of ``rows``; days over the limit are dealt out to several tasks by key.
    """
    limit = int(max_rows_per_task)
    values = [c for c in per_key.columns if c not in (key, count_col, day)]
    is_hot = F.col(count_col) > limit
    hot = per_key.filter(is_hot).select(F.col(key).alias("_hot_key"), F.struct(*values).alias("_hot"))
    marked = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left").drop("_hot_key").withColumn("_is_row", F.lit(True))
    parts = day_sizes.select(day, F.ceil(F.col("count") / limit).alias("_parts"))
    sent = per_key.filter(~is_hot & F.col(key).isNotNull()).select(F.explode(day).alias(day), key, F.struct(*values).alias("_sent"))
    sent = sent.join(F.broadcast(parts), day, "semi")
    # Rows that await no value are dealt out by their id, which matches no key.
    alone = F.concat(F.lit("\0"), F.col(row_id))
    by = F.when(F.col("_hot").isNotNull() | F.col(key).isNull(), alone).otherwise(F.col(key))
    together = (
        marked.unionByName(sent, allowMissingColumns=True)
        .join(F.broadcast(parts), day, "left")
        .withColumn("_part", F.pmod(F.xxhash64(by), F.coalesce("_parts", F.lit(1))).cast("int"))
        .drop("_parts")
        .repartition(day, "_part")
    )
    of_key = F.first("_sent", ignorenulls=True).over(Window.partitionBy(day, "_part", by))
    found = F.coalesce("_hot", "_found")
    return together.withColumn("_found", of_key).filter("_is_row").select(*rows.columns, *[found[c].alias(c) for c in values])
