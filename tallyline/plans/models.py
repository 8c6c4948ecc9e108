"""Learned estimates over the ledger, trained and applied with Spark MLlib.

* ``refund_risk_model``: from completed lines, the chance a line ends in a high
  refund (real refund at least half the payment); open lines are scored.
* ``fake_order_detector``: from the listed non-genuine orders, a score for
  unlisted orders that look alike.
* ``settlement_forecast``: for shipped lines not yet settled, the expected
  settlement amount and date, from what comparable settled lines received.

Every model holds out a deterministic share of its labelled rows (by a hash of
the id, so reruns agree) and reports its held-out quality next to the scores.
Features are built with DataFrame expressions; training and scoring run on the
cluster through ``pyspark.ml`` pipelines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions import measures as m
from tallyline.operators import detail as detail_ops
from tallyline.operators import reconcile
from tallyline.operators.checks import union_all
from tallyline.plans.pipeline import Pipeline
from tallyline.session import materialize
from tallyline.sources.tables import Tables

HOLDOUT_BUCKETS = 5  # one bucket in five is held out
FOLDS = 3  # parts of the orders, each scored by a model of the others
WAITED = (0, 7, 14, 28, 56)  # days a line has already waited, from which on its settlement date is learned


def holdout(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(HOLDOUT_BUCKETS)) == 0


def _classifier(categorical: list[str], numeric: list[str], label: str) -> MLPipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical])
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return MLPipeline(stages=[*indexers, encoder, assembler, lr])


def _auc(scored: DataFrame, label: str) -> float:
    evaluator = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return float(evaluator.evaluate(scored))


# --- refund risk -----------------------------------------------------------------------------


def line_features(lines: DataFrame) -> DataFrame:
    """Order-time features of a ledger line: listing, quantity, payment, discount, hour, weekday, order size."""
    order_size = lines.groupBy("trade_id").agg(F.count("*").cast("double").alias("f_trade_lines"))
    return lines.join(order_size, "trade_id").select(
        "*",
        F.coalesce(F.col("link_id"), F.lit("")).alias("f_link"),
        F.col("qty").cast("double").alias("f_qty"),
        F.log1p(F.col("paid").cast("double")).alias("f_paid"),
        F.coalesce(m.real_discount().cast("double"), F.lit(1.0)).alias("f_discount"),
        F.hour("created_time").cast("double").alias("f_hour"),
        F.dayofweek("created_time").cast("double").alias("f_weekday"),
    )


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score open ledger lines with the learned probability of a high refund.

    Output: one row per open (not done) line with ``risk``, plus the model's
    held-out AUC and training size on every row.
    """
    pipe = Pipeline(Tables(spark, data_dir))
    lines = line_features(
        detail_ops.attach_prices(pipe.lines_with_sku, pipe.prices)
        .withColumn("real_refund", m.real_refund())
        .withColumn("high_refund", m.high_refund().cast("double"))
        .withColumn("done", m.trade_done())
    )
    lines = materialize(lines, "refund-features")  # iterative training rereads its input: fix it once
    labelled = lines.filter(F.col("done"))
    train, test = labelled.filter(~holdout("sub_trade_id")), labelled.filter(holdout("sub_trade_id"))
    model = _classifier(["f_link"], ["f_qty", "f_paid", "f_discount", "f_hour", "f_weekday", "f_trade_lines"], "high_refund").fit(train)
    auc = _auc(model.transform(test), "high_refund")
    scored = model.transform(lines.filter(~F.col("done")))
    return scored.select(
        "sub_trade_id",
        "trade_id",
        "link_id",
        "sku",
        "paid",
        vector_to_array("probability")[1].alias("risk"),
        F.lit(auc).alias("holdout_auc"),
    )


# --- fake orders -------------------------------------------------------------------------------


def order_features(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per parent order: size, amounts, refunds, settlement share, shipping and manifest presence."""
    shipped = reconcile.manifest_trade_set(manifest).select("trade_id", F.lit(1.0).alias("_in_manifest"))
    per_order = ledger.groupBy("trade_id").agg(
        F.count("*").cast("double").alias("f_lines"),
        F.log1p(F.sum("paid").cast("double")).alias("f_paid"),
        F.sum("qty").cast("double").alias("f_qty"),
        F.avg((F.col("refund") > 0).cast("double")).alias("f_refunded"),
        F.avg(F.col("settled").isNotNull().cast("double")).alias("f_settled"),
        F.coalesce(F.avg(F.try_divide(F.col("settled"), F.col("paid")).cast("double")), F.lit(0.0)).alias("f_settle_ratio"),
        F.avg(m.tracked().cast("double")).alias("f_tracked"),
        F.avg(F.hour("created_time").cast("double")).alias("f_hour"),
        F.count_distinct("link_id").cast("double").alias("f_listings"),
        F.min("link_id").alias("f_link"),
    )
    return per_order.join(shipped, "trade_id", "left").withColumn(
        "f_in_manifest", F.coalesce(F.col("_in_manifest"), F.lit(0.0))
    ).drop("_in_manifest")


def fake_order_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unlisted order with the learned probability that it is non-genuine.

    Output: one row per parent order not on the fake list, with ``score``, and
    the model's held-out AUC on the listed/unlisted labels.
    """
    tables = Tables(spark, data_dir)
    ledger = Pipeline(tables).ledger
    fakes = detail_ops.fake_trade_set(tables["fake_trades"]).select("trade_id", F.lit(1.0).alias("is_fake"))
    orders = materialize(
        order_features(ledger, tables["manifest"]).join(fakes, "trade_id", "left").fillna(0.0, ["is_fake"]),
        "order-features",
    )
    numeric = ["f_lines", "f_paid", "f_qty", "f_refunded", "f_settled", "f_settle_ratio", "f_tracked", "f_hour", "f_listings", "f_in_manifest"]
    fold = F.pmod(F.xxhash64("trade_id"), F.lit(FOLDS))
    parts = []
    for k in range(FOLDS):  # no order is scored by a model that learned from it
        model = _classifier(["f_link"], numeric, "is_fake").fit(orders.filter(fold != k))
        parts.append(model.transform(orders.filter(fold == k)))
    scored = materialize(
        union_all(parts).select("trade_id", "is_fake", vector_to_array("probability")[1].alias("score"), "f_in_manifest"),
        "order-scores",
    )
    auc = _auc(scored.withColumnRenamed("score", "rawPrediction"), "is_fake")
    return scored.filter("is_fake = 0").select("trade_id", "score", "f_in_manifest", F.lit(auc).alias("holdout_auc"))


# --- settlement forecast ------------------------------------------------------------------------


def settlement_forecast(spark: SparkSession, data_dir: str, as_of: str = schemas.DEFAULT_RUN_DATE) -> DataFrame:
    """Expected settlement amount and date for shipped, unsettled lines.

    Settled lines teach two quantities per listing: the share of (paid - refund)
    the platform pays out, and the days from order to settlement (medians, by
    approximate percentiles, with the all-listing medians as fallback).  A line that
    has waited for some time by ``as_of`` learns only from lines that waited longer, and
    no date lies before the day after ``as_of``.  ``holdout_mae`` is the mean
    absolute error of the amount rule on held-out settled lines.
    """
    tables = Tables(spark, data_dir)
    ledger = Pipeline(tables).ledger
    settle_dates = tables["settlements"].groupBy("sub_trade_id").agg(F.max("settle_time").alias("settle_time"))
    settled = (
        ledger.filter(F.col("settled").isNotNull() & ((F.col("paid") - F.col("refund")) > 0))
        .join(settle_dates, "sub_trade_id")
        .select(
            "sub_trade_id",
            "link_id",
            (F.col("settled") / (F.col("paid") - F.col("refund"))).cast("double").alias("ratio"),
            F.datediff(F.to_date("settle_time"), F.col("order_date")).cast("double").alias("lag_days"),
        )
    )
    train, test = settled.filter(~holdout("sub_trade_id")), settled.filter(holdout("sub_trade_id"))
    settled_after = [F.percentile_approx(F.when(F.col("lag_days") > d, F.col("lag_days")), 0.5, 10_000) for d in WAITED]
    stats = [F.percentile_approx("ratio", 0.5, 10_000).alias("r"), F.array(*settled_after).alias("d")]
    per_link = materialize(train.groupBy("link_id").agg(*stats), "settlement-rules")
    overall = train.agg(*stats).withColumnsRenamed({"r": "all_r", "d": "all_d"})  # one row

    def rules(df: DataFrame) -> DataFrame:
        return df.join(per_link, "link_id", "left").join(F.broadcast(overall), how="left").withColumn("ratio_hat", F.coalesce("r", "all_r"))

    mae = rules(test).agg(F.avg(F.abs(F.col("ratio_hat") - F.col("ratio")))).first()[0]
    open_lines = ledger.filter(
        m.tracked() & F.col("settled").isNull() & ~F.col("order_status").isin(schemas.STATUS_CLOSED)
    )
    today = F.lit(as_of).cast("date")
    waited = F.datediff(today, "order_date")
    waits = F.greatest(F.lit(1), sum((waited >= d).cast("int") for d in WAITED))
    lag = F.coalesce(F.try_element_at("d", waits), F.try_element_at("all_d", waits), F.lit(0.0)).cast("int")
    forecast = rules(open_lines)
    return forecast.select(
        "sub_trade_id",
        "link_id",
        "paid",
        "refund",
        ((F.col("paid") - F.col("refund")).cast("double") * F.col("ratio_hat")).cast(schemas.MONEY).alias("expected_settled"),
        F.greatest(F.date_add("order_date", lag), F.date_add(today, 1)).alias("expected_date"),
        F.lit(mae).cast("double").alias("holdout_mae"),
    )
