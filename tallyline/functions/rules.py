"""The rules for one order line as SQL functions, for analysts to call on any table.

``register`` adds them to a session.  They are plain SQL expressions, so a query that calls them is planned like any
other.  ``functions.measures`` holds the same rules for DataFrame code; tests keep both alike.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyline import schemas

_MONEY, _SUM = schemas.MONEY.simpleString(), schemas.SUM_MONEY.simpleString()
_FULL = f"abs(paid - refund) < {schemas.TOLERANCE}"
_FINISHED = f"order_status IN ('{schemas.STATUS_SUCCESS}', '{schemas.STATUS_CLOSED}')"
_REFUNDED = f"refund_status <=> '{schemas.REFUND_OK}'"
_UNSHIPPED = f"shipping_status <=> '{schemas.SHIPPING_UNSHIPPED}'"

# Function name: (arguments, type of the result, expression).
RULES = {
    # What the platform kept of the payment; null until settled.
    "commission_fee": (f"paid {_MONEY}, refund {_MONEY}, settled {_SUM}", _SUM, f"CAST(paid - refund - settled AS {_SUM})"),
    # The same as a whole percentage of the payment, cut off towards zero.
    "commission_rate": (
        f"paid {_MONEY}, refund {_MONEY}, settled {_SUM}", "string",
        "CASE WHEN paid <> 0 THEN CAST(CAST((paid - refund - settled) * 10000 AS bigint) DIV CAST(paid * 100 AS bigint) AS string) || '%' END",
    ),
    # The share of the list price that was paid, rounded half up.
    "real_discount": (
        f"paid {_MONEY}, price {_MONEY}, qty bigint", _MONEY,
        "CASE WHEN price * qty <> 0 THEN CAST(sign(paid) * sign(price * qty) AS int) * CAST(CAST("
        "(abs(paid) * 200 + abs(price * qty)) * 100 AS decimal(38,0)) DIV CAST(abs(price * qty) * 200 AS decimal(38,0)) AS decimal(16,0)) * 0.01BD END",
    ),
    # Goods that are still owed: not sent, genuine, and the order neither succeeded nor closed.
    "goods_pending": ("tracking_no string, is_fake boolean, order_status string", "boolean", f"coalesce(tracking_no = '' AND NOT is_fake AND NOT {_FINISHED}, false)"),
    # The refund that left after shipment.
    "real_refund": (
        f"refund {_MONEY}, tracking_no string, refund_status string, shipping_status string", _MONEY,
        f"CASE WHEN tracking_no <> '' AND {_REFUNDED} AND NOT {_UNSHIPPED} THEN refund ELSE 0 END",
    ),
    # What the factory is owed: cost and postage of genuine goods that left and were not fully refunded before.
    "factory_payable": (
        f"cost {_MONEY}, qty bigint, postage {_MONEY}, paid {_MONEY}, refund {_MONEY}, tracking_no string, is_fake boolean, "
        "refund_status string, shipping_status string", _SUM,
        f"CASE WHEN coalesce(tracking_no <> '' AND NOT is_fake AND NOT ({_FULL} AND {_REFUNDED} AND {_UNSHIPPED}), false) "
        f"THEN CAST(coalesce(cost, 0) * qty + coalesce(postage, 0) AS {_SUM}) ELSE 0 END",
    ),
    # Whether all money of the line has moved: settled, or finished with a full refund.
    "trade_done": (
        f"settled {_SUM}, order_status string, paid {_MONEY}, refund {_MONEY}", "boolean",
        f"coalesce(settled IS NOT NULL OR ({_FINISHED} AND {_FULL}), false)",
    ),
    # What a done line brought in after fees and goods; null before.
    "line_profit": (
        f"done boolean, is_fake boolean, settled {_SUM}, paid {_MONEY}, refund {_MONEY}, fees {_SUM}, payable {_SUM}", _SUM,
        "CASE WHEN done THEN CAST(round(CASE WHEN settled IS NULL THEN 0 WHEN is_fake THEN settled - paid + refund ELSE settled END "
        f"- coalesce(fees, 0) - payable, 2) AS {_SUM}) END",
    ),
    # 1 if at least half of the payment went back after shipment.
    "high_refund": (f"paid {_MONEY}, real_refund {_MONEY}", "int", "CASE WHEN paid <> 0 AND abs(real_refund) * 2 >= abs(paid) THEN 1 ELSE 0 END"),
}


def register(spark: SparkSession) -> None:
    """Add the functions to the session, replacing earlier ones of these names."""
    for name, (arguments, result, expression) in RULES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS {result} RETURN {expression}")
