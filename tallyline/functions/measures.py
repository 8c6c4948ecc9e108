"""Per-line financial rules as column expressions over a detail row.

All money is decimal; divisions that must truncate or round are done on whole
cents so no binary or scale-limited rounding can move a result across a boundary.
Null comparisons use ``eqNullSafe`` so a missing refund status is simply "not equal".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.schemas import MONEY, SUM_MONEY


def money(c: Column) -> Column:
    return c.cast(MONEY)


def sum_money(c: Column) -> Column:
    return c.cast(SUM_MONEY)


def round2(c: Column) -> Column:
    """Round half up to 2 places (decimal ``round`` is half up)."""
    return F.round(c, 2).cast(SUM_MONEY)


def cents(c: Column) -> Column:
    return (c * 100).cast("long")


def tracked(tracking_no: Column | None = None) -> Column:
    tracking_no = F.col("tracking_no") if tracking_no is None else tracking_no
    return tracking_no != F.lit("")


def full_refund() -> Column:
    return F.abs(F.col("paid") - F.col("refund")) < F.lit(schemas.TOLERANCE).cast("decimal(10,4)")


def is_refunded() -> Column:
    return F.col("refund_status").eqNullSafe(F.lit(schemas.REFUND_OK))


def is_unshipped() -> Column:
    return F.col("shipping_status").eqNullSafe(F.lit(schemas.SHIPPING_UNSHIPPED))


def finished_status() -> Column:
    return F.col("order_status").isin(schemas.STATUS_SUCCESS, schemas.STATUS_CLOSED)


def commission_fee() -> Column:
    """paid - refund - settled; null until the line is settled."""
    return sum_money(F.col("paid") - F.col("refund") - F.col("settled"))


def commission_rate(fee: Column = None) -> Column:
    """100 * fee / paid truncated toward zero, written as e.g. '5%'; null when fee is null or paid is 0."""
    fee = commission_fee() if fee is None else fee
    n = cents(fee) * 100
    d = cents(F.col("paid"))
    pct = F.signum(n) * F.signum(d) * _floor_div(F.abs(n), F.abs(d))
    return F.when(fee.isNotNull() & (d != 0), F.concat(pct.cast("long").cast("string"), F.lit("%")))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative whole numbers (b > 0)."""
    return ((a - a % b) / b).cast("long")


def commission_rate_value() -> Column:
    """The commission rate as a number (percent), for distribution statistics."""
    return F.try_divide((commission_fee() * 100).cast("double"), F.col("paid").cast("double"))


def real_discount() -> Column:
    """paid / price / qty rounded half up to 2 places; null without a price, or with price or qty 0."""
    n = cents(F.col("paid")) * 100
    d = cents(F.col("price")) * F.col("qty")
    rounded = F.signum(n) * F.signum(d) * _floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, (rounded.cast("long").cast("decimal(20,0)") / 100).cast(MONEY))


def pending(is_fake: Column | None = None) -> Column:
    """Goods still owed: untracked, genuine, and neither succeeded nor closed."""
    is_fake = F.col("is_fake") if is_fake is None else is_fake
    return F.coalesce(~tracked() & ~is_fake & ~finished_status(), F.lit(False))


def real_refund() -> Column:
    """The export's refund when tracked, refunded and not marked unshipped; else 0."""
    keep = tracked() & is_refunded() & ~is_unshipped()
    return money(F.when(keep, F.col("refund")).otherwise(F.lit(0)))


def factory_payable(is_fake: Column | None = None) -> Column:
    """cost * qty + allocated postage for tracked genuine lines not fully refunded before shipping."""
    is_fake = F.col("is_fake") if is_fake is None else is_fake
    refunded_unshipped = full_refund() & is_refunded() & is_unshipped()
    owed = tracked() & ~is_fake & ~refunded_unshipped
    amount = F.coalesce(F.col("cost"), F.lit(0)) * F.col("qty") + F.coalesce(F.col("alloc_postage"), F.lit(0))
    return sum_money(F.when(F.coalesce(owed, F.lit(False)), amount).otherwise(F.lit(0)))


def trade_done() -> Column:
    """Settled, or succeeded/closed with a full refund."""
    return F.coalesce(F.col("settled").isNotNull() | (finished_status() & full_refund()), F.lit(False))


def line_profit() -> Column:
    """Settlement (adjusted for fake orders) less the four fee bills and the payable; null unless done."""
    is_fake, payable, done = F.col("is_fake"), F.col("payable"), F.col("done")
    base = (
        F.when(F.col("settled").isNull(), F.lit(0))
        .when(is_fake, F.col("settled") - F.col("paid") + F.col("refund"))
        .otherwise(F.col("settled"))
    )
    fees = sum(F.coalesce(F.col(c), F.lit(0)) for c in ("credit_fee", "plan_fee", "insurance_fee", "promotion_fee"))
    return F.when(done, round2(base - fees - payable))


def high_refund() -> Column:
    """1 when paid is not 0 and |real refund / paid| >= 0.5, else 0."""
    real_refund_col = F.col("real_refund")
    hit = (F.col("paid") != 0) & (F.abs(real_refund_col) * 2 >= F.abs(F.col("paid")))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")
