"""Column specs of the seller exports and the business constants the rules use.

Every export is described once here: our column name, its Spark type and the
header the marketplace portal puts on it.  Readers select by these specs, so a
renamed or missing column fails loudly instead of producing nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(28, 2)

# Order and refund status texts as the portal exports them.
STATUS_SUCCESS = "SUCCESS"
STATUS_CLOSED = "CLOSED"
REFUND_OK = "REFUNDED"
SHIPPING_UNSHIPPED = "UNSHIPPED"
AD_DEBIT = "DEBIT"
AD_RECHARGE = "RECHARGE"

# Terms of the portal's workbooks, and the status texts they stand for; others are kept as they are.
PORTAL_TERMS = {
    "order_status": {"交易成功": STATUS_SUCCESS, "交易关闭": STATUS_CLOSED},
    "refund_status": {"退款成功": REFUND_OK},
    "shipping_status": {"未发货": SHIPPING_UNSHIPPED},
    "direction": {"扣款": AD_DEBIT},
}

# The attribute of the SKU text that names the colour/variant (the primary SKU value).
PRIMARY_ATTR = "颜色分类"

# Money comparisons accept differences below this tolerance.
TOLERANCE = "0.0001"

# First day of the order period the archive covers.
PERIOD_START = "2024-10-19"
DEFAULT_RUN_DATE = "2025-01-31"

# Extra days past the run date for which refunds and bills are requested.
BILL_GRACE_DAYS = 1
REFUND_GRACE_DAYS = 3



@dataclass(frozen=True)
class Field:
    name: str
    dtype: T.DataType
    header: str | None = None


@dataclass(frozen=True)
class ExportSpec:
    """A source table: its required columns, and the id column that names a record."""

    name: str
    fields: tuple[Field, ...]
    record_id: str
    time_col: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dtype, True) for f in self.fields])

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


S, L, TS, B = T.StringType(), T.LongType(), T.TimestampNTZType(), T.BooleanType()

# Export headers of the seller portal, stated as the portal writes them.
ORDER_LINES = ExportSpec(
    "order_lines",
    (
        Field("sub_trade_id", S, "子订单编号"),
        Field("trade_id", S, "主订单编号"),
        Field("goods_fee", MONEY, "买家应付货款"),
        Field("payment_id", S, "支付单号"),
        Field("buyer_postage", MONEY, "买家应付邮费"),
        Field("total_fee", MONEY, "总金额"),
        Field("order_paid", MONEY, "买家实际支付金额"),
        Field("paid", MONEY, "子单实际支付金额"),
        Field("order_status", S, "订单状态"),
        Field("created_time", S, "订单创建时间"),
        Field("paid_time", S, "订单付款时间"),
        Field("qty", L, "宝贝数量"),
        Field("supplier_name", S, "供应商名称"),
        Field("refund", MONEY, "退款金额"),
        Field("sku_raw", S, "颜色/尺码"),
        Field("link_id", S, "商品编码"),
        Field("tracking_no", S, "物流单号"),
    ),
    record_id="sub_trade_id",
    time_col="paid_time",
)

REFUNDS = ExportSpec(
    "refunds",
    (
        Field("refund_id", S),
        Field("sub_trade_id", S, "子订单编号"),
        Field("refund_status", S, "退款状态"),
        Field("shipping_status", S, "发货状态"),
        Field("refund_amount", MONEY),
        Field("applied_time", TS),
    ),
    record_id="refund_id",
    time_col="applied_time",
)

SETTLEMENTS = ExportSpec(
    "settlements",
    (
        Field("settle_id", S),
        Field("sub_trade_id", S, "交易子单"),
        Field("settled", MONEY, "总结算金额"),
        Field("settle_time", TS),
    ),
    record_id="settle_id",
    time_col="settle_time",
)

MARKETING = ExportSpec(
    "marketing",
    (
        Field("bill_id", S),
        Field("sub_trade_id", S, "子订单单号"),
        Field("plan_id", S, "营销推广套餐ID"),
        Field("plan_name", S, "营销推广套餐名称"),
        Field("plan_fee", MONEY, "推广费用"),
        Field("bill_time", TS),
    ),
    record_id="bill_id",
    time_col="bill_time",
)

INSURANCE = ExportSpec(
    "insurance",
    (
        Field("bill_id", S),
        Field("sub_trade_id", S, "子订单号"),
        Field("category", S, "类目名称"),
        Field("insurance_fee", MONEY, "结算金额(元)"),
        Field("bill_time", TS),
    ),
    record_id="bill_id",
    time_col="bill_time",
)

PROMOTION = ExportSpec(
    "promotion",
    (
        Field("bill_id", S),
        Field("sub_trade_id", S, "子订单号"),
        Field("promotion_rate", S, "佣金率"),
        Field("promotion_fee", MONEY, "结算金额(元)"),
        Field("bill_time", TS),
    ),
    record_id="bill_id",
    time_col="bill_time",
)

CREDIT = ExportSpec(
    "credit",
    (
        Field("bill_id", S),
        Field("sub_trade_id", S, "子订单号"),
        Field("credit_fee", MONEY, "结算金额(元)"),
        Field("bill_time", TS),
    ),
    record_id="bill_id",
    time_col="bill_time",
)

AD_CHARGES = ExportSpec(
    "ad_charges",
    (
        Field("charge_id", L),
        Field("charge_time", TS),
        Field("amount", MONEY, "金额"),
        Field("direction", S, "付款类型"),
        Field("campaign", S),
    ),
    record_id="charge_id",
    time_col="charge_time",
)

EXPORTS: tuple[ExportSpec, ...] = (
    ORDER_LINES,
    REFUNDS,
    SETTLEMENTS,
    MARKETING,
    INSURANCE,
    PROMOTION,
    CREDIT,
    AD_CHARGES,
)

# The four fee bills and the settlement bill: their amount column.
BILL_AMOUNT = {
    "settlements": "settled",
    "marketing": "plan_fee",
    "insurance": "insurance_fee",
    "promotion": "promotion_fee",
    "credit": "credit_fee",
    "refunds": "refund_amount",
}

PRICE_CELLS = T.StructType(
    [
        T.StructField("sheet", S),
        T.StructField("row_no", L),
        T.StructField("cells", T.ArrayType(S)),
    ]
)

RENAME_RULE = T.StructType([T.StructField("from_name", S), T.StructField("to_name", S)])
REPLACE_RULE = T.StructType([T.StructField("find", S), T.StructField("replace_with", S)])

LINK_CONFIG = T.StructType(
    [
        T.StructField("link_id", S),
        T.StructField("sheet", S),
        T.StructField("fac_name", S),
        T.StructField("start_row", L),
        T.StructField("end_row", L),
        T.StructField("use_v2", B),
        T.StructField("rename_cols", T.ArrayType(RENAME_RULE)),
        T.StructField("replace_char", T.ArrayType(REPLACE_RULE)),
    ]
)

FAKE_TRADES = T.StructType([T.StructField("trade_id", S)])

ORDER_BUYERS = T.StructType(
    [T.StructField("trade_id", S), T.StructField("buyer_id", T.LongType()), T.StructField("address_id", T.LongType())]
)

MANIFEST = T.StructType(
    [
        T.StructField("trade_id", S),
        T.StructField("tracking_no", S),
        T.StructField("shipped_time", TS),
        T.StructField("warehouse", S),
    ]
)

SPEC_BY_NAME = {s.name: s for s in EXPORTS}
