"""Business codes and money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.schemas import MONEY_SUM, MONEY_WIDE

# Ledger flow directions (FlowType).
MONEY_IN = 0
MONEY_OUT = 1

# Balance-log movement types (cbl_type).
LOG_OUT = 2
LOG_IN = 3

# ChargeType of an order or flow that is still open.
OPEN_CHARGE = 0

# Label the daily order reports carry in their ds_code column.
ORDER_LABEL = "订单"

# Return order status labels, by asro_status code 0..14; any other code has no label.
RETURN_STATUS_LABELS = {
    0: "客户新建预报",
    1: "待收货",
    2: "待确认",
    3: "已确认",
    4: "拣货中",
    5: "拣货完成",
    6: "质检中",
    7: "质检完成",
    8: "上架中",
    9: "处理完成",
    10: "废弃",
    11: "差异",
    12: "待暂存",
    13: "收货完成",
    14: "销毁",
}


def decode_status(code: Column) -> Column:
    """Label of a return status code; NULL for unknown codes and NULL."""
    expr = None
    for value, label in RETURN_STATUS_LABELS.items():
        expr = (F.when(code == value, label) if expr is None else expr.when(code == value, label))
    return expr.otherwise(F.lit(None).cast("string"))


def when_type(type_col: str, value: int, amount: str) -> Column:
    """``amount`` when ``type_col = value``, else NULL (ignored by sums)."""
    return F.when(F.col(type_col) == value, F.col(amount))


def signed(type_col: str, amount: str, plus: int, minus: int) -> Column:
    """``+amount`` for type ``plus``, ``-amount`` for type ``minus``, 0 otherwise."""
    return (
        F.when(F.col(type_col) == plus, F.col(amount))
        .when(F.col(type_col) == minus, -F.col(amount))
        .otherwise(F.lit(0).cast("decimal(18,4)"))
    )
