"""Declared schemas of the input tables.

Money is exact ``decimal(18,4)``, times are ``timestamp_ntz`` (wall-clock
times without a zone). Tables are always read with these schemas, never
inferred.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)
MONEY_WIDE = T.DecimalType(38, 4)
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I = T.StringType(), T.LongType(), T.IntegerType()

WMS_ORDERS = _struct(
    ("order_id", L), ("order_code", S), ("customer_code", S), ("warehouse_id", L),
    ("add_time", TS), ("ship_time", TS), ("order_status", I), ("order_type", I),
)
BIL_BUSINESS = _struct(
    ("bb_id", L), ("bb_refer_code", S), ("bb_reference_no", S), ("warehouse_id", L),
    ("ds_code", S), ("bb_status", S), ("bb_charge_time", TS),
)
BIL_INCOME = _struct(
    ("bi_id", L), ("bb_id", L), ("bi_amount", MONEY), ("customer_code", S),
    ("create_currency_code", S), ("currency_code", S), ("ft_code", S), ("bi_status", I),
    ("bi_create_type", I), ("bi_add_time", TS), ("bi_verify_time", TS),
    ("bi_creator_id", L), ("bi_verifier_id", L), ("bi_note", S),
)
BALANCE_LOG = _struct(
    ("cbl_id", L), ("cbl_refer_code", S), ("customer_code", S), ("currency_code", S),
    ("cbl_type", I), ("cbl_value", MONEY), ("ft_code", S), ("cbl_add_time", TS),
)
BILL_ORDERS = _struct(
    ("OrderNumber", S), ("shard_month", I), ("AddTime", TS), ("OrderAddTime", TS),
    ("CurrencyCode", S), ("BusinessType", S), ("ChargeType", I), ("CustomerCode", S),
    ("AccountCode", S),
)
BILL_FLOWS = _struct(
    ("FlowId", L), ("shard_month", I), ("OrderNumber", S), ("SerialNumber", S),
    ("AccountCode", S), ("CustomerCode", S), ("CurrencyCode", S), ("TypesOfFee", S),
    ("FlowType", I), ("ChargeType", I), ("Amount", MONEY), ("AddTime", TS),
)
ACCOUNT_BALANCES = _struct(
    ("AccountCode", S), ("CurrencyCode", S), ("Balance", MONEY), ("UpdateTime", TS),
)
BILL_FUNDS = _struct(
    ("BillId", L), ("BillTaskId", L), ("AccountCode", S), ("ExamineStatus", I),
    ("PeriodStart", TS), ("PeriodEnd", TS), ("CurrencyCode", S), ("EndBalance", MONEY),
)
RETURN_ORDERS = _struct(
    ("asro_id", L), ("asro_code", S), ("order_code", S), ("customer_code", S),
    ("tracking_no", S), ("sm_code", S), ("asro_status", I), ("asro_add_time", TS),
    ("warehouse_id", L),
)
RECEIPTS = _struct(
    ("receiving_code", S), ("receiving_status", I), ("receiving_type", I), ("wp_code", S),
    ("warehouse_code", S), ("customer_code", S), ("receiving_shipping_type", I),
    ("container_number", S), ("tracking_number", S), ("first_sign_time", TS),
    ("deliveried_time", TS), ("shelved_time", TS), ("actual_ship_mode", I),
)
RESERVATION_LINES = _struct(
    ("ro_id", L), ("reservation_number", S), ("is_fight", I), ("cabinet_type", S),
    ("receiving_code", S),
)
STORAGE_CHARGES = _struct(
    ("wsc_code", S), ("reference_code", S), ("wsc_type", I), ("customer_code", S),
    ("wsc_amount", MONEY), ("currency_code", S), ("wsc_add_time", TS),
)
# Product master and stock, read by the battery stock report.
PRODUCT = _struct(
    ("product_barcode", S), ("customer_code", S), ("contain_battery", I), ("product_real_weight", MONEY),
    ("product_real_height", MONEY), ("product_real_width", MONEY), ("product_real_length", MONEY),
)
PRODUCT_INVENTORY = _struct(
    ("pi_id", L), ("product_barcode", S), ("customer_code", S), ("warehouse_id", L),
    ("pi_sellable", I), ("pi_reserved", I), ("pi_unsellable", I), ("pi_stocking", I),
)
RETURN_STATUS_EXPORT = _struct(
    ("return_number", S), ("order_number", S), ("tracking_number", S), ("wms_status", S), ("bsc_status", S),
)
RETURN_CHARGE_CHECKLIST = _struct(
    ("return_number", S), ("order_number", S), ("track_number", S), ("warehouse_code", S), ("order_add_time", TS),
    ("customer_amount", MONEY), ("total_amount", MONEY), ("charged_amount", MONEY),
)

TABLES = {
    "wms_orders": WMS_ORDERS,
    "bil_business": BIL_BUSINESS,
    "bil_income": BIL_INCOME,
    "balance_log": BALANCE_LOG,
    "bill_orders": BILL_ORDERS,
    "bill_flows": BILL_FLOWS,
    "account_balances": ACCOUNT_BALANCES,
    "bill_funds": BILL_FUNDS,
    "return_orders": RETURN_ORDERS,
    "receipts": RECEIPTS,
    "reservation_lines": RESERVATION_LINES,
    "storage_charges": STORAGE_CHARGES,
    "product": PRODUCT,
    "product_inventory": PRODUCT_INVENTORY,
    "return_status_export": RETURN_STATUS_EXPORT,
    "return_charge_checklist": RETURN_CHARGE_CHECKLIST,
}

# Columns of the open-charge backlog.
BACKLOG_COLUMNS = ["CustomerCode", "OrderNumber", "SerialNumber", "ChargeType", "FlowType", "AddTime"]
