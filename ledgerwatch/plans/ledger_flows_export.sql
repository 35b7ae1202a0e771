-- The ledger in the snake_case layout.
SELECT FlowId AS flow_id, shard_month, OrderNumber AS order_number, SerialNumber AS serial_number,
       AccountCode AS account_code, CustomerCode AS customer_code, CurrencyCode AS currency_code,
       TypesOfFee AS types_of_fee, FlowType AS flow_type, ChargeType AS charge_type, Amount AS amount, AddTime AS add_time
FROM bill_flows
