-- Ledger flows of shards 202009 and 202010.
SELECT FlowId, shard_month, OrderNumber, SerialNumber, AccountCode, CustomerCode, CurrencyCode, TypesOfFee, FlowType, ChargeType, Amount, AddTime FROM bill_flows WHERE shard_month IN (202009, 202010)
