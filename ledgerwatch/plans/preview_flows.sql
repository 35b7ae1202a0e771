-- First ten outgoing flows of shard 202010 by FlowId.
SELECT FlowId, shard_month, OrderNumber, SerialNumber, AccountCode, CustomerCode, CurrencyCode, TypesOfFee, FlowType, ChargeType, Amount, AddTime FROM bill_flows WHERE shard_month = 202010 AND FlowType = 1 ORDER BY FlowId LIMIT 10
