-- Valid ledger flow rows.
SELECT FlowId, shard_month, OrderNumber, SerialNumber, AccountCode, CustomerCode, CurrencyCode, TypesOfFee, FlowType, ChargeType, Amount, AddTime FROM bill_flows
WHERE OrderNumber IS NOT NULL AND length(trim(OrderNumber)) > 0 AND AccountCode IS NOT NULL AND CurrencyCode IS NOT NULL
  AND FlowType IN (0, 1) AND ChargeType IN (0, 1, 2) AND Amount IS NOT NULL AND AddTime IS NOT NULL
