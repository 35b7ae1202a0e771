-- Ledger flows with no billing order row in their own shard.
SELECT FlowId, shard_month, OrderNumber, AddTime, Amount
FROM bill_flows f
WHERE NOT EXISTS (SELECT 1 FROM bill_orders o WHERE o.shard_month = f.shard_month AND o.OrderNumber = f.OrderNumber)
