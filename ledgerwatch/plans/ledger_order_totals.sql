-- Ledger money in and out per order and shard, orders received since 2020-09-27.
SELECT bo.shard_month, bo.OrderNumber,
       coalesce(sum(CASE WHEN f.FlowType = 0 THEN f.Amount END), 0) AS in_money,
       coalesce(sum(CASE WHEN f.FlowType = 1 THEN f.Amount END), 0) AS out_money
FROM bill_orders bo
LEFT JOIN bill_flows f ON f.shard_month = bo.shard_month AND f.OrderNumber = bo.OrderNumber
WHERE bo.shard_month IN (202009, 202010) AND bo.AddTime >= TIMESTAMP '2020-09-27 00:00:00'
GROUP BY bo.shard_month, bo.OrderNumber
