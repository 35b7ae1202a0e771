-- Earliest order time of sales orders billed since 2020-09-20, per shard.
SELECT bo.OrderNumber AS order_code, min(bo.OrderAddTime) AS order_time
FROM bill_orders bo
WHERE bo.shard_month IN (202009, 202010) AND bo.BusinessType = 'so'
  AND EXISTS (SELECT 1 FROM bill_flows f WHERE f.shard_month = bo.shard_month AND f.OrderNumber = bo.OrderNumber
              AND f.AddTime >= TIMESTAMP '2020-09-20 00:00:00')
GROUP BY bo.shard_month, bo.OrderNumber
