-- Net open-order money per account and currency over [2020-09-18, 2020-10-04).
SELECT f.AccountCode, min(f.CustomerCode) AS CustomerCode, f.CurrencyCode,
       sum(CASE WHEN f.FlowType = 0 THEN f.Amount WHEN f.FlowType = 1 THEN -f.Amount ELSE 0 END) AS FlowAmount
FROM bill_flows f
JOIN bill_orders o ON o.shard_month = f.shard_month AND o.OrderNumber = f.OrderNumber AND o.ChargeType = 0
WHERE f.shard_month IN (202009, 202010)
  AND f.AddTime >= TIMESTAMP '2020-09-18 00:00:00' AND f.AddTime < TIMESTAMP '2020-10-04 00:00:00'
GROUP BY f.AccountCode, f.CurrencyCode
