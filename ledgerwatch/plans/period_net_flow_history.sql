-- Net open-order money per account, currency and half-month period.
WITH p AS (
  SELECT f.*, day(f.AddTime) AS dd, date_trunc('month', f.AddTime) AS ms
  FROM bill_flows f
  JOIN bill_orders o ON o.shard_month = f.shard_month AND o.OrderNumber = f.OrderNumber AND o.ChargeType = 0
), q AS (
  SELECT *,
    CASE WHEN dd < 4 THEN ms - INTERVAL 1 MONTH + INTERVAL 17 DAY WHEN dd < 18 THEN ms + INTERVAL 3 DAY
         ELSE ms + INTERVAL 17 DAY END AS period_start,
    CASE WHEN dd < 4 THEN ms + INTERVAL 3 DAY WHEN dd < 18 THEN ms + INTERVAL 17 DAY
         ELSE ms + INTERVAL 1 MONTH + INTERVAL 3 DAY END AS period_end
  FROM p
)
SELECT AccountCode, CurrencyCode, CAST(period_start AS TIMESTAMP) AS period_start, CAST(max(period_end) AS TIMESTAMP) AS period_end,
       min(CustomerCode) AS CustomerCode,
       sum(CASE WHEN FlowType = 0 THEN Amount WHEN FlowType = 1 THEN -Amount ELSE 0 END) AS FlowAmount
FROM q GROUP BY AccountCode, CurrencyCode, period_start
