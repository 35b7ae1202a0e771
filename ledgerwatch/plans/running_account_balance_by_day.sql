-- Closing net balance of each account and currency at the end of every day with flows.
WITH days AS (
  SELECT AccountCode, CurrencyCode, CAST(AddTime AS DATE) AS flow_date, count(*) AS flow_count,
         sum(CASE WHEN FlowType = 0 THEN Amount WHEN FlowType = 1 THEN -Amount ELSE 0 END) AS day_net
  FROM bill_flows WHERE AccountCode IS NOT NULL AND CurrencyCode IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT AccountCode, CurrencyCode, flow_date, flow_count, day_net,
       sum(day_net) OVER (PARTITION BY AccountCode, CurrencyCode ORDER BY flow_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing_net
FROM days
