WITH moves AS (
  SELECT AccountCode, CurrencyCode, FlowId, AddTime, abs(Amount) AS amount, (FlowType = 1) = (Amount > 0) AS is_charge
  FROM (SELECT DISTINCT ON (FlowId) * FROM bill_flows)
  WHERE AccountCode IS NOT NULL AND CurrencyCode IS NOT NULL AND Amount <> 0 AND FlowType IN (0, 1)
), line AS (
  SELECT *, sum(amount) OVER (PARTITION BY AccountCode, CurrencyCode, is_charge ORDER BY AddTime, FlowId) AS e FROM moves
), totals AS (
  SELECT AccountCode, CurrencyCode, max(e) FILTER (NOT is_charge) AS paid FROM line GROUP BY ALL
), settled AS (
  SELECT c.AccountCode, c.CurrencyCode, c.FlowId AS charge_flow_id, p.FlowId AS payment_flow_id,
         least(c.e, p.e) - greatest(c.e - c.amount, p.e - p.amount) AS amount, greatest(c.AddTime, p.AddTime) AS settled_time
  FROM line c JOIN line p ON c.AccountCode = p.AccountCode AND c.CurrencyCode = p.CurrencyCode
   AND c.is_charge AND NOT p.is_charge AND p.e > c.e - c.amount AND c.e > p.e - p.amount
)
SELECT AccountCode, CurrencyCode, charge_flow_id, payment_flow_id, CAST(amount AS DECIMAL(38, 4)) AS amount, settled_time FROM settled
UNION ALL
SELECT AccountCode, CurrencyCode, FlowId, NULL, CAST(least(amount, e - coalesce(paid, 0)) AS DECIMAL(38, 4)), NULL
FROM line JOIN totals USING (AccountCode, CurrencyCode) WHERE is_charge AND e > coalesce(paid, 0)
