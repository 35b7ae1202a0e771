-- Accounts whose last closing balance plus the period's net flows differs from the balance (2020-10-04).
WITH n AS (
  SELECT f.AccountCode, min(f.CustomerCode) AS CustomerCode, f.CurrencyCode,
         sum(CASE WHEN f.FlowType = 0 THEN f.Amount WHEN f.FlowType = 1 THEN -f.Amount ELSE 0 END) AS FlowAmount
  FROM bill_flows f
  JOIN bill_orders o ON o.shard_month = f.shard_month AND o.OrderNumber = f.OrderNumber AND o.ChargeType = 0
  WHERE f.shard_month IN (202009, 202010)
    AND f.AddTime >= TIMESTAMP '2020-09-18 00:00:00' AND f.AddTime < TIMESTAMP '2020-10-04 00:00:00'
  GROUP BY f.AccountCode, f.CurrencyCode
), c AS (
  SELECT DISTINCT f.AccountCode, f.CurrencyCode, f.EndBalance
  FROM bill_funds f
  JOIN (SELECT AccountCode, max(BillId) AS BillId FROM bill_funds WHERE ExamineStatus = 1 GROUP BY AccountCode) m
    ON m.AccountCode = f.AccountCode AND m.BillId = f.BillId
  WHERE f.ExamineStatus = 1
), j AS (
  SELECT n.AccountCode, n.CustomerCode, n.CurrencyCode,
         coalesce(n.FlowAmount, 0) AS FlowAmount, coalesce(b.Balance, 0) AS Balance, coalesce(c.EndBalance, 0) AS EndBalance
  FROM n
  LEFT JOIN account_balances b ON b.AccountCode IS NOT DISTINCT FROM n.AccountCode AND b.CurrencyCode IS NOT DISTINCT FROM n.CurrencyCode
  LEFT JOIN c ON c.AccountCode IS NOT DISTINCT FROM n.AccountCode AND c.CurrencyCode IS NOT DISTINCT FROM n.CurrencyCode
)
SELECT *, EndBalance + FlowAmount - Balance AS DifAmount FROM j WHERE EndBalance + FlowAmount - Balance <> 0
