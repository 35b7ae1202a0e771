WITH bills AS (
  SELECT AccountCode, CurrencyCode, max(BillId) AS BillId, arg_max(PeriodEnd, BillId) AS PeriodEnd,
         arg_max(struct_pack(v := EndBalance), BillId).v AS EndBalance
  FROM account_balances JOIN bill_funds USING (AccountCode, CurrencyCode)
  WHERE ExamineStatus = 1 AND PeriodEnd <= UpdateTime GROUP BY ALL
), counted AS (
  SELECT DISTINCT ON (FlowId) * FROM bill_flows f WHERE EXISTS (
    SELECT 1 FROM bill_orders o WHERE o.ChargeType = 0 AND o.shard_month = f.shard_month AND o.OrderNumber = f.OrderNumber)
), sums AS (
  SELECT a.AccountCode, a.CurrencyCode, sum(CASE FlowType WHEN 0 THEN Amount WHEN 1 THEN -Amount ELSE 0 END) AS net
  FROM account_balances a LEFT JOIN bills b USING (AccountCode, CurrencyCode) JOIN counted f USING (AccountCode, CurrencyCode)
  WHERE f.AddTime <= a.UpdateTime AND (b.PeriodEnd IS NULL OR f.AddTime >= b.PeriodEnd) GROUP BY ALL
)
SELECT AccountCode, CurrencyCode, UpdateTime, Balance, BillId, coalesce(EndBalance, 0) AS EndBalance,
       CAST(coalesce(net, 0) AS DECIMAL(38, 4)) AS FlowAmount,
       CAST(coalesce(EndBalance, 0) + coalesce(net, 0) - Balance AS DECIMAL(38, 4)) AS DifAmount
FROM account_balances LEFT JOIN bills USING (AccountCode, CurrencyCode) LEFT JOIN sums USING (AccountCode, CurrencyCode)
