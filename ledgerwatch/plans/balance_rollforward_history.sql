-- Each approved bill's closing balance against its predecessor plus the flows of its period.
WITH a AS (SELECT * FROM bill_funds WHERE ExamineStatus = 1),
kept AS (SELECT BillTaskId, max(BillId) AS BillId FROM a GROUP BY BillTaskId),
bills AS (
  SELECT a.AccountCode, a.BillId, min(a.PeriodStart) AS PeriodStart, max(a.PeriodEnd) AS PeriodEnd
  FROM a JOIN kept k ON k.BillTaskId = a.BillTaskId AND k.BillId = a.BillId GROUP BY 1, 2
), seq AS (
  SELECT *, lag(BillId) OVER (PARTITION BY AccountCode ORDER BY BillId) AS prev_bill_id FROM bills
), pairs AS (SELECT * FROM seq WHERE prev_bill_id IS NOT NULL),
bal AS (SELECT DISTINCT BillId, CurrencyCode, EndBalance FROM a),
cur AS (
  SELECT p.AccountCode, p.BillId, p.prev_bill_id, p.PeriodStart, p.PeriodEnd, c.CurrencyCode
  FROM pairs p JOIN bal c ON c.BillId = p.BillId OR c.BillId = p.prev_bill_id
  GROUP BY ALL
), fl AS (
  SELECT f.AccountCode, f.CurrencyCode, f.AddTime,
         CASE WHEN f.FlowType = 0 THEN f.Amount WHEN f.FlowType = 1 THEN -f.Amount ELSE 0 END AS net
  FROM bill_flows f
  JOIN bill_orders o ON o.shard_month = f.shard_month AND o.OrderNumber = f.OrderNumber AND o.ChargeType = 0
), r AS (
  SELECT cur.AccountCode, cur.CurrencyCode, cur.BillId, cur.prev_bill_id,
         coalesce((SELECT max(EndBalance) FROM bal WHERE bal.BillId = cur.prev_bill_id AND bal.CurrencyCode = cur.CurrencyCode), 0) AS prev_end_balance,
         coalesce((SELECT sum(net) FROM fl WHERE fl.AccountCode = cur.AccountCode AND fl.CurrencyCode = cur.CurrencyCode
                   AND fl.AddTime >= cur.PeriodStart AND fl.AddTime < cur.PeriodEnd), 0) AS flow_amount,
         coalesce((SELECT max(EndBalance) FROM bal WHERE bal.BillId = cur.BillId AND bal.CurrencyCode = cur.CurrencyCode), 0) AS end_balance
  FROM cur
)
SELECT *, end_balance - prev_end_balance - flow_amount AS dif_amount FROM r
WHERE end_balance - prev_end_balance - flow_amount <> 0
