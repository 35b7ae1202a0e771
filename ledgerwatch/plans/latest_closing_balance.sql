-- Closing balance per currency on each account's latest approved bill.
SELECT DISTINCT f.AccountCode, f.CurrencyCode, f.EndBalance
FROM bill_funds f
JOIN (SELECT AccountCode, max(BillId) AS BillId FROM bill_funds WHERE ExamineStatus = 1 GROUP BY AccountCode) m
  ON m.AccountCode = f.AccountCode AND m.BillId = f.BillId
WHERE f.ExamineStatus = 1
