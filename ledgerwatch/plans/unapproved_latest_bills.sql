-- Accounts whose newest bill is not approved.
WITH latest AS (
  SELECT AccountCode, max(BillId) AS latest_bill_id,
         max(CASE WHEN ExamineStatus = 1 THEN BillId END) AS latest_approved_bill_id
  FROM bill_funds GROUP BY AccountCode
)
SELECT l.AccountCode, l.latest_bill_id, l.latest_approved_bill_id FROM latest l
WHERE EXISTS (SELECT 1 FROM bill_funds f
              WHERE f.AccountCode = l.AccountCode AND f.BillId = l.latest_bill_id AND f.ExamineStatus <> 1)
