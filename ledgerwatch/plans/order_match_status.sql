-- Whole-period match of every charged code between fees and the ledger.
WITH w AS (
  SELECT b.bb_refer_code AS code, sum(i.bi_amount) AS wms_money
  FROM bil_business b LEFT JOIN bil_income i ON i.bb_id = b.bb_id
  WHERE b.bb_status = 'y' GROUP BY 1
), k AS (SELECT DISTINCT shard_month, OrderNumber FROM bill_orders), l AS (
  SELECT k.OrderNumber AS code,
         coalesce(sum(CASE WHEN f.FlowType = 1 THEN f.Amount WHEN f.FlowType = 0 THEN -f.Amount ELSE 0 END), 0) AS ledger_money
  FROM k LEFT JOIN bill_flows f ON f.shard_month = k.shard_month AND f.OrderNumber = k.OrderNumber
  GROUP BY 1
)
SELECT coalesce(w.code, l.code) AS order_code, w.wms_money, l.ledger_money,
       CASE WHEN w.code IS NULL THEN 'ledger_only' WHEN l.code IS NULL THEN 'wms_only'
            WHEN w.wms_money = l.ledger_money THEN 'matched' ELSE 'amount_diff' END AS status
FROM w FULL OUTER JOIN l ON w.code = l.code
