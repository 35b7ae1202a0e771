-- Codes whose balance-log net differs from their ledger net.
WITH g AS (
  SELECT cbl_refer_code AS code,
         sum(CASE WHEN cbl_type = 2 THEN cbl_value WHEN cbl_type = 3 THEN -cbl_value ELSE 0 END) AS log_net
  FROM balance_log GROUP BY 1
), l AS (SELECT OrderNumber AS code, sum(CASE WHEN FlowType = 1 THEN Amount WHEN FlowType = 0 THEN -Amount ELSE 0 END) AS ledger_net FROM bill_flows GROUP BY 1)
SELECT coalesce(g.code, l.code) AS code, g.log_net, l.ledger_net
FROM g FULL OUTER JOIN l ON g.code = l.code
WHERE coalesce(g.log_net, 0) <> coalesce(l.ledger_net, 0)
