-- Duplicate report rows of 2020-10-03 and 2020-10-04, with the alert text.
WITH r AS (
  SELECT 1 FROM bill_flows WHERE shard_month IN (202009, 202010) AND AddTime >= TIMESTAMP '2020-09-27 00:00:00'
  GROUP BY CustomerCode, OrderNumber, TypesOfFee, FlowType, CurrencyCode, Amount, AddTime HAVING count(*) > 1
  UNION ALL
  SELECT 1 FROM bill_flows WHERE shard_month IN (202009, 202010) AND AddTime >= TIMESTAMP '2020-09-28 00:00:00'
  GROUP BY CustomerCode, OrderNumber, TypesOfFee, FlowType, CurrencyCode, Amount, AddTime HAVING count(*) > 1
), c AS (SELECT count(*) AS icnt FROM r)
SELECT DATE '2020-10-04' AS dtdate, icnt,
       CASE WHEN icnt > 0 THEN 'BSC系统有' || CAST(icnt AS VARCHAR) || '单重复计费' END AS message
FROM c
