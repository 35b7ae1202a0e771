-- Flows charged more than once since 2020-09-28 (run date 2020-10-04).
SELECT DATE '2020-10-04' AS dtdate, CustomerCode, OrderNumber, TypesOfFee, FlowType, CurrencyCode, Amount, AddTime, count(*) AS repeat_cnt
FROM bill_flows
WHERE shard_month IN (202009, 202010) AND AddTime >= TIMESTAMP '2020-09-28 00:00:00'
GROUP BY CustomerCode, OrderNumber, TypesOfFee, FlowType, CurrencyCode, Amount, AddTime
HAVING count(*) > 1
