-- Every group of identical flows over the whole ledger.
SELECT CustomerCode, OrderNumber, TypesOfFee, FlowType, CurrencyCode, Amount, AddTime, count(*) AS repeat_cnt, count(DISTINCT FlowId) AS distinct_flow_ids
FROM bill_flows GROUP BY CustomerCode, OrderNumber, TypesOfFee, FlowType, CurrencyCode, Amount, AddTime HAVING count(*) > 1
