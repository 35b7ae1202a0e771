-- Running net balance of each account and currency after every flow.
SELECT FlowId, AccountCode, CurrencyCode, AddTime, FlowType, Amount,
       sum(CASE WHEN FlowType = 0 THEN Amount WHEN FlowType = 1 THEN -Amount ELSE 0 END) OVER (
         PARTITION BY AccountCode, CurrencyCode ORDER BY AddTime, FlowId
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net
FROM bill_flows WHERE AccountCode IS NOT NULL AND CurrencyCode IS NOT NULL
