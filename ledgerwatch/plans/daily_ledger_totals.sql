-- Flow count and amount per day, currency and direction.
SELECT CAST(AddTime AS DATE) AS flow_date, CurrencyCode, FlowType, count(*) AS flow_count, sum(Amount) AS amount_sum
FROM bill_flows GROUP BY 1, 2, 3
