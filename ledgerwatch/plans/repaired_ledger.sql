WITH spellings AS (
  SELECT upper(trim(order_code, ' ')) AS loose, min(order_code) AS meant
  FROM wms_orders GROUP BY 1 HAVING count(DISTINCT order_code) = 1
)
SELECT FlowId, CAST(year(AddTime) * 100 + month(AddTime) AS INTEGER) AS shard_month,
       CASE WHEN OrderNumber IN (SELECT order_code FROM wms_orders) THEN OrderNumber ELSE coalesce(meant, OrderNumber) END AS OrderNumber,
       SerialNumber, AccountCode, CustomerCode, CurrencyCode, TypesOfFee, FlowType, ChargeType, Amount, AddTime
FROM (SELECT DISTINCT ON (FlowId) * FROM bill_flows) LEFT JOIN spellings ON upper(trim(OrderNumber, ' ')) = loose
