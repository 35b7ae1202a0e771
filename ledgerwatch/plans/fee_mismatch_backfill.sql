-- The daily fee mismatch report for every run date 2020-05-03 .. 2021-01-02.
WITH runs AS (
  SELECT CAST(d AS DATE) AS D FROM generate_series(TIMESTAMP '2020-05-03', TIMESTAMP '2021-01-02', INTERVAL 1 DAY) t(d)
), fee AS (
  SELECT r.D, o.warehouse_id, o.customer_code, o.order_code, o.ship_time, i.create_currency_code,
         sum(i.bi_amount) AS order_amount
  FROM runs r
  JOIN wms_orders o ON o.ship_time >= CAST(r.D - 2 AS TIMESTAMP) AND o.ship_time < CAST(r.D - 1 AS TIMESTAMP)
  LEFT JOIN bil_business b ON b.bb_refer_code = o.order_code
  LEFT JOIN bil_income i ON i.bb_id = b.bb_id
  GROUP BY 1, 2, 3, 4, 5, 6
), keys AS (SELECT DISTINCT D, order_code FROM fee), led AS (
  SELECT k.D, bo.shard_month, bo.OrderNumber,
         coalesce(sum(CASE WHEN f.FlowType = 0 THEN f.Amount END), 0) AS in_money,
         coalesce(sum(CASE WHEN f.FlowType = 1 THEN f.Amount END), 0) AS out_money
  FROM keys k
  JOIN bill_orders bo ON bo.OrderNumber = k.order_code
   AND bo.shard_month IN ((year(k.D - 2) * 100 + month(k.D - 2)), (year(k.D - 7) * 100 + month(k.D - 7)))
   AND bo.AddTime >= CAST(k.D - 7 AS TIMESTAMP)
  LEFT JOIN bill_flows f ON f.shard_month = bo.shard_month AND f.OrderNumber = bo.OrderNumber
  GROUP BY 1, 2, 3
)
SELECT fee.D - 2 AS dtdate, fee.customer_code, '订单' AS ds_code, fee.order_code, fee.create_currency_code,
       fee.ship_time, fee.order_amount AS wms_money, led.in_money, led.out_money
FROM fee JOIN led ON led.D = fee.D AND fee.order_code = led.OrderNumber
WHERE fee.order_amount <> led.out_money - led.in_money
