-- Orders charged on 2020-10-03 whose fee total per currency differs from the ledger net.
WITH fee AS (
  SELECT o.warehouse_id, o.customer_code, o.order_code, b.bb_charge_time, i.create_currency_code,
         sum(i.bi_amount) AS order_amount
  FROM wms_orders o
  JOIN bil_business b ON b.bb_refer_code = o.order_code
  LEFT JOIN bil_income i ON i.bb_id = b.bb_id
  WHERE b.bb_charge_time >= TIMESTAMP '2020-10-03 00:00:00' AND b.bb_charge_time < TIMESTAMP '2020-10-04 00:00:00'
  GROUP BY 1, 2, 3, 4, 5
), led AS (
  SELECT bo.OrderNumber, bo.CurrencyCode,
         coalesce(sum(CASE WHEN f.FlowType = 0 THEN f.Amount END), 0) AS in_money,
         coalesce(sum(CASE WHEN f.FlowType = 1 THEN f.Amount END), 0) AS out_money
  FROM bill_orders bo
  LEFT JOIN bill_flows f ON f.shard_month = bo.shard_month AND f.OrderNumber = bo.OrderNumber
  WHERE bo.shard_month = 202010
    AND bo.AddTime >= TIMESTAMP '2020-10-03 00:00:00' AND bo.AddTime < TIMESTAMP '2020-10-04 00:00:00'
  GROUP BY 1, 2
)
SELECT DATE '2020-10-03' AS dtdate, fee.customer_code, '订单' AS ds_code, fee.order_code, fee.create_currency_code,
       fee.bb_charge_time AS ship_time, fee.order_amount AS wms_money, led.in_money, led.out_money
FROM fee JOIN led ON fee.order_code = led.OrderNumber AND fee.create_currency_code = led.CurrencyCode
WHERE fee.order_amount <> led.out_money - led.in_money
