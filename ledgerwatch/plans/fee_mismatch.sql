-- Orders shipped on 2020-10-02 whose fee total differs from the ledger net (run date 2020-10-04).
WITH fee AS (
  SELECT o.warehouse_id, o.customer_code, o.order_code, o.ship_time, i.create_currency_code,
         sum(i.bi_amount) AS order_amount
  FROM wms_orders o
  LEFT JOIN bil_business b ON b.bb_refer_code = o.order_code
  LEFT JOIN bil_income i ON i.bb_id = b.bb_id
  WHERE o.ship_time >= TIMESTAMP '2020-10-02 00:00:00' AND o.ship_time < TIMESTAMP '2020-10-03 00:00:00'
  GROUP BY o.warehouse_id, o.customer_code, o.order_code, o.ship_time, i.create_currency_code
), led AS (
  SELECT bo.shard_month, bo.OrderNumber,
         coalesce(sum(CASE WHEN f.FlowType = 0 THEN f.Amount END), 0) AS in_money,
         coalesce(sum(CASE WHEN f.FlowType = 1 THEN f.Amount END), 0) AS out_money
  FROM bill_orders bo
  LEFT JOIN bill_flows f ON f.shard_month = bo.shard_month AND f.OrderNumber = bo.OrderNumber
  WHERE bo.shard_month IN (202009, 202010) AND bo.AddTime >= TIMESTAMP '2020-09-27 00:00:00'
  GROUP BY bo.shard_month, bo.OrderNumber
)
SELECT DATE '2020-10-02' AS dtdate, fee.customer_code, '订单' AS ds_code, fee.order_code,
       fee.create_currency_code, fee.ship_time, fee.order_amount AS wms_money,
       led.in_money, led.out_money
FROM fee JOIN led ON fee.order_code = led.OrderNumber
WHERE fee.order_amount <> led.out_money - led.in_money
