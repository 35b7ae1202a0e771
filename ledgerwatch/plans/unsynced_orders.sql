-- Orders charged on 2020-10-01 that never reached the ledger (run date 2020-10-04).
WITH fee AS (
  SELECT DISTINCT o.warehouse_id, o.customer_code, o.order_code, b.bb_charge_time, i.create_currency_code
  FROM wms_orders o
  JOIN bil_business b ON b.bb_refer_code = o.order_code
  LEFT JOIN bil_income i ON i.bb_id = b.bb_id
  WHERE b.bb_charge_time >= TIMESTAMP '2020-10-01 00:00:00' AND b.bb_charge_time < TIMESTAMP '2020-10-02 00:00:00'
)
SELECT DATE '2020-10-01' AS dtdate, customer_code, '订单' AS ds_code, order_code, bb_charge_time
FROM fee
WHERE NOT EXISTS (
  SELECT 1 FROM bill_orders bo
  WHERE bo.OrderNumber = fee.order_code AND bo.shard_month IN (202010, 202009)
    AND bo.AddTime >= TIMESTAMP '2020-09-21 00:00:00')
