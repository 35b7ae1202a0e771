-- The daily unsynced order report for every run date 2020-05-04 .. 2021-01-03.
WITH runs AS (
  SELECT CAST(d AS DATE) AS D FROM generate_series(TIMESTAMP '2020-05-04', TIMESTAMP '2021-01-03', INTERVAL 1 DAY) t(d)
), fee AS (
  SELECT DISTINCT r.D, o.warehouse_id, o.customer_code, o.order_code, b.bb_charge_time, i.create_currency_code
  FROM runs r
  JOIN bil_business b ON b.bb_charge_time >= CAST(r.D - 3 AS TIMESTAMP) AND b.bb_charge_time < CAST(r.D - 2 AS TIMESTAMP)
  JOIN wms_orders o ON b.bb_refer_code = o.order_code
  LEFT JOIN bil_income i ON i.bb_id = b.bb_id
)
SELECT fee.D - 3 AS dtdate, customer_code, '订单' AS ds_code, order_code, bb_charge_time
FROM fee
WHERE NOT EXISTS (
  SELECT 1 FROM bill_orders bo
  WHERE bo.OrderNumber = fee.order_code
    AND bo.shard_month IN ((year(fee.D - 3) * 100 + month(fee.D - 3)), (year(fee.D - 13) * 100 + month(fee.D - 13)))
    AND bo.AddTime >= CAST(fee.D - 13 AS TIMESTAMP))
