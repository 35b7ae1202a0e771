-- Fee total per order shipped on 2020-10-02 (run date 2020-10-04).
SELECT o.warehouse_id, o.customer_code, '订单' AS ds_code, o.order_code, o.ship_time, i.create_currency_code,
       sum(i.bi_amount) AS order_amount
FROM wms_orders o
LEFT JOIN bil_business b ON b.bb_refer_code = o.order_code
LEFT JOIN bil_income i ON i.bb_id = b.bb_id
WHERE o.ship_time >= TIMESTAMP '2020-10-02 00:00:00' AND o.ship_time < TIMESTAMP '2020-10-03 00:00:00'
GROUP BY o.warehouse_id, o.customer_code, o.order_code, o.ship_time, i.create_currency_code
