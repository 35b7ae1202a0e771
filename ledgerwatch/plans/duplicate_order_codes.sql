-- Warehouse order codes carried by more than one order.
SELECT order_code, count(DISTINCT order_id) AS order_count,
       min(add_time) AS first_add_time, max(add_time) AS last_add_time
FROM wms_orders
GROUP BY order_code
HAVING count(DISTINCT order_id) > 1
