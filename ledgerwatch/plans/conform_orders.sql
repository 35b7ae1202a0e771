-- Warehouse orders of every billed sales-order code, NULL where missing.
WITH k AS (SELECT DISTINCT OrderNumber FROM bill_orders WHERE BusinessType = 'so')
SELECT k.OrderNumber AS order_code, w.order_id, w.customer_code, w.ship_time, w.order_status, CAST(NULL AS VARCHAR) AS remark
FROM k LEFT JOIN wms_orders w ON w.order_code = k.OrderNumber
