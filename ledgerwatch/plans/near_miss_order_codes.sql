-- Billed sales-order codes matching a warehouse code only up to case and outer blanks.
WITH cand AS (
  SELECT DISTINCT OrderNumber FROM bill_orders bo
  WHERE BusinessType = 'so'
    AND NOT EXISTS (SELECT 1 FROM wms_orders w WHERE w.order_code = bo.OrderNumber)
)
SELECT DISTINCT c.OrderNumber, w.order_code
FROM cand c JOIN wms_orders w ON upper(trim(c.OrderNumber, ' ')) = upper(trim(w.order_code, ' '))
