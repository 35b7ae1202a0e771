WITH charged AS (
  SELECT bb_refer_code AS order_code, min(bb_charge_time) AS charge_time FROM bil_business WHERE ds_code = 'so' GROUP BY 1
), arrived AS (
  SELECT OrderNumber, min(AddTime) AS arrival_time FROM bill_orders WHERE BusinessType = 'so' GROUP BY 1
)
SELECT order_code, charge_time, charge_time + INTERVAL 3 DAY AS due_time, arrival_time
FROM charged LEFT JOIN arrived ON OrderNumber = order_code
WHERE charge_time + INTERVAL 3 DAY <= TIMESTAMP '2021-01-01' AND (arrival_time IS NULL OR arrival_time > charge_time + INTERVAL 3 DAY)
