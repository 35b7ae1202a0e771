-- Sales orders reaching the ledger more than a day after their first charge.
WITH c AS (SELECT bb_refer_code AS order_code, min(bb_charge_time) AS first_charge_time
           FROM bil_business WHERE ds_code = 'so' GROUP BY 1),
     l AS (SELECT OrderNumber AS order_code, min(AddTime) AS first_ledger_time
           FROM bill_orders WHERE BusinessType = 'so' GROUP BY 1)
SELECT c.order_code, first_charge_time, first_ledger_time,
       (epoch_us(first_ledger_time) - epoch_us(first_charge_time)) // 1000000 AS lag_seconds
FROM c JOIN l ON c.order_code = l.order_code
WHERE (epoch_us(first_ledger_time) - epoch_us(first_charge_time)) // 1000000 > 86400
