-- Valid fee lines with the charge month of their header.
SELECT i.*, (year(b.bb_charge_time) * 100 + month(b.bb_charge_time))::INTEGER AS charge_month
FROM bil_income i JOIN bil_business b ON b.bb_id = i.bb_id
WHERE i.bi_amount IS NOT NULL AND i.currency_code IS NOT NULL
