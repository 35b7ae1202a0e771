-- Verified manual receivables per verify month, type, customer and currency.
SELECT (year(i.bi_verify_time) * 100 + month(i.bi_verify_time))::INTEGER AS year_month, b.ds_code, i.customer_code, i.create_currency_code,
       count(*) AS line_count, sum(i.bi_amount) AS amount_sum
FROM bil_income i JOIN bil_business b ON b.bb_id = i.bb_id
WHERE b.bb_status = 'y' AND b.ds_code IN ('ot', 'va') AND i.bi_status >= 2 AND i.bi_create_type = 1 AND i.bi_verify_time IS NOT NULL
GROUP BY 1, 2, 3, 4
