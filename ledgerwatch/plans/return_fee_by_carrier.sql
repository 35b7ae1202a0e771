-- Return fees per carrier, month and currency.
SELECT r.sm_code, (year(r.asro_add_time) * 100 + month(r.asro_add_time))::INTEGER AS year_month, i.currency_code,
       count(DISTINCT r.asro_code) AS return_count, count(*) AS line_count, sum(i.bi_amount) AS fee_sum
FROM return_orders r
JOIN bil_business b ON b.bb_refer_code = r.asro_code AND b.ds_code = 'as'
JOIN bil_income i ON i.bb_id = b.bb_id
GROUP BY 1, 2, 3
