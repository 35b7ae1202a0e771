WITH received AS (
  SELECT OrderNumber, BusinessType, date_trunc('month', min(AddTime)) AS billed FROM bill_orders GROUP BY ALL
), lines AS (
  SELECT customer_code, currency_code, coalesce(bi_amount, 0) AS amount, date_trunc('month', bb_charge_time) AS charged, billed
  FROM bil_income JOIN bil_business USING (bb_id) LEFT JOIN received ON OrderNumber = bb_refer_code AND BusinessType = ds_code
  WHERE bb_status = 'y' AND bb_charge_time < '2021-01-01'
), accrued AS (
  SELECT * FROM lines WHERE billed IS NULL OR billed > charged
), months AS (
  SELECT customer_code, currency_code, unnest(generate_series(min(charged), TIMESTAMP '2020-12-01', INTERVAL 1 MONTH)) AS m
  FROM accrued GROUP BY customer_code, currency_code
), sums AS (
  SELECT m.customer_code, m.currency_code, m.m,
         coalesce(sum(amount) FILTER (charged = m), 0) AS accrued, coalesce(sum(amount) FILTER (billed = m), 0) AS released
  FROM months m JOIN accrued a
    ON m.customer_code IS NOT DISTINCT FROM a.customer_code AND m.currency_code IS NOT DISTINCT FROM a.currency_code
  GROUP BY ALL
), balances AS (
  SELECT *, sum(accrued - released) OVER (PARTITION BY customer_code, currency_code ORDER BY m) AS closing FROM sums
)
SELECT customer_code, currency_code, CAST(year(m) * 100 + month(m) AS INTEGER) AS year_month,
       CAST(closing - accrued + released AS DECIMAL(38, 4)) AS opening, CAST(accrued AS DECIMAL(38, 4)) AS accrued,
       CAST(released AS DECIMAL(38, 4)) AS released, CAST(closing AS DECIMAL(38, 4)) AS closing
FROM balances
