-- Storage charge lines and amount per receipt and currency, each charge once per receipt it covers.
WITH pairs AS (
  SELECT DISTINCT wsc_code, receiving_code FROM (
    SELECT wsc_code, reference_code AS receiving_code FROM storage_charges WHERE wsc_type IN (1, 3)
    UNION ALL
    SELECT c.wsc_code, l.receiving_code
    FROM storage_charges c JOIN reservation_lines l ON c.reference_code = l.reservation_number
    WHERE c.wsc_type = 2
  ) r
  WHERE receiving_code IS NOT NULL
)
SELECT p.receiving_code, c.currency_code, count(*) AS charge_lines, sum(c.wsc_amount) AS charge_amount
FROM pairs p JOIN storage_charges c ON c.wsc_code = p.wsc_code
GROUP BY p.receiving_code, c.currency_code
