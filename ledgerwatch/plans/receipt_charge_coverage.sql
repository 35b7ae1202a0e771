-- Receipts covered by a storage charge per warehouse and month.
WITH rs AS (
  SELECT wsc_code, reference_code AS receiving_code FROM storage_charges WHERE wsc_type IN (1, 3)
  UNION ALL
  SELECT s.wsc_code, l.receiving_code
  FROM storage_charges s LEFT JOIN reservation_lines l ON l.reservation_number = s.reference_code
  WHERE s.wsc_type = 2
), charged AS (SELECT DISTINCT receiving_code FROM rs WHERE receiving_code IS NOT NULL)
SELECT r.warehouse_code, (year(r.first_sign_time) * 100 + month(r.first_sign_time))::INTEGER AS year_month,
       count(DISTINCT r.receiving_code) AS receipt_count,
       count(DISTINCT CASE WHEN c.receiving_code IS NOT NULL THEN r.receiving_code END) AS charged_count,
       count(DISTINCT r.receiving_code)
         - count(DISTINCT CASE WHEN c.receiving_code IS NOT NULL THEN r.receiving_code END) AS uncharged_count
FROM receipts r LEFT JOIN charged c ON c.receiving_code = r.receiving_code
GROUP BY 1, 2
