-- Receipts covered by each storage charge.
SELECT wsc_code, reference_code AS receiving_code FROM storage_charges WHERE wsc_type IN (1, 3)
UNION ALL
SELECT s.wsc_code, l.receiving_code
FROM storage_charges s LEFT JOIN reservation_lines l ON l.reservation_number = s.reference_code
WHERE s.wsc_type = 2
