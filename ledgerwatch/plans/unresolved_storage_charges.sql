-- Storage charges that resolve to no known receipt.
SELECT wsc_code, wsc_type, reference_code, 'unknown_receipt' AS reason
FROM storage_charges s
WHERE wsc_type IN (1, 3) AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.receiving_code = s.reference_code)
UNION ALL
SELECT wsc_code, wsc_type, reference_code,
       CASE WHEN NOT EXISTS (SELECT 1 FROM reservation_lines l WHERE l.reservation_number = s.reference_code)
            THEN 'unknown_reservation' ELSE 'no_known_receipt' END AS reason
FROM storage_charges s
WHERE wsc_type = 2 AND NOT EXISTS (
  SELECT 1 FROM reservation_lines l JOIN receipts r ON r.receiving_code = l.receiving_code
  WHERE l.reservation_number = s.reference_code)
