-- Receipt rows paired with the charges covering them.
WITH rr AS (
  SELECT r.receiving_code, l.reservation_number, l.is_fight, l.cabinet_type, r.receiving_status, r.receiving_type, r.wp_code, r.warehouse_code, r.customer_code, r.receiving_shipping_type, r.container_number, r.tracking_number, r.first_sign_time, r.deliveried_time, r.shelved_time, r.actual_ship_mode
  FROM receipts r LEFT JOIN reservation_lines l ON l.receiving_code = r.receiving_code
), rs AS (
  SELECT wsc_code, reference_code AS receiving_code FROM storage_charges WHERE wsc_type IN (1, 3)
  UNION ALL
  SELECT s.wsc_code, l.receiving_code
  FROM storage_charges s LEFT JOIN reservation_lines l ON l.reservation_number = s.reference_code
  WHERE s.wsc_type = 2
)
SELECT rr.*, rs.wsc_code FROM rr JOIN rs ON rr.receiving_code IS NOT DISTINCT FROM rs.receiving_code
