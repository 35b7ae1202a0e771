-- Every receipt with each reservation line that lists it.
SELECT r.receiving_code, l.reservation_number, l.is_fight, l.cabinet_type, r.receiving_status, r.receiving_type, r.wp_code, r.warehouse_code, r.customer_code, r.receiving_shipping_type, r.container_number, r.tracking_number, r.first_sign_time, r.deliveried_time, r.shelved_time, r.actual_ship_mode
FROM receipts r LEFT JOIN reservation_lines l ON l.receiving_code = r.receiving_code
