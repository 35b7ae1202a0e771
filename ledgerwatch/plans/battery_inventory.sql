-- Pure-battery products with a positive weight and their customer's stock of the barcode.
WITH stock AS (
  SELECT product_barcode, customer_code, sum(pi_sellable + pi_reserved + pi_unsellable + pi_stocking) AS quantity
  FROM product_inventory GROUP BY ALL
), battery AS (
  SELECT product_barcode, customer_code,
         min((product_real_weight, product_real_height, product_real_width, product_real_length)) AS dims, count(*) AS n
  FROM product WHERE contain_battery = 2 AND product_real_weight > 0 GROUP BY ALL
)
SELECT b.product_barcode, b.customer_code, '纯电', b.dims[1], b.dims[2], b.dims[3], b.dims[4], s.quantity * b.n
FROM battery b LEFT JOIN stock s ON s.product_barcode = b.product_barcode AND s.customer_code = b.customer_code
