WITH coded AS (
  SELECT bb_refer_code AS code, bb_charge_time AS event_time, 'charged' AS event, bi_id AS source_id, bi_amount AS amount, currency_code
  FROM bil_income JOIN bil_business USING (bb_id) WHERE bb_status = 'y'
  UNION ALL SELECT DISTINCT OrderNumber, AddTime, 'billed', NULL::BIGINT, NULL, NULL FROM bill_orders
  UNION ALL SELECT OrderNumber, AddTime, CASE FlowType WHEN 0 THEN 'money_in' ELSE 'money_out' END, FlowId, Amount, CurrencyCode
  FROM (SELECT DISTINCT ON (FlowId) * FROM bill_flows WHERE FlowType IN (0, 1))
), events AS (
  SELECT coalesce(r.order_code, code) AS order_code, event_time, event, source_id, amount, currency_code
  FROM coded LEFT JOIN (SELECT DISTINCT asro_code, order_code FROM return_orders) r ON code = asro_code
  UNION ALL SELECT order_code, add_time, 'ordered', order_id, NULL, NULL FROM wms_orders
  UNION ALL SELECT order_code, ship_time, 'shipped', order_id, NULL, NULL FROM wms_orders WHERE ship_time IS NOT NULL
  UNION ALL SELECT order_code, asro_add_time, 'returned', asro_id, NULL, NULL FROM return_orders
)
SELECT order_code, row_number() OVER (PARTITION BY order_code ORDER BY event_time, event, source_id NULLS FIRST) AS position,
       event_time, event, source_id, amount, currency_code
FROM events
