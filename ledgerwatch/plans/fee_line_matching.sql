WITH lines AS (
  SELECT bb_refer_code AS order_code, ft_code AS fee_type, currency_code, bi_amount AS amount, bi_id,
         row_number() OVER (PARTITION BY bb_refer_code, ft_code, currency_code, bi_amount ORDER BY bi_id) AS place
  FROM bil_income JOIN bil_business USING (bb_id) WHERE bb_status = 'y' AND bi_amount IS NOT NULL
), charges AS (
  SELECT OrderNumber AS order_code, TypesOfFee AS fee_type, CurrencyCode AS currency_code, Amount AS amount, FlowId AS flow_id,
         row_number() OVER (PARTITION BY OrderNumber, TypesOfFee, CurrencyCode, Amount ORDER BY FlowId) AS place
  FROM (SELECT DISTINCT ON (FlowId) * FROM bill_flows WHERE FlowType = 1)
), pairs AS (
  SELECT coalesce(l.order_code, c.order_code) AS order_code, coalesce(l.fee_type, c.fee_type) AS fee_type,
         coalesce(l.currency_code, c.currency_code) AS currency_code, coalesce(l.amount, c.amount) AS amount, bi_id, flow_id
  FROM lines l FULL JOIN charges c
    ON l.order_code IS NOT DISTINCT FROM c.order_code AND l.fee_type IS NOT DISTINCT FROM c.fee_type
   AND l.currency_code IS NOT DISTINCT FROM c.currency_code AND l.amount = c.amount AND l.place = c.place
), rests AS (
  SELECT *, sum(amount) FILTER (flow_id IS NULL) OVER g AS line_rest, sum(amount) FILTER (bi_id IS NULL) OVER g AS charge_rest
  FROM pairs WINDOW g AS (PARTITION BY order_code, fee_type, currency_code)
)
SELECT order_code, fee_type, currency_code, bi_id, flow_id, amount,
       CASE WHEN bi_id IS NOT NULL AND flow_id IS NOT NULL THEN 'posted' WHEN line_rest IS NULL THEN 'surplus'
            WHEN charge_rest IS NULL THEN 'missing' WHEN charge_rest = line_rest THEN 'split' ELSE 'amount_diff' END AS status
FROM rests WHERE bi_id IS NOT NULL OR line_rest IS NULL
