-- Verified manual receivables of September 2020 with their orders' ledger charge types.
WITH ct AS (SELECT DISTINCT OrderNumber, ChargeType FROM bill_flows WHERE shard_month = 202009)
SELECT i.bi_amount, i.bi_verify_time, i.bi_add_time, i.customer_code, i.bi_note, i.create_currency_code,
       b.bb_refer_code, b.bb_reference_no, i.ft_code, i.bi_creator_id, i.bi_verifier_id, b.warehouse_id,
       ct.ChargeType AS charge_type
FROM bil_income i JOIN bil_business b ON b.bb_id = i.bb_id
LEFT JOIN ct ON b.bb_refer_code IS NOT DISTINCT FROM ct.OrderNumber
WHERE b.bb_status = 'y' AND b.ds_code IN ('ot', 'va') AND i.bi_status >= 2 AND i.bi_create_type = 1
  AND i.bi_verify_time >= TIMESTAMP '2020-09-01 00:00:00' AND i.bi_verify_time < TIMESTAMP '2020-10-01 00:00:00'
ORDER BY i.bi_add_time DESC
