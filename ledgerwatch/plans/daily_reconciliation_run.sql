-- Rows each daily report holds after the run of 2020-10-04.
SELECT 'fee_mismatch' AS report, DATE '2020-10-02' AS report_date, (SELECT count(*) FROM (
  WITH fee AS (
    SELECT o.warehouse_id, o.customer_code, o.order_code, o.ship_time, i.create_currency_code,
           sum(i.bi_amount) AS order_amount
    FROM wms_orders o
    LEFT JOIN bil_business b ON b.bb_refer_code = o.order_code
    LEFT JOIN bil_income i ON i.bb_id = b.bb_id
    WHERE o.ship_time >= TIMESTAMP '2020-10-02 00:00:00' AND o.ship_time < TIMESTAMP '2020-10-03 00:00:00'
    GROUP BY o.warehouse_id, o.customer_code, o.order_code, o.ship_time, i.create_currency_code
  ), led AS (
    SELECT bo.shard_month, bo.OrderNumber,
           coalesce(sum(CASE WHEN f.FlowType = 0 THEN f.Amount END), 0) AS in_money,
           coalesce(sum(CASE WHEN f.FlowType = 1 THEN f.Amount END), 0) AS out_money
    FROM bill_orders bo
    LEFT JOIN bill_flows f ON f.shard_month = bo.shard_month AND f.OrderNumber = bo.OrderNumber
    WHERE bo.shard_month IN (202009, 202010) AND bo.AddTime >= TIMESTAMP '2020-09-27 00:00:00'
    GROUP BY bo.shard_month, bo.OrderNumber
  )
  SELECT DATE '2020-10-02' AS dtdate, fee.customer_code, '订单' AS ds_code, fee.order_code,
         fee.create_currency_code, fee.ship_time, fee.order_amount AS wms_money,
         led.in_money, led.out_money
  FROM fee JOIN led ON fee.order_code = led.OrderNumber
  WHERE fee.order_amount <> led.out_money - led.in_money
)) AS row_count
UNION ALL
SELECT 'unsynced_orders', DATE '2020-10-01', (SELECT count(*) FROM (
  WITH fee AS (
    SELECT DISTINCT o.warehouse_id, o.customer_code, o.order_code, b.bb_charge_time, i.create_currency_code
    FROM wms_orders o
    JOIN bil_business b ON b.bb_refer_code = o.order_code
    LEFT JOIN bil_income i ON i.bb_id = b.bb_id
    WHERE b.bb_charge_time >= TIMESTAMP '2020-10-01 00:00:00' AND b.bb_charge_time < TIMESTAMP '2020-10-02 00:00:00'
  )
  SELECT DATE '2020-10-01' AS dtdate, customer_code, '订单' AS ds_code, order_code, bb_charge_time
  FROM fee
  WHERE NOT EXISTS (
    SELECT 1 FROM bill_orders bo
    WHERE bo.OrderNumber = fee.order_code AND bo.shard_month IN (202010, 202009)
      AND bo.AddTime >= TIMESTAMP '2020-09-21 00:00:00')
))
UNION ALL
SELECT 'duplicate_charges', DATE '2020-10-04', (SELECT count(*) FROM (
  SELECT DATE '2020-10-04' AS dtdate, CustomerCode, OrderNumber, TypesOfFee, FlowType, CurrencyCode, Amount, AddTime, count(*) AS repeat_cnt
  FROM bill_flows
  WHERE shard_month IN (202009, 202010) AND AddTime >= TIMESTAMP '2020-09-28 00:00:00'
  GROUP BY CustomerCode, OrderNumber, TypesOfFee, FlowType, CurrencyCode, Amount, AddTime
  HAVING count(*) > 1
))
UNION ALL
SELECT 'balance_rollforward', DATE '2020-10-04', (SELECT count(*) FROM (
  WITH n AS (
    SELECT f.AccountCode, min(f.CustomerCode) AS CustomerCode, f.CurrencyCode,
           sum(CASE WHEN f.FlowType = 0 THEN f.Amount WHEN f.FlowType = 1 THEN -f.Amount ELSE 0 END) AS FlowAmount
    FROM bill_flows f
    JOIN bill_orders o ON o.shard_month = f.shard_month AND o.OrderNumber = f.OrderNumber AND o.ChargeType = 0
    WHERE f.shard_month IN (202009, 202010)
      AND f.AddTime >= TIMESTAMP '2020-09-18 00:00:00' AND f.AddTime < TIMESTAMP '2020-10-04 00:00:00'
    GROUP BY f.AccountCode, f.CurrencyCode
  ), c AS (
    SELECT DISTINCT f.AccountCode, f.CurrencyCode, f.EndBalance
    FROM bill_funds f
    JOIN (SELECT AccountCode, max(BillId) AS BillId FROM bill_funds WHERE ExamineStatus = 1 GROUP BY AccountCode) m
      ON m.AccountCode = f.AccountCode AND m.BillId = f.BillId
    WHERE f.ExamineStatus = 1
  ), j AS (
    SELECT n.AccountCode, n.CustomerCode, n.CurrencyCode,
           coalesce(n.FlowAmount, 0) AS FlowAmount, coalesce(b.Balance, 0) AS Balance, coalesce(c.EndBalance, 0) AS EndBalance
    FROM n
    LEFT JOIN account_balances b ON b.AccountCode IS NOT DISTINCT FROM n.AccountCode AND b.CurrencyCode IS NOT DISTINCT FROM n.CurrencyCode
    LEFT JOIN c ON c.AccountCode IS NOT DISTINCT FROM n.AccountCode AND c.CurrencyCode IS NOT DISTINCT FROM n.CurrencyCode
  )
  SELECT *, EndBalance + FlowAmount - Balance AS DifAmount FROM j WHERE EndBalance + FlowAmount - Balance <> 0
))
