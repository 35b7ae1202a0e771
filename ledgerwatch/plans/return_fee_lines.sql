-- Fee lines of returns held as open return orders in September 2020.
SELECT r.asro_code, r.order_code, r.customer_code, r.tracking_no, r.sm_code,
       CASE r.asro_status WHEN 0 THEN '客户新建预报' WHEN 1 THEN '待收货' WHEN 2 THEN '待确认' WHEN 3 THEN '已确认'
         WHEN 4 THEN '拣货中' WHEN 5 THEN '拣货完成' WHEN 6 THEN '质检中' WHEN 7 THEN '质检完成' WHEN 8 THEN '上架中'
         WHEN 9 THEN '处理完成' WHEN 10 THEN '废弃' WHEN 11 THEN '差异' WHEN 12 THEN '待暂存' WHEN 13 THEN '收货完成'
         WHEN 14 THEN '销毁' END AS asro_status,
       r.asro_add_time, i.ft_code, i.currency_code, i.bi_amount
FROM return_orders r
JOIN bil_business b ON b.bb_refer_code = r.asro_code
JOIN bil_income i ON i.bb_id = b.bb_id
WHERE r.asro_add_time BETWEEN TIMESTAMP '2020-09-01 00:00:00' AND TIMESTAMP '2020-09-30 00:00:00'
  AND b.ds_code = 'as' AND b.bb_charge_time BETWEEN TIMESTAMP '2020-09-01 00:00:00' AND TIMESTAMP '2020-09-30 00:00:00'
  AND r.asro_code IN (SELECT OrderNumber FROM bill_orders WHERE BusinessType = 'as' AND ChargeType IN (0, 2)
                      AND AddTime BETWEEN TIMESTAMP '2020-09-01 00:00:00' AND TIMESTAMP '2020-09-30 00:00:00')
