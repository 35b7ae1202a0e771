WITH fees AS (
  SELECT bb_refer_code, sum(bi_amount) AS fee FROM bil_business JOIN bil_income USING (bb_id)
  WHERE ds_code = 'as' AND bb_status = 'y' GROUP BY 1
), charges AS (
  SELECT OrderNumber, sum(CASE FlowType WHEN 1 THEN Amount WHEN 0 THEN -Amount ELSE 0 END) AS net
  FROM (SELECT DISTINCT ON (FlowId) * FROM bill_flows) GROUP BY 1
), sums AS (
  SELECT return_number, charged_amount AS c, CAST(coalesce(fee, 0) AS DECIMAL(38, 4)) AS f, CAST(coalesce(net, 0) AS DECIMAL(38, 4)) AS l
  FROM return_charge_checklist LEFT JOIN fees ON bb_refer_code = return_number LEFT JOIN charges ON OrderNumber = return_number
)
SELECT return_number, c, f, l, CASE
  WHEN return_number NOT IN (SELECT asro_code FROM return_orders) THEN 'unknown_return'
  WHEN c = f AND f = l THEN 'agreed' WHEN f = l THEN 'checklist_differs' WHEN c = l THEN 'fees_differ'
  WHEN c = f THEN 'ledger_differs' ELSE 'all_differ' END AS verdict
FROM sums
