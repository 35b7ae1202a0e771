-- Open flows of [2020-09-01, 2020-09-30) in shard 202009, one row per flow row.
SELECT CustomerCode, OrderNumber, SerialNumber, ChargeType, FlowType, AddTime FROM bill_flows
WHERE shard_month = 202009 AND ChargeType = 0
  AND AddTime >= TIMESTAMP '2020-09-01 00:00:00' AND AddTime < TIMESTAMP '2020-09-30 00:00:00'
