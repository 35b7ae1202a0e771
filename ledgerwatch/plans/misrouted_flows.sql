-- Flows filed in a shard other than their AddTime month.
SELECT FlowId, OrderNumber, shard_month, AddTime, (year(AddTime) * 100 + month(AddTime))::INTEGER AS expected_shard
FROM bill_flows WHERE shard_month <> (year(AddTime) * 100 + month(AddTime))::INTEGER
