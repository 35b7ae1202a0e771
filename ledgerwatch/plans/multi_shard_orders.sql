-- Billing orders present in more than one monthly shard.
SELECT OrderNumber, count(DISTINCT shard_month) AS shard_count, min(shard_month) AS first_shard,
       max(shard_month) AS last_shard, count(*) AS row_count
FROM bill_orders
GROUP BY OrderNumber
HAVING count(DISTINCT shard_month) > 1
