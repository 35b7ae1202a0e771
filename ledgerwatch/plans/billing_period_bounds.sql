-- Billing period and shards for each date flows were added.
WITH d AS (SELECT DISTINCT CAST(AddTime AS DATE) AS run_date FROM bill_flows), p AS (
  SELECT run_date,
         CASE WHEN day(run_date) = 18 THEN date_trunc('month', run_date) + INTERVAL 3 DAY
              ELSE date_trunc('month', run_date) - INTERVAL 1 MONTH + INTERVAL 17 DAY END AS period_start,
         CASE WHEN day(run_date) = 18 THEN date_trunc('month', run_date) + INTERVAL 17 DAY
              ELSE date_trunc('month', run_date) + INTERVAL 3 DAY END AS period_end
  FROM d
)
SELECT run_date, CAST(period_start AS TIMESTAMP) AS period_start, CAST(period_end AS TIMESTAMP) AS period_end,
       (year(period_start) * 100 + month(period_start))::INTEGER AS shard_from, (year(period_end) * 100 + month(period_end))::INTEGER AS shard_to
FROM p
