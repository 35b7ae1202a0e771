WITH bills AS (
  SELECT DISTINCT AccountCode, BillId, PeriodStart, PeriodEnd FROM bill_funds WHERE ExamineStatus = 1 AND PeriodEnd > PeriodStart
), moments AS (
  SELECT AccountCode, PeriodStart AS t FROM bills UNION SELECT AccountCode, PeriodEnd FROM bills
), pieces AS (
  SELECT AccountCode, t, lead(t) OVER (PARTITION BY AccountCode ORDER BY t) AS next_t FROM moments
), counted AS (
  SELECT p.AccountCode, t, next_t, count(DISTINCT BillId) AS bill_count
  FROM pieces p LEFT JOIN bills b ON b.AccountCode = p.AccountCode AND PeriodStart <= t AND PeriodEnd >= next_t
  WHERE next_t IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN bill_count IS DISTINCT FROM lag(bill_count) OVER (PARTITION BY AccountCode ORDER BY t) THEN 1 ELSE 0 END AS fresh
  FROM counted
), numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY AccountCode ORDER BY t) AS stretch FROM marked
), stretches AS (
  SELECT AccountCode, min(t) AS from_time, max(next_t) AS to_time, min(bill_count) AS bill_count
  FROM numbered GROUP BY AccountCode, stretch HAVING min(bill_count) <> 1
)
SELECT s.AccountCode, from_time, to_time, bill_count, count(DISTINCT FlowId) AS flow_count
FROM stretches s LEFT JOIN bill_flows f ON f.AccountCode = s.AccountCode AND AddTime >= from_time AND AddTime < to_time
GROUP BY ALL
