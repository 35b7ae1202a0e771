WITH RECURSIVE pairs AS (
  SELECT 'charge:' || wsc_code AS a, CASE wsc_type WHEN 2 THEN 'reservation:' ELSE 'receipt:' END || reference_code AS b
  FROM storage_charges WHERE wsc_type IN (1, 2, 3)
  UNION SELECT 'reservation:' || reservation_number, 'receipt:' || receiving_code FROM reservation_lines
), links AS (
  SELECT a, b FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL UNION SELECT b, a FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
), reached(member, other) AS (
  SELECT member, member FROM (
    SELECT a AS member FROM pairs UNION SELECT b FROM pairs UNION SELECT 'receipt:' || receiving_code FROM receipts)
  WHERE member IS NOT NULL
  UNION SELECT member, b FROM reached JOIN links ON other = a
)
SELECT split_part(member, ':', 1) AS member_type, substr(member, instr(member, ':') + 1) AS member_code,
       min(other) AS group_code, count(*) AS group_size
FROM reached GROUP BY member
