-- Account and currency pairs with flows but no balance row.
SELECT AccountCode, CurrencyCode, count(*) AS flow_count
FROM bill_flows f
WHERE AccountCode IS NOT NULL AND CurrencyCode IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_balances b WHERE b.AccountCode = f.AccountCode AND b.CurrencyCode = f.CurrencyCode)
GROUP BY AccountCode, CurrencyCode
