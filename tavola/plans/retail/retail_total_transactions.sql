-- Distinct transactions.
SELECT CAST(count(DISTINCT txn_id) AS BIGINT) AS total_transactions FROM shop_lines
