-- Revenue per distinct transaction, rounded half away from zero to cents.
WITH s AS (SELECT CAST(sum(qty * price) * 100 AS HUGEINT) AS a, CAST(count(DISTINCT txn_id) AS HUGEINT) AS b
           FROM shop_lines)
SELECT CASE WHEN b = 0 THEN NULL
            ELSE CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END
       AS avg_transaction_value
FROM s
