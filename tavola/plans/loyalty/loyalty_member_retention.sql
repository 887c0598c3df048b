-- Per join month: members and members with a purchase within 30, 60 and 90 days of joining.
WITH m AS (SELECT customer_id, join_date FROM loyalty_members WHERE join_date IS NOT NULL),
g AS (SELECT m.customer_id, min(date_diff('day', m.join_date, l.order_date)) AS gap
      FROM m JOIN purchase_log l ON l.customer_id = m.customer_id AND l.order_date >= m.join_date
      GROUP BY m.customer_id),
c AS (SELECT strftime(m.join_date, '%Y-%m') AS join_month, g.gap FROM m LEFT JOIN g ON g.customer_id = m.customer_id),
s AS (SELECT join_month, CAST(count(*) AS HUGEINT) AS w,
             CAST(count(*) FILTER (WHERE gap < 30) AS HUGEINT) AS a30,
             CAST(count(*) FILTER (WHERE gap < 60) AS HUGEINT) AS a60,
             CAST(count(*) FILTER (WHERE gap < 90) AS HUGEINT) AS a90
      FROM c GROUP BY join_month)
SELECT join_month, CAST(w AS BIGINT) AS members, CAST(a30 AS BIGINT) AS active_30d, CAST(a60 AS BIGINT) AS active_60d,
       CAST(a90 AS BIGINT) AS active_90d,
       CAST((2 * 10000 * a30 + w) // (2 * w) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS pct_active_30d,
       CAST((2 * 10000 * a60 + w) // (2 * w) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS pct_active_60d,
       CAST((2 * 10000 * a90 + w) // (2 * w) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS pct_active_90d
FROM s ORDER BY join_month
