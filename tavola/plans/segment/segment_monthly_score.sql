-- Exact mean interest score per month label, in calendar order.
WITH s AS (SELECT month_year, CAST(sum(interest_score) * 100 AS HUGEINT) AS a,
                  CAST(count(interest_score) AS HUGEINT) AS b
           FROM segment_metrics GROUP BY month_year)
SELECT month_year, CASE WHEN b = 0 THEN NULL
            ELSE CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END AS avg_score
FROM s ORDER BY try_strptime(month_year, '%B %Y') NULLS FIRST, month_year NULLS FIRST
