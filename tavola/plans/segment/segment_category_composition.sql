-- Exact mean composition per category.
WITH j AS (
    SELECT m.*, s.interest_category FROM segment_metrics m JOIN segment_map s ON s.segment_id = m.segment_id
),
s AS (SELECT interest_category, CAST(sum(composition) * 100 AS HUGEINT) AS a, CAST(count(composition) AS HUGEINT) AS b
      FROM j GROUP BY interest_category)
SELECT interest_category, CASE WHEN b = 0 THEN NULL
            ELSE CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END AS avg_composition
FROM s ORDER BY avg_composition DESC NULLS LAST, interest_category
