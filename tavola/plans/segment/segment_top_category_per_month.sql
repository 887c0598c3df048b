-- The category with the best rounded mean score in each month; ties by category.
WITH j AS (
    SELECT m.*, s.interest_category FROM segment_metrics m JOIN segment_map s ON s.segment_id = m.segment_id
),
s AS (SELECT month_year, interest_category, CAST(sum(interest_score) * 100 AS HUGEINT) AS a,
             CAST(count(interest_score) AS HUGEINT) AS b
      FROM j GROUP BY month_year, interest_category),
r AS (SELECT month_year, interest_category, CASE WHEN b = 0 THEN NULL
            ELSE CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END AS avg_score FROM s)
SELECT month_year, interest_category, avg_score FROM (
    SELECT *, row_number() OVER (PARTITION BY month_year ORDER BY avg_score DESC NULLS LAST,
                                 interest_category NULLS FIRST) AS rn
    FROM r
) WHERE rn = 1
