-- Each segment's best ranking per month next to its best ranking in its previous panel month.
WITH d AS (SELECT segment_id, CAST(try_strptime(month_year, '%B %Y') AS DATE) AS month_start, min(ranking) AS ranking
           FROM segment_metrics WHERE try_strptime(month_year, '%B %Y') IS NOT NULL GROUP BY 1, 2)
SELECT segment_id, month_start, ranking,
       lag(month_start) OVER (PARTITION BY segment_id ORDER BY month_start) AS previous_month_start,
       lag(ranking) OVER (PARTITION BY segment_id ORDER BY month_start) AS previous_ranking,
       lag(ranking) OVER (PARTITION BY segment_id ORDER BY month_start) - ranking AS rank_change
FROM d ORDER BY segment_id, month_start
