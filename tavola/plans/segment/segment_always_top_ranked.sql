-- Segments ranked within the top three in every month of the panel.
SELECT segment_id, CAST(count(DISTINCT month_year) AS BIGINT) AS months_in_top3
FROM segment_metrics WHERE ranking <= 3 GROUP BY segment_id
HAVING count(DISTINCT month_year) = (SELECT count(DISTINCT month_year) FROM segment_metrics)
