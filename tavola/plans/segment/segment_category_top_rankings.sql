-- Rows ranked within the top five, per category.
WITH j AS (
    SELECT m.*, s.interest_category FROM segment_metrics m JOIN segment_map s ON s.segment_id = m.segment_id
)
SELECT interest_category, CAST(count(*) AS BIGINT) AS ranking_count FROM j WHERE ranking <= 5
GROUP BY interest_category ORDER BY ranking_count DESC, interest_category
