-- Segments in more than one distinct category.
SELECT segment_id, CAST(count(DISTINCT interest_category) AS BIGINT) AS category_count
FROM segment_map GROUP BY segment_id HAVING count(DISTINCT interest_category) > 1
