-- Distinct segments with metrics.
SELECT CAST(count(DISTINCT segment_id) AS BIGINT) AS total_segments FROM segment_metrics
