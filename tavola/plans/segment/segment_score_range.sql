-- Segments whose score differs across their rows.
SELECT segment_id, min(interest_score) AS min_score, max(interest_score) AS max_score
FROM segment_metrics GROUP BY segment_id HAVING max(interest_score) > min(interest_score)
