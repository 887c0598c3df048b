-- Distinct non-NULL interest topics.
SELECT CAST(count(DISTINCT interest_topic) AS BIGINT) AS total_topics FROM segment_map
