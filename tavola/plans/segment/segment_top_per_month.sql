-- Five highest-scoring rows per month label; ties by smaller segment id.
SELECT month_year, segment_id, interest_score FROM (
    SELECT *, row_number() OVER (PARTITION BY month_year ORDER BY interest_score DESC NULLS LAST,
                                 segment_id NULLS FIRST) AS rn
    FROM segment_metrics
) WHERE rn <= 5
