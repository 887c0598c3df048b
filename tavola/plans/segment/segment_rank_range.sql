-- Worst minus best ranking per segment, where positive.
SELECT segment_id, max(ranking) AS worst_rank, min(ranking) AS best_rank,
       CAST(max(ranking) - min(ranking) AS INTEGER) AS rank_improvement
FROM segment_metrics GROUP BY segment_id HAVING max(ranking) - min(ranking) > 0
