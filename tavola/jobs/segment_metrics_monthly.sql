-- Panel rows whose label parses, keyed by the first day of the month it names.
SELECT segment_id, CAST(try_strptime(month_year, '%B %Y') AS DATE) AS month_start, interest_score, composition,
       ranking, num_customers
FROM segment_metrics WHERE try_strptime(month_year, '%B %Y') IS NOT NULL
