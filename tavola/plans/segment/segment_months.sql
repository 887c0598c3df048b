-- Distinct month labels in calendar order; NULL and unparseable labels first.
SELECT month_year FROM (SELECT DISTINCT month_year FROM segment_metrics)
ORDER BY try_strptime(month_year, '%B %Y') NULLS FIRST, month_year NULLS FIRST
