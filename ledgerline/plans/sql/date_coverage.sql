-- Fact date range and active date range per fiscal year.
SELECT fiscal_year, min(date) AS first_date, max(date) AS last_date, CAST(count(DISTINCT date) AS BIGINT) AS days,
    min(CASE WHEN walk_ins > 0 OR sa > 0 OR fl > 0 OR ff > 0 OR fh > 0 OR l1 > 0 THEN date END) AS active_first,
    max(CASE WHEN walk_ins > 0 OR sa > 0 OR fl > 0 OR ff > 0 OR fh > 0 OR l1 > 0 THEN date END) AS active_last
FROM daily_fact GROUP BY fiscal_year ORDER BY fiscal_year
