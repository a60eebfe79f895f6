-- Month-to-date headline figures for 2025-09-15.
SELECT DATE '2025-09-15' AS report_date, CAST(sum(total_rev) AS DECIMAL(38,2)) AS revenue,
    CAST(sum(walk_ins) AS BIGINT) AS walk_ins, CAST(count(DISTINCT date) AS BIGINT) AS days,
    CAST(sum(total_rev) AS DOUBLE) / count(DISTINCT date) AS daily_avg,
    'September 2025' AS caption
FROM mtd_slice
HAVING count(*) > 0
