-- Manifest of the reports written by the pack: report name and row count.
SELECT 'mtd_kpis' AS report, CAST(count(*) AS BIGINT) AS rows FROM mtd_kpis
UNION ALL
SELECT 'mtd_by_centre' AS report, CAST(count(*) AS BIGINT) AS rows FROM mtd_by_centre
UNION ALL
SELECT 'mtd_daily_revenue' AS report, CAST(count(*) AS BIGINT) AS rows FROM mtd_daily_revenue
UNION ALL
SELECT 'mtd_cumulative' AS report, CAST(count(*) AS BIGINT) AS rows FROM (SELECT * FROM mtd_cumulative WHERE date BETWEEN DATE '2025-09-01' AND DATE '2025-09-15')
UNION ALL
SELECT 'mtd_moving_average' AS report, CAST(count(*) AS BIGINT) AS rows FROM (SELECT * FROM mtd_moving_average WHERE date BETWEEN DATE '2025-09-01' AND DATE '2025-09-15')
