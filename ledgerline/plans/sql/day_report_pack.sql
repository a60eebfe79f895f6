-- Manifest of the reports written by the pack: report name and row count.
SELECT 'day_kpis' AS report, CAST(count(*) AS BIGINT) AS rows FROM day_kpis
UNION ALL
SELECT 'day_by_centre' AS report, CAST(count(*) AS BIGINT) AS rows FROM day_by_centre
UNION ALL
SELECT 'day_by_service' AS report, CAST(count(*) AS BIGINT) AS rows FROM day_by_service
