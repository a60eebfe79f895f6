-- Manifest of the reports written by the pack: report name and row count.
SELECT 'executive_kpis' AS report, CAST(count(*) AS BIGINT) AS rows FROM executive_kpis
UNION ALL
SELECT 'monthly_by_centre' AS report, CAST(count(*) AS BIGINT) AS rows FROM monthly_by_centre
UNION ALL
SELECT 'monthly_totals' AS report, CAST(count(*) AS BIGINT) AS rows FROM monthly_totals
UNION ALL
SELECT 'centre_pnl' AS report, CAST(count(*) AS BIGINT) AS rows FROM centre_pnl
UNION ALL
SELECT 'service_mix' AS report, CAST(count(*) AS BIGINT) AS rows FROM service_mix
UNION ALL
SELECT 'key_insights' AS report, CAST(count(*) AS BIGINT) AS rows FROM key_insights
