-- Manifest of the reports written by the pack: report name and row count.
SELECT 'centre_efficiency' AS report, CAST(count(*) AS BIGINT) AS rows FROM centre_efficiency
UNION ALL
SELECT 'margin_bands' AS report, CAST(count(*) AS BIGINT) AS rows FROM margin_bands
UNION ALL
SELECT 'conversion_vs_target' AS report, CAST(count(*) AS BIGINT) AS rows FROM conversion_vs_target
UNION ALL
SELECT 'service_share_by_centre' AS report, CAST(count(*) AS BIGINT) AS rows FROM service_share_by_centre
