-- Manifest of the reports written by the pack: report name and row count.
SELECT 'quarterly_by_centre' AS report, CAST(count(*) AS BIGINT) AS rows FROM quarterly_by_centre
UNION ALL
SELECT 'quarter_matrix' AS report, CAST(count(*) AS BIGINT) AS rows FROM quarter_matrix
UNION ALL
SELECT 'quarterly_pnl' AS report, CAST(count(*) AS BIGINT) AS rows FROM quarterly_pnl
