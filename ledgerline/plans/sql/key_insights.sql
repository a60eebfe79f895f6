-- Best and worst centres by revenue and margin, and the core service share.
WITH p AS (SELECT * FROM centre_pnl),
top_rev AS (SELECT fiscal_year, ctr_id AS top_rev_ctr, annual_rev AS top_rev FROM (
    SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY annual_rev DESC, ctr_id) AS r FROM p) WHERE r = 1),
low_rev AS (SELECT fiscal_year, ctr_id AS low_rev_ctr, gm AS low_rev_gm FROM (
    SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY annual_rev, ctr_id) AS r FROM p) WHERE r = 1),
top_gm AS (SELECT fiscal_year, ctr_id AS top_gm_ctr FROM (
    SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY gm DESC, ctr_id) AS r FROM p WHERE gm IS NOT NULL) WHERE r = 1),
low_gm AS (SELECT fiscal_year, ctr_id AS low_gm_ctr FROM (
    SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY gm, ctr_id) AS r FROM p WHERE gm IS NOT NULL) WHERE r = 1),
sa AS (SELECT fiscal_year, rev_share AS sa_share FROM service_mix WHERE service = 'sa')
SELECT a.fiscal_year, a.top_rev_ctr, a.top_rev, b.low_rev_ctr, b.low_rev_gm, c.top_gm_ctr, d.low_gm_ctr, sa.sa_share
FROM top_rev AS a
JOIN low_rev AS b USING (fiscal_year)
LEFT JOIN top_gm AS c USING (fiscal_year)
LEFT JOIN low_gm AS d USING (fiscal_year)
LEFT JOIN sa USING (fiscal_year)
ORDER BY a.fiscal_year
