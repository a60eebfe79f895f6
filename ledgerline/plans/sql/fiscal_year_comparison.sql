-- Each centre's revenue and walk-ins in fiscal years 2024 and 2025.
WITH w AS (
    SELECT ctr_id, centre,
        CAST(sum(CASE WHEN fiscal_year = 2024 THEN revenue END) AS DECIMAL(38,2)) AS rev_prev,
        CAST(sum(CASE WHEN fiscal_year = 2025 THEN revenue END) AS DECIMAL(38,2)) AS rev_curr,
        CAST(sum(CASE WHEN fiscal_year = 2024 THEN walk_ins END) AS BIGINT) AS wi_prev,
        CAST(sum(CASE WHEN fiscal_year = 2025 THEN walk_ins END) AS BIGINT) AS wi_curr
    FROM centre_totals GROUP BY ctr_id, centre
)
SELECT ctr_id, centre, rev_prev, rev_curr, wi_prev, wi_curr,
    CAST(rev_curr - rev_prev AS DECIMAL(38,2)) AS rev_change,
    CAST(rev_curr - rev_prev AS DOUBLE) / nullif(CAST(rev_prev AS DOUBLE), 0) * 100 AS rev_change_pct,
    CAST(wi_curr - wi_prev AS DOUBLE) / nullif(CAST(wi_prev AS DOUBLE), 0) * 100 AS wi_change_pct
FROM w
