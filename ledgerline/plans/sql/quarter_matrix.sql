-- Centre by quarter revenue matrix with year total and share of all centres.
WITH m AS (
    SELECT fiscal_year, ctr_id, centre,
        CAST(coalesce(sum(CASE WHEN quarter = 'Q1' THEN total_rev END), 0) AS DECIMAL(38,2)) AS q1,
        CAST(coalesce(sum(CASE WHEN quarter = 'Q2' THEN total_rev END), 0) AS DECIMAL(38,2)) AS q2,
        CAST(coalesce(sum(CASE WHEN quarter = 'Q3' THEN total_rev END), 0) AS DECIMAL(38,2)) AS q3,
        CAST(coalesce(sum(CASE WHEN quarter = 'Q4' THEN total_rev END), 0) AS DECIMAL(38,2)) AS q4
    FROM quarterly_by_centre GROUP BY fiscal_year, ctr_id, centre
),
t AS (SELECT *, CAST(q1 + q2 + q3 + q4 AS DECIMAL(38,2)) AS total FROM m)
SELECT fiscal_year, ctr_id, centre, q1, q2, q3, q4, total,
    CAST(total AS DOUBLE) / nullif(CAST(sum(total) OVER (PARTITION BY fiscal_year) AS DOUBLE), 0) * 100 AS share_pct
FROM t
ORDER BY total DESC, ctr_id
