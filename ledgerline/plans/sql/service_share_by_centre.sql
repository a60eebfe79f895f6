-- Each service's share of a centre's annual revenue, percent to one decimal.
WITH l AS (
    SELECT f.fiscal_year, f.ctr_id, f.centre, s.service,
        CAST(sum(CASE s.service WHEN 'sa' THEN f.sa_rev WHEN 'fl' THEN f.fl_rev WHEN 'ff' THEN f.ff_rev WHEN 'fh' THEN f.fh_rev ELSE f.l1_rev END) AS DECIMAL(38,2)) AS revenue
    FROM daily_fact AS f, services AS s
    GROUP BY f.fiscal_year, f.ctr_id, f.centre, s.service
),
t AS (SELECT fiscal_year, ctr_id, sum(revenue) AS grand FROM l GROUP BY fiscal_year, ctr_id)
SELECT l.fiscal_year, l.ctr_id, l.centre, l.service, l.revenue,
    round_even(CAST(l.revenue AS DOUBLE) / nullif(CAST(t.grand AS DOUBLE), 0) * 100, 1) AS share_pct
FROM l JOIN t USING (fiscal_year, ctr_id)
