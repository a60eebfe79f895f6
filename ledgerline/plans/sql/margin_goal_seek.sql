-- Smallest booking multiplier on the 1.00..5.00 grid giving a 30% gross margin,
-- evaluated by brute force over every multiplier and fact row.
WITH p AS (
    SELECT r.service, s.ticket_size * r.price_fraction AS unit_price
    FROM scenario_rates AS r JOIN scenarios AS s USING (scenario_id)
    WHERE r.scenario_id = 'base'
),
l AS (
    SELECT fiscal_year, ctr_id, 'sa' AS service, sa AS n FROM daily_fact
    UNION ALL SELECT fiscal_year, ctr_id, 'fl', fl FROM daily_fact
    UNION ALL SELECT fiscal_year, ctr_id, 'ff', ff FROM daily_fact
    UNION ALL SELECT fiscal_year, ctr_id, 'fh', fh FROM daily_fact
    UNION ALL SELECT fiscal_year, ctr_id, 'l1', l1 FROM daily_fact
),
g AS (SELECT k FROM range(100, 501) AS t(k)),
q AS (
    SELECT l.fiscal_year, l.ctr_id, g.k, p.unit_price, (l.n * g.k) // 100 AS q0, (l.n * g.k) % 100 AS r0
    FROM l JOIN p USING (service), g
),
rv AS (
    SELECT fiscal_year, ctr_id, k,
        sum(round(CAST(CASE WHEN r0 > 50 THEN q0 + 1 WHEN r0 = 50 THEN q0 + q0 % 2 ELSE q0 END AS DECIMAL(20,0)) * unit_price, 2)) AS revenue
    FROM q GROUP BY ALL
),
s AS (
    SELECT rv.*, CAST(rv.revenue - c.annual_cost AS DOUBLE) / nullif(CAST(rv.revenue AS DOUBLE), 0) * 100 AS gm
    FROM rv JOIN centre_costs AS c USING (ctr_id)
),
best AS (
    SELECT fiscal_year, ctr_id, min(CASE WHEN gm >= 30 THEN k END) AS kb FROM s GROUP BY fiscal_year, ctr_id
)
SELECT best.fiscal_year, best.ctr_id, CAST(best.kb AS DOUBLE) / 100 AS multiplier, s.gm AS gm_at
FROM best LEFT JOIN s ON s.fiscal_year = best.fiscal_year AND s.ctr_id = best.ctr_id AND s.k = best.kb
