-- What-if P&L per scenario, fiscal year and centre. Counts are rescaled by
-- scenario rate / base rate with exact half-to-even rounding on integers.
WITH p AS (
    SELECT r.scenario_id, r.service,
        CAST(round(r.conversion_rate * 10000) AS BIGINT) AS rate_i,
        CAST(round(b.conversion_rate * 10000) AS BIGINT) AS base_i,
        s.ticket_size * r.price_fraction AS unit_price
    FROM scenario_rates AS r
    JOIN scenarios AS s USING (scenario_id)
    JOIN scenario_rates AS b ON b.scenario_id = 'base' AND b.service = r.service
),
l AS (
    SELECT fiscal_year, ctr_id, 'sa' AS service, sa AS n FROM daily_fact
    UNION ALL SELECT fiscal_year, ctr_id, 'fl', fl FROM daily_fact
    UNION ALL SELECT fiscal_year, ctr_id, 'ff', ff FROM daily_fact
    UNION ALL SELECT fiscal_year, ctr_id, 'fh', fh FROM daily_fact
    UNION ALL SELECT fiscal_year, ctr_id, 'l1', l1 FROM daily_fact
),
q AS (
    SELECT p.scenario_id, l.fiscal_year, l.ctr_id, p.unit_price,
        (l.n * p.rate_i) // p.base_i AS q0, (l.n * p.rate_i) % p.base_i AS r0, p.base_i
    FROM l JOIN p USING (service)
),
x AS (
    SELECT scenario_id, fiscal_year, ctr_id,
        round(CAST(CASE WHEN 2 * r0 > base_i THEN q0 + 1
                        WHEN 2 * r0 = base_i THEN q0 + q0 % 2
                        ELSE q0 END AS DECIMAL(20,0)) * unit_price, 2) AS rev
    FROM q
),
rv AS (SELECT scenario_id, fiscal_year, ctr_id, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue FROM x GROUP BY ALL),
k AS (
    SELECT s.scenario_id, c.ctr_id,
        CAST(12 * (c.area * s.rent_per_sqft + s.mgr_salary + s.coach_salary * s.n_coaches + s.bda_salary
             + s.admin_salary + s.utilities + s.marketing + s.misc) AS DECIMAL(38,2)) AS annual_cost
    FROM centres AS c, scenarios AS s
)
SELECT rv.scenario_id, rv.fiscal_year, rv.ctr_id, rv.revenue, k.annual_cost,
    CAST(rv.revenue - k.annual_cost AS DECIMAL(38,2)) AS gp,
    CAST(rv.revenue - k.annual_cost AS DOUBLE) / nullif(CAST(rv.revenue AS DOUBLE), 0) * 100 AS gm
FROM rv JOIN k USING (scenario_id, ctr_id)
