-- Centre rows, state subtotals and a total per fiscal year.
WITH r AS (SELECT p.fiscal_year, c.state, p.ctr_id, p.annual_rev, p.annual_cost
           FROM centre_pnl AS p JOIN centres AS c ON c.ctr_id = p.ctr_id)
SELECT fiscal_year, 'centre' AS level, state, ctr_id,
    CAST(sum(annual_rev) AS DECIMAL(38,2)) AS revenue, CAST(sum(annual_cost) AS DECIMAL(38,2)) AS cost,
    CAST(sum(annual_rev) - sum(annual_cost) AS DECIMAL(38,2)) AS gp
FROM r GROUP BY fiscal_year, state, ctr_id
UNION ALL
SELECT fiscal_year, 'state', state, NULL,
    CAST(sum(annual_rev) AS DECIMAL(38,2)), CAST(sum(annual_cost) AS DECIMAL(38,2)),
    CAST(sum(annual_rev) - sum(annual_cost) AS DECIMAL(38,2))
FROM r GROUP BY fiscal_year, state
UNION ALL
SELECT fiscal_year, 'total', NULL, NULL,
    CAST(sum(annual_rev) AS DECIMAL(38,2)), CAST(sum(annual_cost) AS DECIMAL(38,2)),
    CAST(sum(annual_rev) - sum(annual_cost) AS DECIMAL(38,2))
FROM r GROUP BY fiscal_year
