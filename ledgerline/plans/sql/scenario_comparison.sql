-- Scenario totals per fiscal year and gross profit against base.
WITH t AS (
    SELECT scenario_id, fiscal_year, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
        CAST(sum(annual_cost) AS DECIMAL(38,2)) AS cost
    FROM scenario_pnl GROUP BY scenario_id, fiscal_year
),
g AS (SELECT *, CAST(revenue - cost AS DECIMAL(38,2)) AS gp FROM t)
SELECT g.scenario_id, g.fiscal_year, g.revenue, g.cost, g.gp,
    CAST(g.gp AS DOUBLE) / nullif(CAST(g.revenue AS DOUBLE), 0) * 100 AS gm,
    CAST(g.gp - b.gp AS DECIMAL(38,2)) AS gp_vs_base
FROM g LEFT JOIN g AS b ON b.fiscal_year = g.fiscal_year AND b.scenario_id = 'base'
ORDER BY g.fiscal_year, g.scenario_id
