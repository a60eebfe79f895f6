-- Four quarters and a fiscal-year total per fiscal year.
WITH q AS (
    SELECT fiscal_year, quarter AS period, CAST(sum(total_rev) AS DECIMAL(38,2)) AS revenue
    FROM daily_fact GROUP BY fiscal_year, quarter
    UNION ALL
    SELECT fiscal_year, 'FY Total', CAST(sum(total_rev) AS DECIMAL(38,2)) FROM daily_fact GROUP BY fiscal_year
),
m AS (SELECT CAST(sum(monthly_cost) AS DECIMAL(38,2)) AS mc FROM centre_costs),
c AS (
    SELECT q.fiscal_year, q.period, q.revenue,
        CAST(m.mc * CASE WHEN q.period = 'FY Total' THEN 12 ELSE 3 END AS DECIMAL(38,2)) AS cost
    FROM q, m
)
SELECT fiscal_year, period, revenue, cost, CAST(revenue - cost AS DECIMAL(38,2)) AS gp,
    CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS gm
FROM c
ORDER BY fiscal_year, period
