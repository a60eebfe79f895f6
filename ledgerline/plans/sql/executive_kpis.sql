-- Headline figures per fiscal year.
WITH y AS (
    SELECT fiscal_year,
        CAST(sum(total_rev) AS DECIMAL(38,2)) AS revenue,
        CAST(sum(walk_ins) AS BIGINT) AS walk_ins,
        CAST(sum(sa + fl + ff + fh + l1) AS BIGINT) AS conversions,
        count(DISTINCT date) AS n_dates
    FROM daily_fact GROUP BY fiscal_year
),
c AS (SELECT CAST(sum(annual_cost) AS DECIMAL(38,2)) AS cost FROM centre_costs),
g AS (
    SELECT y.*, c.cost, CAST(y.revenue - c.cost AS DECIMAL(38,2)) AS gp,
        CASE WHEN y.revenue = 0 THEN 0.0
             ELSE CAST(y.revenue - c.cost AS DOUBLE) / CAST(y.revenue AS DOUBLE) * 100 END AS gm
    FROM y, c
)
SELECT fiscal_year, revenue, cost, gp, gm, walk_ins, conversions,
    CASE WHEN conversions = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / conversions END AS avg_ticket,
    CAST(revenue AS DOUBLE) / n_dates AS daily_rev,
    gm - 30.0 AS gm_gap_pp,
    gp > 0 AS profitable,
    gm >= 30.0 AS on_target
FROM g
ORDER BY fiscal_year
