-- Centre totals beside the cost model, with productivity and cost ratios.
SELECT t.fiscal_year, t.ctr_id, t.centre, t.revenue, t.walk_ins, t.days, k.area,
    k.monthly_rent, k.monthly_salary, k.other_fixed, k.monthly_cost, k.annual_cost, k.staff,
    CAST(k.annual_cost AS DOUBLE) / nullif(CAST(k.area AS DOUBLE), 0) AS cost_sq,
    CAST(k.annual_cost AS DOUBLE) / nullif(CAST(t.revenue AS DOUBLE), 0) * 100 AS cost_pct,
    CAST(t.revenue AS DOUBLE) / nullif(CAST(k.area AS DOUBLE), 0) AS rev_sq,
    CAST(t.revenue AS DOUBLE) / nullif(CAST(k.staff AS DOUBLE), 0) AS rev_mbr,
    CAST(t.revenue AS DOUBLE) / nullif(CAST(t.walk_ins AS DOUBLE), 0) AS rev_wi,
    CAST(t.revenue AS DOUBLE) / nullif(CAST(t.days AS DOUBLE), 0) AS rev_day,
    CAST(t.revenue - k.annual_cost AS DOUBLE) / nullif(CAST(t.revenue AS DOUBLE), 0) * 100 AS gm
FROM centre_totals AS t JOIN centre_costs AS k ON k.ctr_id = t.ctr_id
