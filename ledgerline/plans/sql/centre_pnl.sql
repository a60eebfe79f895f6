-- Annual profit and loss per centre and fiscal year.
SELECT f.fiscal_year, f.ctr_id, k.centre,
       CAST(sum(f.total_rev) AS DECIMAL(38,2)) AS annual_rev,
       k.area, k.annual_cost, k.staff,
       CAST(sum(f.total_rev) - k.annual_cost AS DECIMAL(38,2)) AS gp,
       CAST(sum(f.total_rev) - k.annual_cost AS DOUBLE) / nullif(CAST(sum(f.total_rev) AS DOUBLE), 0) * 100 AS gm,
       CAST(sum(f.total_rev) AS DOUBLE) / nullif(CAST(k.area AS DOUBLE), 0) AS r_sq
FROM daily_fact AS f
JOIN centre_costs AS k ON k.ctr_id = f.ctr_id
GROUP BY f.fiscal_year, f.ctr_id, k.centre, k.area, k.annual_cost, k.staff
ORDER BY annual_rev DESC, f.ctr_id
