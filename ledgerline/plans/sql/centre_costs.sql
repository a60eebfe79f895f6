-- Fixed-cost model of the base scenario applied to every centre.
SELECT
    c.ctr_id, c.centre, c.area,
    CAST(c.area * s.rent_per_sqft AS DECIMAL(38,2)) AS monthly_rent,
    CAST(s.mgr_salary + s.coach_salary * s.n_coaches + s.bda_salary + s.admin_salary AS DECIMAL(38,2)) AS monthly_salary,
    CAST(s.utilities + s.marketing + s.misc AS DECIMAL(38,2)) AS other_fixed,
    CAST(c.area * s.rent_per_sqft + s.mgr_salary + s.coach_salary * s.n_coaches + s.bda_salary
         + s.admin_salary + s.utilities + s.marketing + s.misc AS DECIMAL(38,2)) AS monthly_cost,
    CAST(12 * (c.area * s.rent_per_sqft + s.mgr_salary + s.coach_salary * s.n_coaches + s.bda_salary
         + s.admin_salary + s.utilities + s.marketing + s.misc) AS DECIMAL(38,2)) AS annual_cost,
    CAST(s.n_coaches + 3 AS INTEGER) AS staff
FROM centres AS c
JOIN scenarios AS s ON s.scenario_id = 'base'
