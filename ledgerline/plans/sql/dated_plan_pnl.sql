-- Monthly profit and loss per centre, valued at the plan in force on each day.
WITH timeline(scenario_id, starts) AS (
    VALUES ('base', DATE '2024-04-01'), ('loan_push', DATE '2025-01-15'), ('membership_drive', DATE '2025-08-15')
),
plans AS (SELECT scenario_id, starts, coalesce(lead(starts) OVER (ORDER BY starts), DATE '9999-01-01') AS ends FROM timeline),
revenue AS (
    SELECT l.ctr_id, year(l.date) AS year, month(l.date) AS month_num, sum(round(l.bookings * s.ticket_size * r.price_fraction, 2)) AS revenue
    FROM fact_service_long AS l
    JOIN plans AS p ON l.date >= p.starts AND l.date < p.ends
    JOIN scenarios AS s ON s.scenario_id = p.scenario_id
    JOIN scenario_rates AS r ON r.scenario_id = p.scenario_id AND r.service = l.service
    GROUP BY 1, 2, 3
),
months AS (SELECT DISTINCT fiscal_year, ctr_id, area, year, month_num FROM daily_fact),
costed AS (
    SELECT m.fiscal_year, m.ctr_id, m.year, m.month_num, CAST(coalesce(v.revenue, 0) AS DECIMAL(38,2)) AS revenue,
        CAST(m.area * s.rent_per_sqft + s.mgr_salary + s.coach_salary * s.n_coaches + s.bda_salary + s.admin_salary
             + s.utilities + s.marketing + s.misc AS DECIMAL(38,2)) AS cost
    FROM months AS m
    JOIN plans AS p ON make_date(m.year, m.month_num, 1) >= p.starts AND make_date(m.year, m.month_num, 1) < p.ends
    JOIN scenarios AS s ON s.scenario_id = p.scenario_id
    LEFT JOIN revenue AS v ON v.ctr_id = m.ctr_id AND v.year = m.year AND v.month_num = m.month_num
)
SELECT *, CAST(revenue - cost AS DECIMAL(38,2)) AS gp,
    CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS gm
FROM costed
