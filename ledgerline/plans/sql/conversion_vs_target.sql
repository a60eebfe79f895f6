-- Actual conversion per service and fiscal year against the base target.
WITH y AS (
    SELECT f.fiscal_year, s.service, s.position, sum(f.walk_ins) AS walk_ins,
        sum(CASE s.service WHEN 'sa' THEN f.sa WHEN 'fl' THEN f.fl WHEN 'ff' THEN f.ff WHEN 'fh' THEN f.fh ELSE f.l1 END) AS bookings
    FROM daily_fact AS f, services AS s
    GROUP BY f.fiscal_year, s.service, s.position
),
a AS (
    SELECT y.fiscal_year, y.service, y.position, CAST(r.conversion_rate AS DOUBLE) AS target,
        CAST(y.bookings AS DOUBLE) / nullif(CAST(y.walk_ins AS DOUBLE), 0) AS actual
    FROM y LEFT JOIN scenario_rates AS r ON r.service = y.service AND r.scenario_id = 'base'
)
SELECT *, (actual - target) * 100 AS variance_pp, (actual - target) * 100 >= 0 AS on_target
FROM a ORDER BY fiscal_year, position
