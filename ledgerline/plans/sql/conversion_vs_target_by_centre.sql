-- Actual conversion per centre, service and fiscal year against the base target.
WITH y AS (
    SELECT f.fiscal_year, f.ctr_id, s.service, CAST(sum(f.walk_ins) AS BIGINT) AS walk_ins,
        CAST(sum(CASE s.service WHEN 'sa' THEN f.sa WHEN 'fl' THEN f.fl WHEN 'ff' THEN f.ff WHEN 'fh' THEN f.fh ELSE f.l1 END) AS BIGINT) AS bookings
    FROM daily_fact AS f, services AS s
    GROUP BY f.fiscal_year, f.ctr_id, s.service
)
SELECT y.fiscal_year, y.ctr_id, y.service, y.walk_ins, y.bookings, CAST(r.conversion_rate AS DOUBLE) AS target,
    CAST(y.bookings AS DOUBLE) / nullif(CAST(y.walk_ins AS DOUBLE), 0) AS actual,
    (CAST(y.bookings AS DOUBLE) / nullif(CAST(y.walk_ins AS DOUBLE), 0) - CAST(r.conversion_rate AS DOUBLE)) * 100 AS variance_pp
FROM y LEFT JOIN scenario_rates AS r ON r.service = y.service AND r.scenario_id = 'base'
