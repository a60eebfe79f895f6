-- Revenue, bookings and average ticket per service on 2025-09-15.
WITH l AS (
    SELECT s.service, s.position,
        CAST(sum(CASE s.service WHEN 'sa' THEN f.sa_rev WHEN 'fl' THEN f.fl_rev WHEN 'ff' THEN f.ff_rev WHEN 'fh' THEN f.fh_rev ELSE f.l1_rev END) AS DECIMAL(38,2)) AS revenue,
        CAST(sum(CASE s.service WHEN 'sa' THEN f.sa WHEN 'fl' THEN f.fl WHEN 'ff' THEN f.ff WHEN 'fh' THEN f.fh ELSE f.l1 END) AS BIGINT) AS conversions
    FROM day_slice AS f, services AS s
    GROUP BY s.service, s.position
)
SELECT service, position, revenue, conversions,
    CASE WHEN conversions = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / conversions END AS avg_ticket
FROM l ORDER BY position
