-- The daily fact with one row per service.
SELECT f.date, f.ctr_id, s.service, s.position,
    CAST(CASE s.service WHEN 'sa' THEN f.sa WHEN 'fl' THEN f.fl WHEN 'ff' THEN f.ff WHEN 'fh' THEN f.fh ELSE f.l1 END AS BIGINT) AS bookings,
    CASE s.service WHEN 'sa' THEN f.sa_rev WHEN 'fl' THEN f.fl_rev WHEN 'ff' THEN f.ff_rev WHEN 'fh' THEN f.fh_rev ELSE f.l1_rev END AS revenue
FROM daily_fact AS f, services AS s
