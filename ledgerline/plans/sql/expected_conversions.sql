-- Expected bookings per scenario, centre, month and service beside actual bookings.
WITH m AS (
    SELECT ctr_id, year, month_num, CAST(sum(walk_ins) AS BIGINT) AS walk_ins,
        sum(sa) AS sa, sum(fl) AS fl, sum(ff) AS ff, sum(fh) AS fh, sum(l1) AS l1
    FROM daily_fact GROUP BY ctr_id, year, month_num
)
SELECT r.scenario_id, m.ctr_id, m.year, m.month_num, r.service, m.walk_ins,
    CAST(greatest(0, round_even(CAST(m.walk_ins * r.conversion_rate AS DOUBLE), 0)) AS BIGINT) AS expected,
    CAST(CASE r.service WHEN 'sa' THEN m.sa WHEN 'fl' THEN m.fl WHEN 'ff' THEN m.ff WHEN 'fh' THEN m.fh ELSE m.l1 END AS BIGINT) AS actual
FROM m
JOIN scenario_rates AS r ON r.service IN (SELECT service FROM services)
