-- What each centre gains when missing and mistyped centre ids are repaired.
WITH alike AS (
    SELECT lower(trim(ctr_id)) AS plain, min(ctr_id) AS ctr_id FROM centres GROUP BY 1 HAVING count(*) = 1
),
all_visits AS (
    SELECT DISTINCT v.visit_id, v.visited_at, CASE WHEN c.ctr_id IS NOT NULL THEN v.ctr_id ELSE a.ctr_id END AS ctr_id
    FROM visits AS v
    LEFT JOIN centres AS c ON c.ctr_id = v.ctr_id
    LEFT JOIN alike AS a ON a.plain = lower(trim(v.ctr_id))
),
latest AS (
    SELECT conv_id, arg_max(struct_pack(visit_id := visit_id, ctr_id := ctr_id, service := service, status := status, day := CAST(booked_at AS DATE)), updated_at) AS b
    FROM conversions GROUP BY 1
),
bookings AS (
    SELECT l.b.day AS date, l.b.service AS service, c.ctr_id AS old, coalesce(c.ctr_id, a.ctr_id, v.ctr_id) AS ctr_id
    FROM latest AS l
    LEFT JOIN centres AS c ON c.ctr_id = l.b.ctr_id
    LEFT JOIN alike AS a ON a.plain = lower(trim(l.b.ctr_id))
    LEFT JOIN all_visits AS v ON v.visit_id = l.b.visit_id
    WHERE l.b.status = 'booked'
),
walk AS (SELECT CAST(visited_at AS DATE) AS date, ctr_id, count(*) AS n FROM all_visits GROUP BY 1, 2),
sold AS (
    SELECT b.date, b.ctr_id, sum(n) AS n, sum(round(n * s.ticket_size * r.price_fraction, 2)) AS revenue
    FROM (SELECT date, ctr_id, service, count(*) AS n FROM bookings GROUP BY 1, 2, 3) AS b
    JOIN services USING (service)
    JOIN scenarios AS s ON s.scenario_id = 'base'
    JOIN scenario_rates AS r ON r.scenario_id = 'base' AND r.service = b.service
    GROUP BY 1, 2
)
SELECT f.fiscal_year, f.ctr_id, CAST(sum(coalesce(w.n, 0) - f.walk_ins) AS BIGINT) AS walk_ins_added,
    CAST(sum(coalesce(s.n, 0) - f.sa - f.fl - f.ff - f.fh - f.l1) AS BIGINT) AS bookings_added,
    CAST(sum(coalesce(s.revenue, 0) - f.total_rev) AS DECIMAL(38,2)) AS revenue_added
FROM daily_fact AS f
LEFT JOIN walk AS w ON w.date = f.date AND w.ctr_id = f.ctr_id
LEFT JOIN sold AS s ON s.date = f.date AND s.ctr_id = f.ctr_id
GROUP BY 1, 2
