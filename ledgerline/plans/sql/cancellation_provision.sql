-- Booked revenue per centre and month on 15 September 2025, and what later cancellations will take.
WITH versions AS (
    SELECT DISTINCT conv_id, updated_at, ctr_id, service, status, CAST(booked_at AS DATE) AS day
    FROM conversions WHERE updated_at < TIMESTAMP '2025-09-16'
),
latest AS (
    SELECT *, date_diff('day', day, DATE '2025-09-15') AS age
    FROM versions
    WHERE day BETWEEN DATE '2024-04-01' AND DATE '2025-09-15' AND isodow(day) < 7
        AND service IN (SELECT service FROM services) AND ctr_id IN (SELECT ctr_id FROM centres)
        AND (conv_id, updated_at) IN (SELECT conv_id, max(updated_at) FROM versions GROUP BY 1)
),
at_age AS (
    SELECT l.conv_id, l.service, k, arg_max(v.status, v.updated_at) AS status
    FROM latest AS l, range(0, 91) AS t(k), versions AS v
    WHERE l.age >= 90 AND v.conv_id = l.conv_id AND CAST(v.updated_at AS DATE) <= l.day + CAST(k AS INTEGER)
    GROUP BY 1, 2, 3
),
kept AS (
    SELECT a.service, a.k, a.status, avg(CASE WHEN e.status = 'booked' THEN 1.0 ELSE 0.0 END) AS share
    FROM at_age AS a LEFT JOIN at_age AS e ON e.conv_id = a.conv_id AND e.k = 90
    GROUP BY 1, 2, 3
),
valued AS (
    SELECT l.ctr_id, year(l.day) AS year, month(l.day) AS month_num,
        CASE WHEN l.status = 'booked' THEN s.ticket_size * r.price_fraction ELSE 0 END AS booked,
        CAST(s.ticket_size * r.price_fraction AS DOUBLE)
            * coalesce(CASE WHEN l.age < 90 THEN k.share END, CASE WHEN l.status = 'booked' THEN 1 ELSE 0 END) AS expected
    FROM latest AS l
    JOIN scenarios AS s ON s.scenario_id = 'base'
    JOIN scenario_rates AS r ON r.scenario_id = 'base' AND r.service = l.service
    LEFT JOIN kept AS k ON k.service = l.service AND k.k = l.age AND k.status = l.status
    WHERE l.day >= DATE '2025-04-01'
),
totals AS (SELECT ctr_id, year, month_num, sum(booked) AS booked, sum(expected) AS expected FROM valued GROUP BY 1, 2, 3),
months AS (SELECT DISTINCT fiscal_year, ctr_id, year, month_num FROM daily_fact WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-09-30')
SELECT m.fiscal_year, m.ctr_id, m.year, m.month_num, CAST(coalesce(t.booked, 0) AS DECIMAL(38,2)) AS booked_rev,
    round(coalesce(t.expected, 0), 2) AS expected_rev, round(CAST(coalesce(t.booked, 0) AS DOUBLE) - coalesce(t.expected, 0), 2) AS provision
FROM months AS m LEFT JOIN totals AS t USING (ctr_id, year, month_num)
