-- Every centre-day's state at the end of each date that changed it.
WITH dates AS (
    SELECT CAST(updated_at AS DATE) AS known_on FROM conversions UNION SELECT CAST(recorded_at AS DATE) FROM visits
),
seen AS (
    SELECT d.known_on, CAST(v.visited_at AS DATE) AS date, v.ctr_id, count(DISTINCT v.visit_id) AS walk_ins
    FROM dates AS d JOIN visits AS v ON CAST(v.recorded_at AS DATE) <= d.known_on
    GROUP BY 1, 2, 3
),
known AS (
    SELECT d.known_on, c.conv_id, arg_max(struct_pack(ctr_id := c.ctr_id, service := c.service, status := c.status, day := CAST(c.booked_at AS DATE)), c.updated_at) AS v
    FROM dates AS d JOIN conversions AS c ON CAST(c.updated_at AS DATE) <= d.known_on
    GROUP BY 1, 2
),
booked AS (
    SELECT known_on, v.day AS date, v.ctr_id AS ctr_id,
        count(*) FILTER (v.service = 'sa') AS sa, count(*) FILTER (v.service = 'fl') AS fl, count(*) FILTER (v.service = 'ff') AS ff,
        count(*) FILTER (v.service = 'fh') AS fh, count(*) FILTER (v.service = 'l1') AS l1
    FROM known
    WHERE v.status = 'booked' AND v.service IN (SELECT service FROM services)
    GROUP BY 1, 2, 3
),
touched AS (
    SELECT DISTINCT f.date, f.ctr_id
    FROM daily_fact AS f JOIN (SELECT date, ctr_id FROM seen UNION SELECT date, ctr_id FROM booked) AS a ON a.date = f.date AND a.ctr_id = f.ctr_id
),
states AS (
    SELECT t.date, t.ctr_id, d.known_on, coalesce(s.walk_ins, 0) AS walk_ins,
        coalesce(b.sa, 0) AS sa, coalesce(b.fl, 0) AS fl, coalesce(b.ff, 0) AS ff, coalesce(b.fh, 0) AS fh, coalesce(b.l1, 0) AS l1
    FROM touched AS t CROSS JOIN dates AS d
    LEFT JOIN seen AS s ON s.date = t.date AND s.ctr_id = t.ctr_id AND s.known_on = d.known_on
    LEFT JOIN booked AS b ON b.date = t.date AND b.ctr_id = t.ctr_id AND b.known_on = d.known_on
),
changed AS (
    SELECT * FROM states
    QUALIFY (walk_ins, sa, fl, ff, fh, l1) IS DISTINCT FROM
        lag((walk_ins, sa, fl, ff, fh, l1), 1, (0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT)) OVER (PARTITION BY date, ctr_id ORDER BY known_on)
),
price AS (
    SELECT max(CASE WHEN r.service = 'sa' THEN s.ticket_size * r.price_fraction END) AS sa, max(CASE WHEN r.service = 'fl' THEN s.ticket_size * r.price_fraction END) AS fl,
        max(CASE WHEN r.service = 'ff' THEN s.ticket_size * r.price_fraction END) AS ff, max(CASE WHEN r.service = 'fh' THEN s.ticket_size * r.price_fraction END) AS fh,
        max(CASE WHEN r.service = 'l1' THEN s.ticket_size * r.price_fraction END) AS l1
    FROM scenario_rates AS r JOIN scenarios AS s USING (scenario_id) WHERE scenario_id = 'base'
)
SELECT c.date, c.ctr_id, c.known_on, c.walk_ins, c.sa, c.fl, c.ff, c.fh, c.l1,
    CAST(round(c.sa * p.sa, 2) + round(c.fl * p.fl, 2) + round(c.ff * p.ff, 2) + round(c.fh * p.fh, 2) + round(c.l1 * p.l1, 2) AS DECIMAL(38,2)) AS total_rev
FROM changed AS c, price AS p
