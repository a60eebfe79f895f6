-- Daily fact: one row per working day (Mon-Sat) of fiscal years 2024-2025 and centre.
WITH days AS (
    SELECT CAST(d AS DATE) AS date
    FROM range(DATE '2024-04-01', DATE '2026-04-01', INTERVAL 1 DAY) AS t(d)
    WHERE isodow(d) < 7
),
grid AS (
    SELECT days.date, c.ctr_id, c.centre, c.state, c.area
    FROM days, centres AS c
),
walk AS (
    SELECT CAST(visited_at AS DATE) AS date, ctr_id, count(DISTINCT visit_id) AS walk_ins
    FROM visits
    WHERE visited_at IS NOT NULL AND ctr_id IN (SELECT ctr_id FROM centres)
    GROUP BY 1, 2
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY updated_at DESC) AS rn
        FROM conversions
    ) WHERE rn = 1
),
booked AS (
    SELECT CAST(l.booked_at AS DATE) AS date, l.ctr_id, l.service,
           count(*) AS n,
           count(*) * max(s.ticket_size * r.price_fraction) AS amt
    FROM latest AS l
    JOIN scenario_rates AS r ON r.service = l.service AND r.scenario_id = 'base'
    JOIN scenarios AS s ON s.scenario_id = 'base'
    WHERE l.status = 'booked'
      AND l.service IN (SELECT service FROM services)
      AND l.ctr_id IN (SELECT ctr_id FROM centres)
    GROUP BY 1, 2, 3
),
bw AS (
    SELECT date, ctr_id,
        sum(CASE WHEN service = 'sa' THEN n ELSE 0 END) AS sa,
        sum(CASE WHEN service = 'fl' THEN n ELSE 0 END) AS fl,
        sum(CASE WHEN service = 'ff' THEN n ELSE 0 END) AS ff,
        sum(CASE WHEN service = 'fh' THEN n ELSE 0 END) AS fh,
        sum(CASE WHEN service = 'l1' THEN n ELSE 0 END) AS l1,
        CAST(round(sum(CASE WHEN service = 'sa' THEN amt ELSE 0 END), 2) AS DECIMAL(38,2)) AS sa_rev,
        CAST(round(sum(CASE WHEN service = 'fl' THEN amt ELSE 0 END), 2) AS DECIMAL(38,2)) AS fl_rev,
        CAST(round(sum(CASE WHEN service = 'ff' THEN amt ELSE 0 END), 2) AS DECIMAL(38,2)) AS ff_rev,
        CAST(round(sum(CASE WHEN service = 'fh' THEN amt ELSE 0 END), 2) AS DECIMAL(38,2)) AS fh_rev,
        CAST(round(sum(CASE WHEN service = 'l1' THEN amt ELSE 0 END), 2) AS DECIMAL(38,2)) AS l1_rev
    FROM booked
    GROUP BY 1, 2
)
SELECT
    g.date,
    CAST(CASE WHEN month(g.date) >= 4 THEN year(g.date) ELSE year(g.date) - 1 END AS INTEGER) AS fiscal_year,
    CAST(month(g.date) AS INTEGER) AS month_num,
    CAST(year(g.date) AS INTEGER) AS year,
    strftime(g.date, '%b-%y') AS month_lbl,
    'Q' || CAST(CASE WHEN month(g.date) >= 4 THEN (month(g.date) - 4) // 3 + 1 ELSE 4 END AS VARCHAR) AS quarter,
    g.ctr_id, g.centre, g.state, g.area,
    CAST(coalesce(w.walk_ins, 0) AS BIGINT) AS walk_ins,
    CAST(coalesce(b.sa, 0) AS BIGINT) AS sa,
    CAST(coalesce(b.fl, 0) AS BIGINT) AS fl,
    CAST(coalesce(b.ff, 0) AS BIGINT) AS ff,
    CAST(coalesce(b.fh, 0) AS BIGINT) AS fh,
    CAST(coalesce(b.l1, 0) AS BIGINT) AS l1,
    coalesce(b.sa_rev, 0) AS sa_rev,
    coalesce(b.fl_rev, 0) AS fl_rev,
    coalesce(b.ff_rev, 0) AS ff_rev,
    coalesce(b.fh_rev, 0) AS fh_rev,
    coalesce(b.l1_rev, 0) AS l1_rev,
    CAST(coalesce(b.sa_rev, 0) + coalesce(b.fl_rev, 0) + coalesce(b.ff_rev, 0)
         + coalesce(b.fh_rev, 0) + coalesce(b.l1_rev, 0) AS DECIMAL(38,2)) AS total_rev
FROM grid AS g
LEFT JOIN walk AS w ON w.date = g.date AND w.ctr_id = g.ctr_id
LEFT JOIN bw AS b ON b.date = g.date AND b.ctr_id = g.ctr_id
