-- Revenue, share, bookings and average ticket per service and fiscal year.
WITH l AS (
    SELECT fiscal_year, service, position, revenue, bookings FROM (
        SELECT f.fiscal_year, s.service, s.position,
            CAST(sum(CASE s.service WHEN 'sa' THEN f.sa_rev WHEN 'fl' THEN f.fl_rev WHEN 'ff' THEN f.ff_rev WHEN 'fh' THEN f.fh_rev ELSE f.l1_rev END) AS DECIMAL(38,2)) AS revenue,
            CAST(sum(CASE s.service WHEN 'sa' THEN f.sa WHEN 'fl' THEN f.fl WHEN 'ff' THEN f.ff WHEN 'fh' THEN f.fh ELSE f.l1 END) AS BIGINT) AS bookings
        FROM daily_fact AS f, services AS s
        GROUP BY f.fiscal_year, s.service, s.position
    )
),
t AS (SELECT fiscal_year, sum(revenue) AS grand FROM l GROUP BY fiscal_year)
SELECT l.fiscal_year, l.service, l.position, l.revenue,
    CASE WHEN t.grand = 0 THEN 0.0 ELSE CAST(l.revenue AS DOUBLE) / CAST(t.grand AS DOUBLE) END AS rev_share,
    l.bookings AS conversions,
    CASE WHEN l.bookings = 0 THEN 0.0 ELSE CAST(l.revenue AS DOUBLE) / l.bookings END AS avg_ticket
FROM l JOIN t USING (fiscal_year)
ORDER BY l.fiscal_year, l.position
