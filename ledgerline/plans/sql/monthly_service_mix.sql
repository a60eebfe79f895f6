-- Revenue, bookings and share per service and calendar month.
WITH l AS (
    SELECT f.year, f.month_num, s.service,
        CAST(sum(CASE s.service WHEN 'sa' THEN f.sa_rev WHEN 'fl' THEN f.fl_rev WHEN 'ff' THEN f.ff_rev WHEN 'fh' THEN f.fh_rev ELSE f.l1_rev END) AS DECIMAL(38,2)) AS revenue,
        CAST(sum(CASE s.service WHEN 'sa' THEN f.sa WHEN 'fl' THEN f.fl WHEN 'ff' THEN f.ff WHEN 'fh' THEN f.fh ELSE f.l1 END) AS BIGINT) AS bookings
    FROM daily_fact AS f, services AS s
    GROUP BY f.year, f.month_num, s.service
),
t AS (SELECT year, month_num, sum(revenue) AS grand FROM l GROUP BY year, month_num)
SELECT l.year, l.month_num, l.service, l.revenue, l.bookings,
    CASE WHEN t.grand = 0 THEN 0.0 ELSE CAST(l.revenue AS DOUBLE) / CAST(t.grand AS DOUBLE) END AS rev_share
FROM l JOIN t USING (year, month_num)
