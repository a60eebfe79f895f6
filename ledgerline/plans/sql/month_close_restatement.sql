-- Revenue per centre and month as known when the month ended, and as it stands now.
WITH months AS (
    SELECT DISTINCT fiscal_year, ctr_id, year, month_num, CAST(make_date(year, month_num, 1) + INTERVAL 1 MONTH AS TIMESTAMP) AS closes
    FROM daily_fact
),
closes AS (SELECT DISTINCT year, month_num, closes FROM months),
known AS (
    SELECT m.year, m.month_num, c.conv_id, arg_max(struct_pack(ctr_id := c.ctr_id, service := c.service, status := c.status, booked_at := c.booked_at), c.updated_at) AS v
    FROM closes AS m JOIN conversions AS c ON c.updated_at < m.closes
    GROUP BY 1, 2, 3
),
at_close AS (
    SELECT year, month_num, conv_id, v.ctr_id AS ctr_id, v.service AS service, CAST(v.booked_at AS DATE) AS date
    FROM known
    WHERE v.status = 'booked' AND year(v.booked_at) = year AND month(v.booked_at) = month_num AND isodow(v.booked_at) < 7
        AND v.service IN (SELECT service FROM services) AND v.ctr_id IN (SELECT ctr_id FROM centres)
),
latest AS (
    SELECT conv_id, arg_max(struct_pack(ctr_id := ctr_id, service := service, status := status, booked_at := booked_at), updated_at) AS v
    FROM conversions GROUP BY conv_id
),
now AS (
    SELECT CAST(year(v.booked_at) AS INTEGER) AS year, CAST(month(v.booked_at) AS INTEGER) AS month_num, conv_id, v.ctr_id AS ctr_id
    FROM latest
    WHERE v.status = 'booked' AND isodow(v.booked_at) < 7
        AND v.service IN (SELECT service FROM services) AND v.ctr_id IN (SELECT ctr_id FROM centres)
),
closing_revenue AS (
    SELECT year, month_num, ctr_id, sum(amount) AS revenue
    FROM (
        SELECT a.year, a.month_num, a.ctr_id, round(count(*) * max(s.ticket_size * r.price_fraction), 2) AS amount
        FROM at_close AS a
        JOIN scenario_rates AS r ON r.service = a.service AND r.scenario_id = 'base'
        JOIN scenarios AS s ON s.scenario_id = 'base'
        GROUP BY a.year, a.month_num, a.ctr_id, a.date, a.service
    )
    GROUP BY 1, 2, 3
),
final_revenue AS (SELECT year, month_num, ctr_id, sum(total_rev) AS revenue FROM daily_fact GROUP BY 1, 2, 3),
removed AS (
    SELECT year, month_num, ctr_id, count(*) AS n
    FROM (SELECT year, month_num, ctr_id, conv_id FROM at_close EXCEPT SELECT year, month_num, ctr_id, conv_id FROM now) GROUP BY 1, 2, 3
),
added AS (
    SELECT year, month_num, ctr_id, count(*) AS n
    FROM (SELECT year, month_num, ctr_id, conv_id FROM now EXCEPT SELECT year, month_num, ctr_id, conv_id FROM at_close) GROUP BY 1, 2, 3
)
SELECT m.fiscal_year, m.ctr_id, m.year, m.month_num,
    CAST(coalesce(c.revenue, 0) AS DECIMAL(38,2)) AS revenue_at_close,
    CAST(f.revenue AS DECIMAL(38,2)) AS revenue_final,
    CAST(f.revenue - coalesce(c.revenue, 0) AS DECIMAL(38,2)) AS restated,
    coalesce(removed.n, 0) AS bookings_removed, coalesce(added.n, 0) AS bookings_added
FROM months AS m
JOIN final_revenue AS f USING (year, month_num, ctr_id)
LEFT JOIN closing_revenue AS c USING (year, month_num, ctr_id)
LEFT JOIN removed USING (year, month_num, ctr_id)
LEFT JOIN added USING (year, month_num, ctr_id)
