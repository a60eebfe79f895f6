-- Counted visits per centre and month with their current bookings.
WITH b AS (
    SELECT visit_id, count(*) FILTER (WHERE status = 'booked') AS booked,
        count(*) FILTER (WHERE status = 'cancelled') AS cancelled
    FROM current_bookings
    WHERE visit_id IS NOT NULL AND service IN (SELECT service FROM services)
    GROUP BY visit_id
)
SELECT v.fiscal_year, v.ctr_id, CAST(year(v.date) AS INTEGER) AS year, CAST(month(v.date) AS INTEGER) AS month_num,
    CAST(count(*) AS BIGINT) AS visits,
    CAST(count(*) FILTER (WHERE b.booked > 0) AS BIGINT) AS converted_visits,
    CAST(coalesce(sum(b.booked), 0) AS BIGINT) AS booked,
    CAST(coalesce(sum(b.cancelled), 0) AS BIGINT) AS cancelled,
    CAST(count(*) FILTER (WHERE b.booked > 0) AS DOUBLE) / count(*) AS conv_share
FROM counted_visits AS v LEFT JOIN b USING (visit_id)
GROUP BY 1, 2, 3, 4
