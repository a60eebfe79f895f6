-- Days from visit to booking for counted bookings linked to a visit.
WITH v AS (SELECT DISTINCT visit_id, CAST(visited_at AS DATE) AS visit_date FROM visits WHERE visited_at IS NOT NULL)
SELECT b.fiscal_year, b.service, CAST(b.date - v.visit_date AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS bookings
FROM counted_bookings AS b JOIN v ON v.visit_id = b.visit_id
GROUP BY 1, 2, 3
