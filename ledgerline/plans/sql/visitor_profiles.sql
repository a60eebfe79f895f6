-- One profile per registered visitor.
WITH v AS (SELECT visit_id, visitor_id, ctr_id, date FROM counted_visits WHERE visitor_id IS NOT NULL),
main AS (
    SELECT visitor_id, ctr_id FROM v GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY count(*) DESC, ctr_id) = 1
),
bought AS (
    SELECT v.visitor_id, count(*) AS bookings, list_sort(list(DISTINCT b.service)) AS services, sum(s.ticket_size * r.price_fraction) AS amount
    FROM v JOIN current_bookings AS b ON b.visit_id = v.visit_id AND b.status = 'booked' AND b.service IN (SELECT service FROM services)
    JOIN scenarios AS s ON s.scenario_id = 'base'
    JOIN scenario_rates AS r ON r.scenario_id = 'base' AND r.service = b.service
    GROUP BY 1
),
profiles AS (
    SELECT v.visitor_id, count(*) AS visits, min(v.date) AS first_visit, max(v.date) AS last_visit, count(DISTINCT v.ctr_id) AS centres,
        any_value(m.ctr_id) AS main_ctr_id
    FROM v JOIN main AS m ON m.visitor_id = v.visitor_id
    GROUP BY 1
)
SELECT p.*, coalesce(b.bookings, 0) AS bookings, coalesce(b.services, []) AS services,
    CAST(round(coalesce(b.amount, 0), 2) AS DECIMAL(38,2)) AS revenue,
    rank() OVER (ORDER BY round(coalesce(b.amount, 0), 2) DESC) AS revenue_rank
FROM profiles AS p LEFT JOIN bought AS b ON b.visitor_id = p.visitor_id
