-- Visits that led to both services of a pair, against what chance would give.
WITH years AS (SELECT unnest([2024, 2025]) AS fiscal_year),
pairs AS (
    SELECT y.fiscal_year, a.service AS service_a, b.service AS service_b
    FROM years AS y, services AS a JOIN services AS b ON (b.position, b.service) > (a.position, a.service)
),
took AS (
    SELECT DISTINCT v.fiscal_year, v.visit_id, b.service
    FROM counted_visits AS v JOIN current_bookings AS b USING (visit_id)
    WHERE b.status = 'booked' AND b.service IN (SELECT service FROM services)
),
single AS (SELECT fiscal_year, service, count(*) AS n FROM took GROUP BY 1, 2),
shared AS (
    SELECT a.fiscal_year, a.service AS service_a, b.service AS service_b, count(*) AS n
    FROM took AS a JOIN took AS b USING (visit_id) GROUP BY 1, 2, 3
),
total AS (SELECT fiscal_year, count(*) AS n FROM counted_visits GROUP BY 1)
SELECT CAST(p.fiscal_year AS INTEGER) AS fiscal_year, p.service_a, p.service_b,
    coalesce(a.n, 0) AS visits_a, coalesce(b.n, 0) AS visits_b, coalesce(s.n, 0) AS visits_both,
    CAST(coalesce(s.n, 0) AS DOUBLE) * t.n / nullif(CAST(a.n AS DOUBLE) * b.n, 0) AS lift
FROM pairs AS p
LEFT JOIN single AS a ON a.fiscal_year = p.fiscal_year AND a.service = p.service_a
LEFT JOIN single AS b ON b.fiscal_year = p.fiscal_year AND b.service = p.service_b
LEFT JOIN shared AS s ON s.fiscal_year = p.fiscal_year AND s.service_a = p.service_a AND s.service_b = p.service_b
LEFT JOIN total AS t ON t.fiscal_year = p.fiscal_year
