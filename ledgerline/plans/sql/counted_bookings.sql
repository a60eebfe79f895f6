-- Bookings that count in the daily fact.
SELECT b.*, CAST(b.booked_at AS DATE) AS date,
    CAST(CASE WHEN month(b.booked_at) >= 4 THEN year(b.booked_at) ELSE year(b.booked_at) - 1 END AS INTEGER) AS fiscal_year
FROM current_bookings AS b
WHERE b.status = 'booked'
  AND b.service IN (SELECT service FROM services)
  AND b.ctr_id IN (SELECT ctr_id FROM centres)
  AND b.booked_at >= TIMESTAMP '2024-04-01' AND b.booked_at < TIMESTAMP '2026-04-01'
  AND isodow(b.booked_at) < 7
