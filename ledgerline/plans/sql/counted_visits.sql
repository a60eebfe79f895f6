-- Visits that count: a time on a working day of fiscal years 2024-2025 and an exact centre id; one row per visit id.
SELECT DISTINCT visit_id, ctr_id, visited_at, recorded_at, visitor_id, CAST(visited_at AS DATE) AS date,
    CAST(CASE WHEN month(visited_at) >= 4 THEN year(visited_at) ELSE year(visited_at) - 1 END AS INTEGER) AS fiscal_year
FROM visits
WHERE visited_at >= TIMESTAMP '2024-04-01' AND visited_at < TIMESTAMP '2026-04-01'
  AND isodow(visited_at) < 7
  AND ctr_id IN (SELECT ctr_id FROM centres)
