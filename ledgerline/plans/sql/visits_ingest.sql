-- Clean visits: a visit time and an exact centre id, one row per visit id.
SELECT DISTINCT visit_id, ctr_id, visited_at, recorded_at, visitor_id, remarks, CAST(visited_at AS DATE) AS visit_date
FROM visits
WHERE visited_at IS NOT NULL AND ctr_id IN (SELECT ctr_id FROM centres)
