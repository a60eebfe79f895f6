-- Counted bookings without a visit id or with a visit id matching no visit.
SELECT fiscal_year, ctr_id, CAST(count(*) AS BIGINT) AS bookings,
    CAST(count(*) FILTER (WHERE visit_id IS NULL) AS BIGINT) AS no_visit,
    CAST(count(*) FILTER (WHERE visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM visits WHERE visit_id IS NOT NULL)) AS BIGINT) AS unmatched_visit,
    CAST(count(*) FILTER (WHERE visit_id IS NULL OR visit_id NOT IN (SELECT visit_id FROM visits WHERE visit_id IS NOT NULL)) AS DOUBLE) / count(*) AS unlinked_share
FROM counted_bookings
GROUP BY fiscal_year, ctr_id
