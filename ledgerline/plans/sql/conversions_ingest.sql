-- Clean booking versions: exact centre id and catalogue service, each version once.
SELECT DISTINCT conv_id, visit_id, ctr_id, service, status, booked_at, updated_at, note, CAST(booked_at AS DATE) AS booked_date
FROM conversions
WHERE ctr_id IN (SELECT ctr_id FROM centres) AND service IN (SELECT service FROM services)
