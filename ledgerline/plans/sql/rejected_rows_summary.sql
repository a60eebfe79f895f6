-- Rows and ids rejected per table and reason, and repeated copies.
WITH cids AS (SELECT ctr_id FROM centres),
v AS (
    SELECT DISTINCT visit_id, ctr_id, visited_at, recorded_at, visitor_id, remarks,
        CASE WHEN visited_at IS NULL THEN 'null_time'
             WHEN ctr_id IS NULL OR ctr_id NOT IN (SELECT ctr_id FROM cids) THEN 'unknown_centre' END AS reason
    FROM visits
),
c AS (
    SELECT DISTINCT conv_id, visit_id, ctr_id, service, status, booked_at, updated_at, note,
        CASE WHEN ctr_id IS NULL OR ctr_id NOT IN (SELECT ctr_id FROM cids) THEN 'unknown_centre'
             WHEN service IS NULL OR service NOT IN (SELECT service FROM services) THEN 'unknown_service' END AS reason
    FROM conversions
),
spine AS (
    SELECT * FROM (VALUES ('visits', 'null_time'), ('visits', 'unknown_centre'),
        ('conversions', 'unknown_centre'), ('conversions', 'unknown_service')) AS t(table_name, reason)
),
bad AS (
    SELECT 'visits' AS table_name, reason, count(*) AS rows, count(DISTINCT visit_id) AS ids FROM v WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL
    SELECT 'conversions', reason, count(*), count(DISTINCT conv_id) FROM c WHERE reason IS NOT NULL GROUP BY reason
),
vc AS (SELECT visit_id, count(*) AS n FROM visits GROUP BY visit_id, ctr_id, visited_at, recorded_at, visitor_id, remarks),
cc AS (SELECT conv_id, count(*) AS n FROM conversions GROUP BY conv_id, visit_id, ctr_id, service, status, booked_at, updated_at, note)
SELECT s.table_name, s.reason, CAST(coalesce(b.rows, 0) AS BIGINT) AS rows, CAST(coalesce(b.ids, 0) AS BIGINT) AS ids
FROM spine AS s LEFT JOIN bad AS b USING (table_name, reason)
UNION ALL
SELECT 'visits', 'repeated_copy', CAST((SELECT count(*) FROM visits) - (SELECT count(*) FROM v) AS BIGINT),
    CAST((SELECT count(DISTINCT visit_id) FROM vc WHERE n > 1) AS BIGINT)
UNION ALL
SELECT 'conversions', 'repeated_copy', CAST((SELECT count(*) FROM conversions) - (SELECT count(*) FROM c) AS BIGINT),
    CAST((SELECT count(DISTINCT conv_id) FROM cc WHERE n > 1) AS BIGINT)
