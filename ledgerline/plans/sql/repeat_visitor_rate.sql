-- Registered visitors per centre and fiscal year and the share who came back.
WITH v AS (
    SELECT fiscal_year, ctr_id, visitor_id, count(DISTINCT visit_id) AS n
    FROM counted_visits WHERE visitor_id IS NOT NULL GROUP BY ALL
)
SELECT fiscal_year, ctr_id, CAST(count(*) AS BIGINT) AS visitors,
    CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_visitors,
    CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM v GROUP BY fiscal_year, ctr_id
