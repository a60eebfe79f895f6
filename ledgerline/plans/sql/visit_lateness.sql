-- Share of visit records over a day late and the longest delay, per centre and month.
WITH v AS (
    SELECT DISTINCT visit_id, ctr_id, visited_at, recorded_at FROM visits
    WHERE visited_at IS NOT NULL AND ctr_id IN (SELECT ctr_id FROM centres)
)
SELECT ctr_id, CAST(year(visited_at) AS INTEGER) AS year, CAST(month(visited_at) AS INTEGER) AS month_num,
    CAST(count(*) AS BIGINT) AS visits,
    CAST(count(*) FILTER (WHERE recorded_at > visited_at + INTERVAL 24 HOUR) AS BIGINT) AS late_visits,
    CAST(count(*) FILTER (WHERE recorded_at > visited_at + INTERVAL 24 HOUR) AS DOUBLE) / count(*) AS late_share,
    max(CAST(date_diff('microsecond', visited_at, recorded_at) AS DOUBLE) / 3600000000) AS max_delay_hours
FROM v GROUP BY 1, 2, 3
