-- Counted visits per centre, weekday and hour, and the average per calendar day.
WITH d AS (SELECT isodow(date) - 1 AS weekday, count(*) AS n FROM workday_calendar GROUP BY 1)
SELECT v.ctr_id, CAST(isodow(v.date) - 1 AS INTEGER) AS weekday, CAST(hour(v.visited_at) AS INTEGER) AS hour,
    CAST(count(*) AS BIGINT) AS visits, CAST(count(*) AS DOUBLE) / max(d.n) AS avg_per_day
FROM counted_visits AS v JOIN d ON d.weekday = isodow(v.date) - 1
GROUP BY 1, 2, 3
