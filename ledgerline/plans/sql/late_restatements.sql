-- Centre-days whose walk-ins grew after the day closed at the end of the next day.
SELECT ctr_id, date,
    CAST(count(DISTINCT visit_id) FILTER (WHERE recorded_at < CAST(date + 2 AS TIMESTAMP)) AS BIGINT) AS walk_ins_at_close,
    CAST(count(DISTINCT visit_id) AS BIGINT) AS walk_ins_final,
    CAST(count(DISTINCT visit_id) - count(DISTINCT visit_id) FILTER (WHERE recorded_at < CAST(date + 2 AS TIMESTAMP)) AS BIGINT) AS late_added
FROM counted_visits
GROUP BY ctr_id, date
HAVING count(DISTINCT visit_id) FILTER (WHERE recorded_at < CAST(date + 2 AS TIMESTAMP)) < count(DISTINCT visit_id)
