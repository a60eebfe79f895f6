-- Centre-days over three population standard deviations from the previous 28 rows.
WITH s AS (
    SELECT ctr_id, date, total_rev,
        count(total_rev) OVER w AS n,
        avg(CAST(total_rev AS DOUBLE)) OVER w AS mean28,
        stddev_pop(CAST(total_rev AS DOUBLE)) OVER w AS sd28
    FROM daily_fact
    WINDOW w AS (PARTITION BY ctr_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT ctr_id, date, total_rev, mean28, sd28, (CAST(total_rev AS DOUBLE) - mean28) / sd28 AS z
FROM s
WHERE n = 28 AND sd28 > 0 AND abs(CAST(total_rev AS DOUBLE) - mean28) > 3 * sd28
