-- Idle days and the longest idle run per centre and fiscal year.
WITH m AS (
    SELECT fiscal_year, ctr_id, date,
        (walk_ins = 0 AND sa = 0 AND fl = 0 AND ff = 0 AND fh = 0 AND l1 = 0) AS idle
    FROM daily_fact
),
g AS (
    SELECT *, row_number() OVER (PARTITION BY fiscal_year, ctr_id ORDER BY date)
            - row_number() OVER (PARTITION BY fiscal_year, ctr_id, idle ORDER BY date) AS grp
    FROM m
),
runs AS (SELECT fiscal_year, ctr_id, idle, grp, count(*) AS len FROM g GROUP BY ALL)
SELECT fiscal_year, ctr_id,
    CAST(coalesce(sum(CASE WHEN idle THEN len END), 0) AS BIGINT) AS idle_days,
    CAST(coalesce(max(CASE WHEN idle THEN len END), 0) AS BIGINT) AS longest_idle_run
FROM runs GROUP BY fiscal_year, ctr_id
