-- Trailing three-row mean of daily revenue within each month.
WITH d AS (SELECT date, CAST(sum(total_rev) AS DECIMAL(38,2)) AS revenue FROM daily_fact GROUP BY date)
SELECT date, revenue,
    sum(CAST(revenue AS DOUBLE)) OVER w / count(revenue) OVER w AS avg3
FROM d
WINDOW w AS (PARTITION BY year(date), month(date) ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY date
