-- Running month-to-date revenue per fact date.
WITH d AS (SELECT date, CAST(sum(total_rev) AS DECIMAL(38,2)) AS revenue FROM daily_fact GROUP BY date)
SELECT date, revenue,
    CAST(sum(revenue) OVER (PARTITION BY year(date), month(date) ORDER BY date) AS DECIMAL(38,2)) AS mtd_revenue
FROM d ORDER BY date
