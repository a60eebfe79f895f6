-- Running month-to-date revenue per centre.
SELECT date, ctr_id, total_rev,
    CAST(sum(total_rev) OVER (PARTITION BY ctr_id, year, month_num ORDER BY date) AS DECIMAL(38,2)) AS mtd_rev
FROM daily_fact
