-- Month-on-month revenue growth over all centres.
SELECT year, month_num, total_rev, prev_rev,
    CAST(total_rev - prev_rev AS DOUBLE) / nullif(CAST(prev_rev AS DOUBLE), 0) * 100 AS growth_pct
FROM (
    SELECT a.year, a.month_num, a.total_rev, b.total_rev AS prev_rev
    FROM monthly_totals AS a
    LEFT JOIN monthly_totals AS b ON b.year * 12 + b.month_num + 1 = a.year * 12 + a.month_num
)
ORDER BY year, month_num
