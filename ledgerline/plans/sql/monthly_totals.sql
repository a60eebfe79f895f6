-- Revenue per calendar month over all centres.
SELECT year, month_num, month_lbl, CAST(sum(total_rev) AS DECIMAL(38,2)) AS total_rev
FROM daily_fact
GROUP BY year, month_num, month_lbl
ORDER BY year, month_num
