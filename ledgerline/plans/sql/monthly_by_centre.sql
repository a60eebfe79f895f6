-- Revenue per centre and calendar month.
SELECT fiscal_year, year, month_num, month_lbl, quarter, ctr_id, centre,
    CAST(sum(total_rev) AS DECIMAL(38,2)) AS total_rev
FROM daily_fact
GROUP BY fiscal_year, year, month_num, month_lbl, quarter, ctr_id, centre
ORDER BY year, month_num, ctr_id
