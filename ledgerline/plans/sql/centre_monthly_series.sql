-- Monthly revenue of centre C0000001.
SELECT year, month_num, month_lbl, ctr_id, total_rev
FROM monthly_by_centre
WHERE ctr_id = 'C0000001'
ORDER BY year, month_num
