-- Revenue per date within the month-to-date slice of 2025-09-15.
SELECT date, CAST(sum(total_rev) AS DECIMAL(38,2)) AS revenue FROM mtd_slice GROUP BY date ORDER BY date
