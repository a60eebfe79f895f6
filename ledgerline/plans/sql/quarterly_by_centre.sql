-- Revenue per centre and fiscal quarter.
SELECT fiscal_year, quarter, ctr_id, centre, CAST(sum(total_rev) AS DECIMAL(38,2)) AS total_rev
FROM daily_fact
GROUP BY fiscal_year, quarter, ctr_id, centre
