-- Revenue, walk-ins and trading days per centre and fiscal year.
SELECT fiscal_year, ctr_id, centre,
    CAST(sum(total_rev) AS DECIMAL(38,2)) AS revenue,
    CAST(sum(walk_ins) AS BIGINT) AS walk_ins,
    CAST(count(DISTINCT date) AS BIGINT) AS days
FROM daily_fact
GROUP BY fiscal_year, ctr_id, centre
