-- Each centre's three highest-revenue days per fiscal year.
SELECT fiscal_year, ctr_id, CAST(r AS INTEGER) AS rank, date, total_rev FROM (
    SELECT fiscal_year, ctr_id, date, total_rev,
        row_number() OVER (PARTITION BY fiscal_year, ctr_id ORDER BY total_rev DESC, date) AS r
    FROM daily_fact
) WHERE r <= 3
