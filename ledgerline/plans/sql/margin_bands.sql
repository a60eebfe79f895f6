-- Margin band per centre and fiscal year at thresholds 95 and 90.
SELECT fiscal_year, ctr_id, centre, gm,
    CASE WHEN gm >= 95.0 THEN 'green' WHEN gm >= 90.0 THEN 'orange' ELSE 'red' END AS band
FROM centre_efficiency
