-- Profit per service: each centre's fixed cost is shared out by bookings, or equally if it had none.
WITH long AS (
    SELECT fiscal_year, ctr_id, 'sa' AS service, sa AS n, sa_rev AS rev FROM daily_fact
    UNION ALL SELECT fiscal_year, ctr_id, 'fl', fl, fl_rev FROM daily_fact
    UNION ALL SELECT fiscal_year, ctr_id, 'ff', ff, ff_rev FROM daily_fact
    UNION ALL SELECT fiscal_year, ctr_id, 'fh', fh, fh_rev FROM daily_fact
    UNION ALL SELECT fiscal_year, ctr_id, 'l1', l1, l1_rev FROM daily_fact
),
yearly AS (
    SELECT fiscal_year, ctr_id, service, CAST(sum(n) AS BIGINT) AS bookings, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue
    FROM long WHERE service IN (SELECT service FROM services) GROUP BY fiscal_year, ctr_id, service
),
charged AS (
    SELECT y.*, CAST(k.annual_cost AS DOUBLE) * coalesce(
        CAST(bookings AS DOUBLE) / nullif(sum(bookings) OVER (PARTITION BY fiscal_year, y.ctr_id), 0),
        1.0 / (SELECT count(*) FROM services)) AS cost
    FROM yearly AS y JOIN centre_costs AS k ON k.ctr_id = y.ctr_id
)
SELECT *, CAST(revenue AS DOUBLE) - cost AS gp,
    (CAST(revenue AS DOUBLE) - cost) / nullif(CAST(revenue AS DOUBLE), 0) * 100 AS gm
FROM charged
