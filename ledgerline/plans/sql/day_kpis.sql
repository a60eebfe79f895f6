-- Revenue, walk-ins, bookings and average ticket on 2025-09-15.
SELECT date, CAST(sum(total_rev) AS DECIMAL(38,2)) AS revenue, CAST(sum(walk_ins) AS BIGINT) AS walk_ins,
    CAST(sum(sa + fl + ff + fh + l1) AS BIGINT) AS conversions,
    CASE WHEN sum(sa + fl + ff + fh + l1) = 0 THEN 0.0
         ELSE CAST(sum(total_rev) AS DOUBLE) / sum(sa + fl + ff + fh + l1) END AS avg_ticket
FROM day_slice GROUP BY date
