-- Month-to-date sums per centre for 2025-09-15.
WITH d AS (SELECT count(DISTINCT date) AS days FROM mtd_slice)
SELECT ctr_id, centre, CAST(sum(walk_ins) AS BIGINT) AS walk_ins,
    CAST(sum(sa) AS BIGINT) AS sa, CAST(sum(fl) AS BIGINT) AS fl, CAST(sum(ff) AS BIGINT) AS ff,
    CAST(sum(fh) AS BIGINT) AS fh, CAST(sum(l1) AS BIGINT) AS l1,
    CAST(sum(total_rev) AS DECIMAL(38,2)) AS revenue,
    CAST(sum(total_rev) AS DOUBLE) / max(d.days) AS daily_avg
FROM mtd_slice, d
GROUP BY ctr_id, centre
ORDER BY revenue DESC, ctr_id
