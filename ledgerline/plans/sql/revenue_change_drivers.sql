-- Revenue change between fiscal years 2024 and 2025, by walk-ins and by service.
WITH s AS (
    SELECT ctr_id,
        CAST(sum(walk_ins) FILTER (WHERE fiscal_year = 2024) AS DOUBLE) AS w0,
        CAST(sum(walk_ins) FILTER (WHERE fiscal_year = 2025) AS DOUBLE) AS w1,
        sum(total_rev) FILTER (WHERE fiscal_year = 2024) AS r0,
        sum(total_rev) FILTER (WHERE fiscal_year = 2025) AS r1,
        CAST(sum(sa_rev) FILTER (WHERE fiscal_year = 2024) AS DOUBLE) AS sa0, CAST(sum(sa_rev) FILTER (WHERE fiscal_year = 2025) AS DOUBLE) AS sa1,
        CAST(sum(fl_rev) FILTER (WHERE fiscal_year = 2024) AS DOUBLE) AS fl0, CAST(sum(fl_rev) FILTER (WHERE fiscal_year = 2025) AS DOUBLE) AS fl1,
        CAST(sum(ff_rev) FILTER (WHERE fiscal_year = 2024) AS DOUBLE) AS ff0, CAST(sum(ff_rev) FILTER (WHERE fiscal_year = 2025) AS DOUBLE) AS ff1,
        CAST(sum(fh_rev) FILTER (WHERE fiscal_year = 2024) AS DOUBLE) AS fh0, CAST(sum(fh_rev) FILTER (WHERE fiscal_year = 2025) AS DOUBLE) AS fh1,
        CAST(sum(l1_rev) FILTER (WHERE fiscal_year = 2024) AS DOUBLE) AS l10, CAST(sum(l1_rev) FILTER (WHERE fiscal_year = 2025) AS DOUBLE) AS l11
    FROM daily_fact GROUP BY ctr_id
)
SELECT ctr_id, CAST(r1 - r0 AS DECIMAL(38,2)) AS rev_change,
    round((w1 - w0) * CAST(r0 AS DOUBLE) / nullif(w0, 0), 2) AS walk_in_effect,
    round(sa1 - sa0 * (w1 / nullif(w0, 0)), 2) AS sa_effect,
    round(fl1 - fl0 * (w1 / nullif(w0, 0)), 2) AS fl_effect,
    round(ff1 - ff0 * (w1 / nullif(w0, 0)), 2) AS ff_effect,
    round(fh1 - fh0 * (w1 / nullif(w0, 0)), 2) AS fh_effect,
    round(l11 - l10 * (w1 / nullif(w0, 0)), 2) AS l1_effect
FROM s
