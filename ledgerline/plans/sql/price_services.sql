-- Active centre-days repriced at every scenario's unit prices.
WITH p AS (
    SELECT r.scenario_id,
        max(CASE WHEN r.service = 'sa' THEN s.ticket_size * r.price_fraction END) AS p_sa,
        max(CASE WHEN r.service = 'fl' THEN s.ticket_size * r.price_fraction END) AS p_fl,
        max(CASE WHEN r.service = 'ff' THEN s.ticket_size * r.price_fraction END) AS p_ff,
        max(CASE WHEN r.service = 'fh' THEN s.ticket_size * r.price_fraction END) AS p_fh,
        max(CASE WHEN r.service = 'l1' THEN s.ticket_size * r.price_fraction END) AS p_l1
    FROM scenario_rates AS r JOIN scenarios AS s USING (scenario_id)
    GROUP BY r.scenario_id
),
x AS (
    SELECT p.scenario_id, f.date, f.ctr_id,
        CAST(round(f.sa * p.p_sa, 2) AS DECIMAL(38,2)) AS sa_rev,
        CAST(round(f.fl * p.p_fl, 2) AS DECIMAL(38,2)) AS fl_rev,
        CAST(round(f.ff * p.p_ff, 2) AS DECIMAL(38,2)) AS ff_rev,
        CAST(round(f.fh * p.p_fh, 2) AS DECIMAL(38,2)) AS fh_rev,
        CAST(round(f.l1 * p.p_l1, 2) AS DECIMAL(38,2)) AS l1_rev
    FROM daily_fact AS f, p
    WHERE f.sa + f.fl + f.ff + f.fh + f.l1 > 0
)
SELECT *, CAST(sa_rev + fl_rev + ff_rev + fh_rev + l1_rev AS DECIMAL(38,2)) AS total_rev FROM x
