-- Core ticket size at which actual bookings would cover each centre's annual cost.
WITH pf AS (
    SELECT max(CASE WHEN service = 'sa' THEN price_fraction END) AS f_sa,
           max(CASE WHEN service = 'fl' THEN price_fraction END) AS f_fl,
           max(CASE WHEN service = 'ff' THEN price_fraction END) AS f_ff,
           max(CASE WHEN service = 'fh' THEN price_fraction END) AS f_fh,
           max(CASE WHEN service = 'l1' THEN price_fraction END) AS f_l1
    FROM scenario_rates WHERE scenario_id = 'base'
),
u AS (
    SELECT f.fiscal_year, f.ctr_id,
        sum(f.sa) * CAST(pf.f_sa AS DOUBLE) + sum(f.fl) * CAST(pf.f_fl AS DOUBLE) + sum(f.ff) * CAST(pf.f_ff AS DOUBLE)
          + sum(f.fh) * CAST(pf.f_fh AS DOUBLE) + sum(f.l1) * CAST(pf.f_l1 AS DOUBLE) AS units
    FROM daily_fact AS f, pf
    GROUP BY f.fiscal_year, f.ctr_id, pf.f_sa, pf.f_fl, pf.f_ff, pf.f_fh, pf.f_l1
),
b AS (
    SELECT u.fiscal_year, u.ctr_id, u.units, k.annual_cost,
        CAST(s.ticket_size AS DECIMAL(38,2)) AS ticket_size,
        CAST(k.annual_cost AS DOUBLE) / nullif(u.units, 0) AS break_even_ticket
    FROM u JOIN centre_costs AS k ON k.ctr_id = u.ctr_id
    JOIN scenarios AS s ON s.scenario_id = 'base'
)
SELECT *, (CAST(ticket_size AS DOUBLE) - break_even_ticket) / CAST(ticket_size AS DOUBLE) * 100 AS headroom_pct FROM b
