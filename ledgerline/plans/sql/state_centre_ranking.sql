-- Competition rank of centres by revenue within their state (null states together).
SELECT t.fiscal_year, c.state, t.ctr_id, t.revenue,
    CAST(rank() OVER (PARTITION BY t.fiscal_year, c.state ORDER BY t.revenue DESC) AS INTEGER) AS rank_in_state,
    CAST(count(*) OVER (PARTITION BY t.fiscal_year, c.state) AS BIGINT) AS centres_in_state
FROM centre_totals AS t JOIN centres AS c ON c.ctr_id = t.ctr_id
