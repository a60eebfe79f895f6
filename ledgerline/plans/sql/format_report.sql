-- The centre P&L rendered as display strings (rupee units, percentages, counts).
WITH p AS (
    SELECT fiscal_year, ctr_id, centre, CAST(annual_rev AS DOUBLE) AS r, CAST(annual_cost AS DOUBLE) AS c,
        CAST(gp AS DOUBLE) AS g, gm, staff
    FROM centre_pnl
)
SELECT fiscal_year, ctr_id, centre,
    CASE WHEN r IS NULL THEN NULL WHEN abs(r) >= 1e7 THEN '₹' || format('{:.2f}', r / 1e7) || ' Cr'
         WHEN abs(r) >= 1e5 THEN '₹' || format('{:.2f}', r / 1e5) || ' L'
         WHEN abs(r) >= 1e3 THEN '₹' || format('{:.1f}', r / 1e3) || 'K'
         ELSE '₹' || format('{:,.0f}', r) END AS revenue_txt,
    CASE WHEN c IS NULL THEN NULL WHEN abs(c) >= 1e7 THEN '₹' || format('{:.2f}', c / 1e7) || ' Cr'
         WHEN abs(c) >= 1e5 THEN '₹' || format('{:.2f}', c / 1e5) || ' L'
         WHEN abs(c) >= 1e3 THEN '₹' || format('{:.1f}', c / 1e3) || 'K'
         ELSE '₹' || format('{:,.0f}', c) END AS cost_txt,
    CASE WHEN g IS NULL THEN NULL WHEN abs(g) >= 1e7 THEN '₹' || format('{:.2f}', g / 1e7) || ' Cr'
         WHEN abs(g) >= 1e5 THEN '₹' || format('{:.2f}', g / 1e5) || ' L'
         WHEN abs(g) >= 1e3 THEN '₹' || format('{:.1f}', g / 1e3) || 'K'
         ELSE '₹' || format('{:,.0f}', g) END AS gp_txt,
    CASE WHEN gm IS NULL THEN NULL ELSE format('{:.1f}', gm) || '%' END AS gm_txt,
    format('{:,}', staff) AS staff_txt
FROM p
