-- Working days (Monday to Saturday) of fiscal years 2024-2025 with period tags.
SELECT
    CAST(d AS DATE) AS date,
    CAST(CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS fiscal_year,
    CAST(month(d) AS INTEGER) AS month_num,
    CAST(year(d) AS INTEGER) AS year,
    strftime(d, '%b-%y') AS month_lbl,
    'Q' || CAST(CASE WHEN month(d) >= 4 THEN (month(d) - 4) // 3 + 1 ELSE 4 END AS VARCHAR) AS quarter
FROM range(DATE '2024-04-01', DATE '2026-04-01', INTERVAL 1 DAY) AS t(d)
WHERE isodow(d) < 7
