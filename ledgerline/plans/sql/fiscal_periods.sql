-- Period tags of every distinct visit date.
SELECT DISTINCT
    CAST(visited_at AS DATE) AS date,
    CAST(month(visited_at) AS INTEGER) AS month_num,
    CAST(year(visited_at) AS INTEGER) AS year,
    strftime(visited_at, '%b-%y') AS month_lbl,
    'Q' || CAST(CASE WHEN month(visited_at) >= 4 THEN (month(visited_at) - 4) // 3 + 1 ELSE 4 END AS VARCHAR) AS quarter,
    CAST(CASE WHEN month(visited_at) >= 4 THEN year(visited_at) ELSE year(visited_at) - 1 END AS INTEGER) AS fiscal_year
FROM visits
WHERE visited_at IS NOT NULL
